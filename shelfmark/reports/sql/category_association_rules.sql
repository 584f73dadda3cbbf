WITH items AS (
  SELECT DISTINCT asin, category_id AS id FROM category_path_nodes WHERE depth = 3
), subsets AS (
  SELECT [id] AS members FROM items
  UNION ALL
  SELECT [a.id, b.id] FROM items AS a JOIN items AS b USING (asin) WHERE a.id < b.id
  UNION ALL
  SELECT [a.id, b.id, c.id]
  FROM items AS a JOIN items AS b USING (asin) JOIN items AS c USING (asin)
  WHERE a.id < b.id AND b.id < c.id
), counted AS (
  SELECT members, count(*) AS support, (SELECT count(DISTINCT asin) FROM items) AS baskets
  FROM subsets
  GROUP BY members
), rules AS (
  SELECT *, list_filter(members, lambda id: id <> consequent) AS given
  FROM (SELECT *, unnest(members) AS consequent FROM counted)
  WHERE len(members) > 1 AND support >= 3 AND support * 1000 >= baskets
)
SELECT array_to_string(given, ',') AS antecedent, consequent, rules.support,
       rules.support / rest.support AS confidence, confidence / (single.support / rules.baskets) AS lift
FROM rules
JOIN counted AS rest ON rest.members = given
JOIN counted AS single ON single.members = [consequent]
WHERE 4 * rules.support >= rest.support
