SELECT group_name, false AS added FROM product_groups
UNION
SELECT group_name, true FROM staged_products ANTI JOIN product_groups USING (group_name) WHERE length(group_name) <= 50
