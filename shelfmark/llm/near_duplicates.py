"""Cluster near-duplicate documents using MinHash LSH candidates, odd sketch filtering and exact Jaccard verification.

No step materializes all pairs in a bucket, and bucket sizes are not capped:

1. Documents with identical shingle sets collapse into one *node*. Nodes that match on a band share a *bucket*.
2. Each node is compared with one candidate: the smallest of its bucket leaders with a similar sketch.
   This connects a near-duplicate cluster of any size with one edge per member.
3. Hot (``crowded``) buckets that still have many unconnected nodes, such as pages from one template, are replaced
   using prefix filtering: their nodes are bucketed by their rarest shingles, at least one of which any two similar
   sets must share (Xiao et al., 2008). If such a bucket is also hot, its nodes are first compared with its smallest.
4. Buckets that still span multiple components are split into tiles, which compare the sketches of all nodes in
   different components. Nodes in a bucket's largest component are never paired with each other.

Steps 2 to 4 only determine which nodes have a candidate in which *block*, a bounded set of similar
nodes. Each text is then shuffled once per such block, rather than once per candidate or band, to a task that
intersects the full sets and returns a spanning forest of the edges it finds. Bloom filters avoid
shuffling texts that share no bucket or are certain to be kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import named
from shelfmark.llm.arrays import run_bounds
from shelfmark.llm.bloom import might_contain
from shelfmark.llm.shingles import (
    SIGNATURE_TYPE,
    SKETCH_LONGS,
    LshScheme,
    ShingleSets,
    sketch_distances,
)
from shelfmark.llm.tasks import (
    ROW_HASH,
    map_groups,
    map_texts,
    release_memory,
    text_bytes,
    with_row_struct,
)
from shelfmark.operators.contraction import component_labels
from shelfmark.operators.ranking import top_k_per_group
from shelfmark.operators.skew import detect_hot_keys, join_rows_per_task, salted_join
from shelfmark.sources.scratch import SavedTable, materialize, save, tidy

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Documents with more shingles than this use multiple slots in their block, which bounds task memory.
SHINGLES_PER_SLOT = 500
# A bucket is hot if the node count outside its largest component exceeds this or the tile side length.
HOT_BUCKET_THRESHOLD = 64

_BLOCK_PAIR_COLUMNS = [
    "least(block, partner) AS low",
    "greatest(block, partner) AS high",
]


@tidy
def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    The full ``text`` is split on ASCII whitespace, with A to Z lowercased. Two documents are connected if
    the Jaccard similarity of their distinct shingles is at least ``threshold``. The false negative rate
    is about two in a million at the threshold, and far lower above it. In each connected component, the
    document with the smallest id is kept, and its id becomes the ``component_id``.

    A text shorter than ``shingle_words`` forms a single shingle. Null and blank texts have no shingles and,
    like rows with a null id, are always kept and never matched. Rows that share an id are each evaluated on
    their own text, with ties broken by text hash. Other columns are not read. Empty input produces empty output.
    """
    scheme = LshScheme.tuned(shingle_words, threshold)
    texts = documents.select(_document_key(documents).alias("document"), "text")
    signatures = texts.select(
        "document",
        map_texts(scheme.sign, texts.text, SIGNATURE_TYPE).alias("signature"),
    )
    signature_table = save(
        signatures.select("document", "signature.*"), count="count(*)"
    )
    search = _SimilaritySearch(
        scheme,
        signature_table.totals["count"],
        join_rows_per_task(documents.sparkSession),
    )

    is_eligible = "size > 0 AND document.doc_id IS NOT NULL"
    set_aggs = named(
        document="min(document)",
        size="first(size)",
        bands="first(bands)",
        sketch="first(sketch)",
    )
    shingle_sets = (
        signature_table.rows.filter(is_eligible).groupBy("fingerprint").agg(*set_aggs)
    )
    shingle_sets = materialize(
        shingle_sets.withColumn("node", F.monotonically_increasing_id())
    )

    labels = search.labels(shingle_sets, texts)
    canonical_by_label = materialize(
        labels.groupBy("label").agg(*named(first="min(document)"))
    )
    clustered = shingle_sets.join(
        search.join(labels.drop("document"), canonical_by_label, "label"),
        "node",
        "left",
    )
    canonical_by_set = materialize(
        clustered.selectExpr("fingerprint", "coalesce(first, document) AS first")
    )

    rows = signature_table.rows.select("document", "size", "fingerprint")
    ineligible = rows.filter(f"NOT ({is_eligible})").selectExpr(
        "*", "document AS first"
    )
    assignments = search.join(
        rows.filter(is_eligible), canonical_by_set, "fingerprint"
    ).unionByName(ineligible)
    return assignments.selectExpr(
        "document.*",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "document = first AS kept",
    )


@tidy
def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows of ``documents`` that ``group_near_duplicates`` marks as kept.

    Rows with the same id and text are deduplicated, using the row hash as a tiebreaker. The required sort
    runs only if such duplicates exist, and each task then emits just one row per key.
    """
    groups = group_near_duplicates(documents, shingle_words, threshold)
    key_counts = groups.groupBy(
        *named(document="struct(doc_id, text_hash)"), "kept"
    ).count()
    duplicate_keys = save(
        key_counts.filter("NOT kept OR count > 1"), repeated="count_if(count > 1)"
    )
    rows = with_row_struct(documents, document=_document_key(documents))
    maybe_duplicate = might_contain(duplicate_keys.rows, "document")
    candidates = rows.filter(maybe_duplicate)
    if duplicate_keys.totals["repeated"]:
        candidates = top_k_per_group(candidates, ["document"], ROW_HASH, 1, "copy_no")
    # Avoid an anti-join: the optimizer would push it below the top-k step, sending all copies to one task.
    retained = candidates.join(duplicate_keys.rows, "document", "left").filter(
        "kept IS NOT FALSE"
    )
    return (
        rows.filter(~maybe_duplicate)
        .select("row")
        .union(retained.select("row"))
        .select("row.*")
    )


def _document_key(documents: DataFrame) -> Column:
    return F.struct(documents.doc_id, F.xxhash64(documents.text).alias("text_hash"))


class _SimilaritySearch:
    """Similarity search over at most ``row_count`` distinct sets, in tiles of ``tile_side`` by ``tile_side``."""

    def __init__(self, scheme: LshScheme, row_count: int, tile_side: int) -> None:
        self.scheme = scheme
        self.row_count = row_count
        self.tile_side = tile_side

    def join(
        self, skewed: DataFrame, other: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Run a salted join. ``skewed`` must have each ``key`` value at most once per document."""
        return salted_join(
            skewed,
            other,
            key,
            how,
            detect_hot_keys(skewed, key, at_most=self.row_count),
        )

    def labels(self, shingle_sets: DataFrame, texts: DataFrame) -> DataFrame:
        """Return each ``node`` that shares a bucket, with its ``document`` and connected component ``label``."""
        nodes = self._candidates(shingle_sets)
        texts = texts.filter(might_contain(nodes, "document"))
        # Deduplicate on a column other than the join key so AQE can still split partitions skewed by duplicate rows.
        texts = texts.join(nodes.select("document", "node"), "document").dropDuplicates(
            ["node"]
        )
        texts = materialize(texts.select("node", text_bytes(texts.text).alias("text")))

        singletons = nodes.selectExpr("*", "node AS label")
        nodes = self._merged(
            singletons,
            self._ask_leaders(singletons, self.scheme.max_distance(0.1)),
            texts,
        )
        buckets = self._open_buckets(nodes)
        if buckets.totals["crowded"]:
            nodes = self._with_rare_shingles(nodes, buckets.rows, texts)
            buckets = self._open_buckets(nodes)
        if buckets.totals["crowded"]:
            nodes = self._merged(
                nodes, self._ask_leaders(nodes, self.scheme.max_distance()), texts
            )
            buckets = self._open_buckets(nodes)
        return self._merged(
            nodes.select("node", "document", "label"),
            self._ask_the_rest(nodes, buckets.rows),
            texts,
        )

    @tidy
    def _candidates(self, shingle_sets: DataFrame) -> DataFrame:
        """Return the nodes with shared ``buckets``, their bucket ``leaders`` (smallest nodes) and their ``block``."""
        memberships = shingle_sets.selectExpr("node", "explode(bands) AS bucket")
        buckets = (
            memberships.groupBy("bucket")
            .agg(*named(leader="min(node)", members="count(*)"))
            .filter("members > 1")
        )
        collisions = self.join(
            memberships, materialize(buckets.drop("members")), "bucket"
        )
        node_buckets = collisions.groupBy("node").agg(
            *named(buckets="collect_list(bucket)", leaders="collect_set(leader)")
        )
        nodes = shingle_sets.select("node", "document", "size", "sketch").join(
            node_buckets, "node"
        )
        nodes = materialize(nodes.selectExpr("*", "array_min(leaders) AS anchor"))

        # Similar nodes usually have the same smallest leader, so their edges span only a few blocks.
        n_blocks_expr = f"ceil(sum(greatest(size, {SHINGLES_PER_SLOT})) / {SHINGLES_PER_SLOT * self.tile_side})"
        anchors = materialize(nodes.groupBy("anchor").agg(*named(blocks=n_blocks_expr)))
        block_expr = f"xxhash64(anchor, {_hash_partition_expr('blocks')}) AS block"
        return materialize(
            self.join(nodes, anchors, "anchor").selectExpr(
                "* EXCEPT (anchor, blocks)", block_expr
            )
        )

    def _ask_leaders(self, nodes: DataFrame, max_distance: int) -> DataFrame:
        """Build requests to compare each node with its smallest leader whose sketch is within ``max_distance``."""
        keyed_nodes = nodes.selectExpr("*", "struct(node, label, block) AS place")
        members = keyed_nodes.selectExpr(
            "place", "sketch", "explode(leaders) AS leader"
        ).filter("leader <> place.node")
        leaders = keyed_nodes.selectExpr(
            "node AS leader", "place AS other", "sketch AS leader_sketch"
        )
        distance_expr = " + ".join(
            f"bit_count(sketch[{i}] ^ leader_sketch[{i}])" for i in range(SKETCH_LONGS)
        )
        cross_component_pairs = self.join(members, leaders, "leader").filter(
            "place.label <> other.label"
        )
        candidate_pairs = cross_component_pairs.filter(
            f"{distance_expr} <= {max_distance}"
        )
        selected_pairs = candidate_pairs.groupBy("place").agg(
            *named(other="min(other)")
        )
        endpoints = selected_pairs.selectExpr(
            "stack(2, place, other.block, other, place.block) AS (place, partner)"
        )
        return (
            endpoints.select("place.*", "partner")
            .selectExpr("node", "label", *_BLOCK_PAIR_COLUMNS)
            .distinct()
        )

    def _open_buckets(self, nodes: DataFrame) -> SavedTable:
        """Return multi-component buckets, with the ``largest`` component and node counts ``inside``/``outside`` it."""
        size_aggs = named(
            inside="max(count)",
            outside="sum(count) - max(count)",
            largest="max_by(label, count)",
        )
        component_sizes = (
            nodes.selectExpr("label", "explode(buckets) AS bucket")
            .groupBy("bucket", "label")
            .count()
        )
        buckets = (
            component_sizes.groupBy("bucket").agg(*size_aggs).filter("outside > 0")
        )
        is_hot_expr = (
            f"outside > {min(HOT_BUCKET_THRESHOLD, self.tile_side)} AS crowded"
        )
        return save(buckets.selectExpr("*", is_hot_expr), crowded="count_if(crowded)")

    @tidy
    def _with_rare_shingles(
        self, nodes: DataFrame, buckets: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Replace each node's hot buckets with its rarest shingles, using each new bucket's smallest set as leader.

        All sets use the same shingle order, rarest first. The overlap of two sets is bounded by either one's suffix
        length (``remains``) from their first common shingle, so a shingle whose suffix is too short needs no bucket.
        """
        members = self.join(
            nodes.selectExpr("node", "explode(buckets) AS bucket"), buckets, "bucket"
        )
        node_buckets = named(
            calm="collect_list(if(crowded, NULL, bucket))", crowded="bool_or(crowded)"
        )
        node_buckets = materialize(members.groupBy("node").agg(*node_buckets))
        hot_texts = materialize(
            texts.join(node_buckets.filter("crowded"), "node", "left_semi")
        )
        shingles = hot_texts.mapInArrow(
            partial(_extract_shingles, self.scheme.width),
            "node long, size long, shingle long",
        )

        shingle_aggs = named(frequency="count(*)", smallest="min(size)")
        shared_shingles = materialize(
            shingles.groupBy("shingle").agg(*shingle_aggs).filter("frequency > 1")
        )
        suffix_length = "row_number() OVER (PARTITION BY node ORDER BY frequency DESC, shingle DESC) AS remains"
        numer, denom = self.scheme.threshold.as_integer_ratio()
        in_prefix = f"{denom}L * remains >= {numer} * size AND {denom + numer}L * remains >= {numer} * (size + smallest)"
        # Both join sides come directly from a shuffle, so AQE can split partitions skewed by template shingles.
        prefixes = materialize(
            shingles.join(shared_shingles, "shingle")
            .selectExpr("*", suffix_length)
            .filter(in_prefix)
        )

        leaders = prefixes.groupBy("shingle").agg(
            *named(leader="min_by(node, struct(size, node))", members="count(*)")
        )
        collisions = prefixes.join(
            materialize(leaders.filter("members > 1")), "shingle"
        )
        prefix_buckets = collisions.groupBy("node").agg(
            *named(rare="collect_list(shingle)", leaders="collect_set(leader)")
        )
        joined = (
            nodes.drop("buckets")
            .join(node_buckets, "node", "left")
            .join(prefix_buckets, "node", "left")
        )
        buckets_expr = "concat(nvl(calm, array()), nvl(rare, array())) AS buckets"
        return materialize(
            joined.selectExpr("* EXCEPT (calm, crowded, rare)", buckets_expr)
        )

    def _ask_the_rest(self, nodes: DataFrame, buckets: DataFrame) -> DataFrame:
        """Build comparison requests for all cross-component pairs that share a bucket and have similar sketches."""
        members = nodes.selectExpr(
            "node", "label", "block", "size", "sketch", "explode(buckets) AS bucket"
        )
        tile_side = self.tile_side
        # The largest component's slices are numbered last. A small bucket is a single slice.
        buckets = buckets.selectExpr(
            "bucket",
            f"if(inside + outside > {tile_side}, largest, NULL) AS largest",
            f"ceil(outside / {tile_side}) AS outer_slices",
            f"if(inside + outside > {tile_side}, ceil(inside / {tile_side}), 0) AS inner_slices",
        )
        sliced = self.join(members, buckets, "bucket").selectExpr(
            *members.columns,
            f"if(label = largest, outer_slices + {_hash_partition_expr('inner_slices')}, {_hash_partition_expr('outer_slices')}) AS slice",
            "explode(sequence(0L, outer_slices + if(label = largest, 0, inner_slices) - 1)) AS other",
        )
        tiled = sliced.selectExpr(
            "* EXCEPT (other)",
            "least(slice, other) AS low",
            "greatest(slice, other) AS high",
        )
        compare = partial(_compare_sketches, self.scheme, self.scheme.max_distance())
        node_lists = map_groups(
            tiled,
            ["bucket", "low", "high"],
            compare,
            "low long, high long, nodes array<long>",
        )
        # Similar nodes share many buckets, so the node lists for a block pair are mostly duplicates.
        merged = node_lists.groupBy("low", "high").agg(
            *named(nodes="array_distinct(flatten(collect_list(nodes)))")
        )
        return merged.selectExpr("low", "high", "explode(nodes) AS node").join(
            nodes.select("node", "label"), "node"
        )

    def _merged(
        self, nodes: DataFrame, requests: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Verify ``requests`` (``node``, ``label`` and block pair ``low``, ``high``) and relabel merged components."""
        request_texts = requests.join(texts, "node")
        edges = map_groups(
            request_texts,
            ["low", "high"],
            partial(_find_spanning_edges, self.scheme),
            "low long, high long",
        )
        labelled = self.join(
            nodes.drop("leaders"),
            component_labels(edges).toDF("label", "merged"),
            "label",
            "left",
        )
        return materialize(
            labelled.withColumn("label", F.coalesce("merged", "label")).drop("merged")
        )


def _extract_shingles(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        shingle_sets = ShingleSets(batch["text"].to_pylist(), width)
        nodes, sizes = (
            np.repeat(values, shingle_sets.sizes)
            for values in (batch["node"].to_numpy(), shingle_sets.sizes)
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "size": sizes,
                "shingle": shingle_sets.values.view(np.int64),
            }
        )
    release_memory()


def _hash_partition_expr(n_partitions: str) -> str:
    """Build SQL that range-partitions nodes on a common hash, so a slice of any bucket overlaps only a few blocks."""
    return f"shiftright(shiftrightunsigned(xxhash64(node), 32) * {n_partitions}, 32)"


def _compare_sketches(
    scheme: LshScheme, max_distance: int, tile: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield each block pair that has candidate edges in the tile, with the endpoint nodes of those edges."""
    nodes, labels, blocks, sizes, slices = (
        tile[name].to_numpy() for name in ("node", "label", "block", "size", "slice")
    )
    sketches = tile["sketch"].flatten().to_numpy().reshape(-1, SKETCH_LONGS)
    left_rows, right_rows = (
        np.flatnonzero(slices == tile[name][0].as_py()) for name in ("low", "high")
    )
    src, dst = np.nonzero(
        sketch_distances(sketches[left_rows], sketches[right_rows]) <= max_distance
    )
    src, dst = left_rows[src], right_rows[dst]
    is_candidate = scheme.reaches(
        np.minimum(sizes[src], sizes[dst]), np.maximum(sizes[src], sizes[dst])
    )
    is_candidate &= labels[src] != labels[dst]
    if not is_candidate.any():
        return
    src, dst = src[is_candidate], dst[is_candidate]

    distinct_blocks, block_indices = np.unique(blocks, return_inverse=True)
    has_candidate = np.zeros((len(tile), len(distinct_blocks)), bool)
    has_candidate[src, block_indices[dst]] = has_candidate[dst, block_indices[src]] = (
        True
    )
    rows, partner_blocks = np.nonzero(has_candidate)
    low, high = np.sort([block_indices[rows], partner_blocks], axis=0)
    order = np.lexsort((high, low))
    for start, end in pairwise(
        run_bounds(low[order] * len(distinct_blocks) + high[order])
    ):
        yield distinct_blocks[low[order[start]]], distinct_blocks[
            high[order[start]]
        ], nodes[rows[order[start:end]]]


def _find_spanning_edges(scheme: LshScheme, meeting: pa.RecordBatch) -> Iterable[tuple]:
    """Return edges connecting the labels of all near-duplicate texts in the batch, at most one edge per text."""
    shingle_sets = ShingleSets(meeting["text"].to_pylist(), scheme.width)
    overlaps = shingle_sets.overlaps()
    adjacency = scheme.reaches(
        overlaps, shingle_sets.sizes[:, None] + shingle_sets.sizes - overlaps
    )
    labels = meeting["label"].to_numpy()

    min_labels = labels.copy()
    unvisited = np.ones(len(labels), bool)
    for start in np.argsort(labels):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            min_labels[frontier], unvisited[frontier] = labels[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    is_relabelled = min_labels != labels
    return set(zip(min_labels[is_relabelled].tolist(), labels[is_relabelled].tolist()))
