"""Near-duplicate detection by chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree routes a document to a branch keyed by a few of its MinHash tokens, and recursively splits
nodes that are still large. Similar documents are likely to reach the same small node, where all
pairs are compared. Independent trees recover the pairs that any single tree misses.

Most trees find the same pairs, and a cluster of near duplicates never splits. Nodes are therefore
processed in two passes, neither of which materializes a row per pair:

1. Documents that share a root node are grouped into *blocks* by the minimum id they collide with.
   Each block is compared exhaustively on full shingle sets, once across all trees, and emits only
   spanning edges. The connected components of these edges are the *classes*.
2. A node contained in one block or one class is resolved. Other nodes are split until few of their
   documents lie outside the largest class. These *outsiders* are screened against the whole node
   by sketch, and the resulting candidates are verified on full sets, once per pair of blocks.

A node that splitting fails to shrink is also screened exhaustively, in tiles of bounded size and
merged with the corresponding nodes of the other trees.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    struct,
    substring,
    xxhash64,
)

from cabstand.llm import shingles
from cabstand.llm.batches import Batches, map_groups, iter_runs, apply_text_udf, unpack
from cabstand.llm.tables import (
    Store,
    with_row_key,
    materialize_for_application,
    working_tables,
)
from cabstand.operators.components import connected_components
from cabstand.operators.joins import join_aggregate, apply_bloom_filter, union_all

_NUM_BRANCHES = 4
_STEP_SURVIVAL_PROBABILITY = 0.4
_MAX_STEP_TOKENS = 8
_MIN_TOKENS = 128

# Number of trees that also split their large nodes into blocks. The overlap connects huge classes.
_JOINING_TREES = 2

# When sizing blocks, this many shingles count as one document.
_SHINGLES_PER_DOCUMENT = 4096

_EDGE_SCHEMA = "id long, other long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall target for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. A pair exactly at the threshold is found with probability ``recall``,
    and more similar pairs with higher probability. ``node_size`` is the target number of documents
    per node or block; blocks of long documents hold fewer.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.9999
    node_size: int = 256

    def __post_init__(self) -> None:
        sizes_valid = min(self.shingle_words, self.node_size) >= 1
        if not (
            sizes_valid
            and 100 * _STEP_SURVIVAL_PROBABILITY <= self.percent <= 100
            and 0 < self.recall < 1
        ):
            raise ValueError(
                f"need positive sizes, 40 to 100 percent and a recall below 1: {self}"
            )

    @property
    def step_tokens(self) -> int:
        """Tokens per branch key: the most that preserve a matching pair's minimum survival rate."""
        counts = range(1, _MAX_STEP_TOKENS + 1)
        return max(
            n for n in counts if (self.percent / 100) ** n >= _STEP_SURVIVAL_PROBABILITY
        )

    @property
    def n_trees(self) -> int:
        """Number of trees needed to keep the miss rate within ``(1 - recall) / 2`` at any depth."""
        step_prob = min((self.percent / 100) ** self.step_tokens, 0.99)
        survival_prob = 1.0
        for _ in range(100):
            survival_prob = 1 - (1 - step_prob * survival_prob) ** _NUM_BRANCHES
        return math.ceil(
            math.log((1 - self.recall) / 2) / math.log(1 - step_prob * survival_prob)
        )

    @property
    def n_tokens(self) -> int:
        """Sketch length, large enough to give each tree its own root-level tokens."""
        return max(self.n_trees * self.step_tokens, _MIN_TOKENS)

    @property
    def fewest_agreements(self) -> int:
        """Matching tokens needed to pass screening, with a miss rate within ``(1 - recall) / 2``."""
        n = self.n_tokens
        p = self.percent / 100
        miss_prob = 0.0
        for k in range(n):
            miss_prob += math.comb(n, k) * p**k * (1 - p) ** (n - k)
            if miss_prob > (1 - self.recall) / 2:
                return k
        return n


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum connected id) per row.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle becomes
    a single shingle. Null texts and texts without words match nothing. Rows with a null id also
    match nothing and get a null component. Rows that share an id combine the matches of all their
    texts. The threshold is inclusive. Texts are never truncated, other columns are ignored, and
    empty input returns no rows.
    """
    rows = docs.select(col("doc_id").cast("long").alias("id"), "text")
    sketch_fn = partial(shingles.sketches, config.shingle_words, config.n_tokens)
    sketch_column = apply_text_udf(
        rows, sketch_fn, "n_shingles long, digest binary, tokens binary"
    )
    with working_tables(docs.sparkSession) as store:
        sketches = store(
            rows.select("id", sketch_column.alias("own")).select("id", "own.*")
        )
        eligible = sketches.filter("id IS NOT NULL AND n_shingles > 0")
        by_digest = eligible.groupBy("digest", "n_shingles", "tokens")
        distinct_sketches = store(by_digest.agg(F.min("id").alias("id")))
        canonical_ids = distinct_sketches.select("digest", col("id").alias("other"))
        exact_edges = (
            eligible.join(canonical_ids, "digest")
            .filter("id > other")
            .select("id", "other")
        )
        near_edges = _find_edges(rows, distinct_sketches.drop("digest"), config, store)
        components = connected_components(near_edges.unionByName(exact_edges)).toDF(
            "id", "component"
        )
        labelled = sketches.join(components, "id", "left").selectExpr(
            "id AS doc_id", "n_shingles", "coalesce(component, id) AS component_id"
        )
        return materialize_for_application(labelled)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per component, choosing the minimum id and then the minimum text.

    All rows with a null id are kept.
    """
    components = find_near_duplicates(docs, config)
    duplicate_ids = components.filter("doc_id > component_id").select(
        col("doc_id").alias("id")
    )
    rows = with_row_key(docs.filter("doc_id IS NOT NULL")).select("id", "row")
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("row.text"))
    first_rows = rows.withColumn("number", row_number).filter("number = 1")
    return (
        first_rows.join(duplicate_ids, "id", "left_anti")
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def _find_edges(
    rows: DataFrame, sketches: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return verified (``id``, ``other``) edges spanning the components of distinct shingle sets."""
    members = store(_build_root_nodes(sketches, config))
    candidates = store(_assign_blocks(members, sketches, config))
    texts = apply_bloom_filter(rows, candidates, ["id"]).join(
        candidates, "id", "left_semi"
    )
    packed = apply_text_udf(
        texts, partial(shingles.packed_sets, config.shingle_words), "binary"
    )
    full_sets = store(texts.dropDuplicates().select("id", packed.alias("shingles")))

    def verify_candidates(assignments: DataFrame) -> DataFrame:
        compare_fn = partial(_find_spanning_edges, config.percent)
        return map_groups(
            assignments.join(full_sets, "id"), "block", compare_fn, _EDGE_SCHEMA
        )

    large_nodes = members.filter(f"tree < {_JOINING_TREES} AND n_blocks > 1")
    overlapping_blocks = large_nodes.select("id", _block_id("node"))
    initial_edges = store(
        verify_candidates(candidates.select("id", "block").union(overlapping_blocks))
    )
    classes = connected_components(initial_edges).toDF("id", "class")
    labelled = candidates.join(classes, "id", "left").withColumn(
        "class", coalesce("class", "id")
    )
    leaves = _split_to_leaves(
        members.select("node", "id").join(labelled, "id"), config, store
    )
    screen_fn = partial(_screen_candidates, config.fewest_agreements)
    tiles = _assign_tiles(_merge_leaves(leaves, config), config)
    assignments = map_groups(tiles, "tile", screen_fn, "id long, block long")
    return initial_edges.union(verify_candidates(assignments.distinct()))


def _build_root_nodes(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each ``id`` a ``node`` per ``tree``, with its minimum id ``least``; drop singletons."""
    width = config.step_tokens * shingles.TOKEN_DTYPE.itemsize
    node_ids = (
        xxhash64(lit(tree), substring("tokens", 1 + tree * width, width))
        for tree in range(config.n_trees)
    )
    members = sketches.select(
        "id", "n_shingles", posexplode(array(*node_ids)).alias("tree", "node")
    )
    nodes = members.groupBy("node").agg(
        F.min("id").alias("least"), F.max("id").alias("greatest"), _n_blocks(config)
    )
    return join_aggregate(
        members.drop("n_shingles"), nodes.filter("least < greatest"), "node"
    )


def _assign_blocks(
    members: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``tokens`` and a single ``block`` for each ``id`` that shares a node."""
    candidates = (
        members.groupBy("id").agg(F.min("least").alias("least")).join(sketches, "id")
    )
    block_counts = candidates.groupBy("least").agg(_n_blocks(config))
    return join_aggregate(candidates, block_counts, "least").select(
        "id", "tokens", _block_id("least")
    )


def _n_blocks(config: SimilarityConfig) -> Column:
    weighted_count = F.sum(
        greatest(col("n_shingles") / _SHINGLES_PER_DOCUMENT, lit(1.0))
    )
    return ceil(weighted_count / config.node_size).alias("n_blocks")


def _block_id(group_key: str) -> Column:
    return xxhash64(group_key, pmod(xxhash64(group_key, "id"), "n_blocks")).alias(
        "block"
    )


def _split_to_leaves(
    members: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Split unresolved nodes level by level and return the members of the resulting leaves.

    A node is split further only if it is at most half its parent's size. This keeps the depth
    logarithmic, and the four branches together never hold more pairs than the parent.
    """
    level = members.withColumn("parent_size", lit(None).cast("long"))
    leaves = []
    while True:
        level = store(_filter_unresolved_nodes(level))
        is_leaf = F.expr(
            f"outsiders <= {config.node_size} OR (2 * size > parent_size) IS TRUE"
        )
        leaves.append(level.filter(is_leaf))
        if level.filter(~is_leaf).isEmpty():
            return union_all(leaves)
        children = array(
            *(_child_node_id(branch, config) for branch in range(_NUM_BRANCHES))
        )
        level = level.filter(~is_leaf).select(
            explode(children).alias("node"),
            *("id", "tokens", "block", "class"),
            col("size").alias("parent_size"),
        )


def _filter_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Keep members of nodes that span multiple blocks and classes, and attach node statistics."""
    class_stats = members.groupBy("node", "class").agg(
        count("*").alias("size"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    node_stats = class_stats.groupBy("node").agg(
        F.sum("size").alias("size"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
        F.max(struct("size", "class"))["class"].alias("main_class"),
        (F.min("low") < F.max("high")).alias("spans_blocks"),
    )
    return join_aggregate(
        members, node_stats.filter("spans_blocks AND outsiders > 0"), "node"
    )


def _child_node_id(branch: int, config: SimilarityConfig) -> Column:
    """Compute a branch's child node id by hashing tokens at positions seeded by the parent node."""
    width = shingles.TOKEN_DTYPE.itemsize
    steps = range(config.step_tokens)
    hashes = (xxhash64("node", lit(branch), lit(step)) for step in steps)
    positions = (pmod(h, config.n_tokens).cast("int") * width + 1 for h in hashes)
    return xxhash64(
        "node", lit(branch), *(substring("tokens", pos, width) for pos in positions)
    )


def _merge_leaves(leaves: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Merge leaves with the same main class, since every tree and branch rediscovers that class.

    Applies to large leaves, and to small leaves where the class is at least a quarter of the members.
    """
    should_merge = f"size > {config.node_size} OR 4 * (size - outsiders) >= size"
    node = F.expr(f"IF({should_merge}, xxhash64(main_class), node) AS node")
    is_outsider = (col("class") != col("main_class")).alias("is_outsider")
    return leaves.select(node, "id", "tokens", "block", "class", is_outsider).distinct()


def _assign_tiles(leaves: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Split each leaf into tiles so that each outsider shares a tile with every other member.

    Members are partitioned by block, with outsiders in the first partitions and the main class in
    the rest. A tile is a pair of partitions, at least one of which holds outsiders.
    """
    count_exprs = {
        "outer_parts": "count_if(is_outsider)",
        "inner_parts": "count_if(NOT is_outsider)",
    }
    partition_counts = leaves.groupBy("node").agg(
        *(
            ceil(F.expr(expr) / config.node_size).alias(name)
            for name, expr in count_exprs.items()
        )
    )
    partition_expr = "IF(is_outsider, pmod(block, outer_parts), outer_parts + pmod(block, inner_parts))"
    partitioned = join_aggregate(leaves, partition_counts, "node").withColumn(
        "part", F.expr(partition_expr)
    )
    partners_expr = "array_remove(sequence(0, outer_parts - 1 + IF(is_outsider, inner_parts, 0)), part)"
    tile_expr = "xxhash64(node, least(part, partner), greatest(part, partner)) AS tile"
    paired = partitioned.withColumn("partner", explode(F.expr(partners_expr)))
    return paired.selectExpr(tile_expr, "id", "tokens", "block", "class", "is_outsider")


def _screen_candidates(fewest_agreements: int, tiles: pa.RecordBatch) -> Batches:
    """Yield each ``id`` whose sketch matches one in another block and class, keyed by block pair."""
    tokens = unpack(tiles["tokens"], shingles.TOKEN_DTYPE)[0].reshape(len(tiles), -1)
    ids, blocks, classes = (tiles[name].to_numpy() for name in ("id", "block", "class"))
    is_outsider = np.asarray(tiles["is_outsider"])
    assignments = set()
    for tile in iter_runs(tiles["tile"]):
        outsiders = tile.start + np.flatnonzero(is_outsider[tile])
        if not len(outsiders):
            continue
        is_match = (
            shingles.count_matching_tokens(tokens[outsiders], tokens[tile])
            >= fewest_agreements
        )
        is_match &= blocks[outsiders, None] != blocks[tile]
        is_match &= classes[outsiders, None] != classes[tile]
        for left, right, matrix in (
            (outsiders, tile, is_match),
            (tile, outsiders, is_match.T),
        ):
            for block in np.unique(blocks[right][matrix.any(axis=0)]):
                has_match = matrix[:, blocks[right] == block].any(axis=1)
                pair_keys = blocks[left][has_match] + block
                assignments.update(
                    zip(ids[left][has_match].tolist(), pair_keys.tolist())
                )
    yield _pairs_to_batch(list(assignments), "block")


def _find_spanning_edges(percent: int, blocks: pa.RecordBatch) -> Batches:
    """Compare all pairs in each block and link each ``id`` to one ``other`` in its component."""
    edges = []
    for block in map(blocks.__getitem__, iter_runs(blocks["block"])):
        if len(block) > 1:
            adjacency = shingles.jaccard_adjacency(
                *unpack(block["shingles"], np.uint64), percent
            )
            ids = block["id"].to_numpy()
            root_ids = ids[shingles.first_reachable(adjacency)]
            edges += zip(
                ids[ids != root_ids].tolist(), root_ids[ids != root_ids].tolist()
            )
    yield _pairs_to_batch(edges, "other")


def _pairs_to_batch(pairs: list[tuple[int, int]], second_column: str) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(pairs, np.int64).reshape(-1, 2).T), ["id", second_column]
    )
