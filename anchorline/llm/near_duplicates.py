"""Near-duplicate detection over multisets (bags) of word shingles.

Two texts share an edge if their weighted Jaccard similarity meets a threshold, and each connected
component is a duplicate class. No step enumerates all pairs in a group:

1. Exact duplicates are collapsed into one *variant*, which has a banded BagMinHash signature.
2. The best-connected variant in each LSH bucket is its *leader* and the rest are its *followers*. A
   leader and all its followers form a *leader group*, so variants sharing a bucket share a group.
3. Followers are verified against their leader. This fully resolves a group of near-identical texts.
4. An *unmatched* follower, one that fails verification, may still match another follower. A prefix
   filter prunes the pairs that cannot match, and the rest are compared in tiles of bounded size.

Edges are always verified on the full multisets. False negatives only occur when two texts share no
band.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    row_number,
    struct,
    unhex,
    when,
    xxhash64,
)

from anchorline.llm.bagminhash import (
    Banding,
    add_bands,
    to_occurrence_sets,
    build_shingle_bags,
)
from anchorline.llm.columns import add_text_columns, unpack_row, pack_row, clean_text
from anchorline.operators.components import connected_components
from anchorline.operators.lanes import lookup_join, spread_join, with_group_totals
from anchorline.sources.workspace import materialize, scratch

# Overhead added to each variant's shingle count when sizing blocks, to also bound variants per block.
_VARIANT_WEIGHT = 1000
_TILE_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and performance settings for near-duplicate detection.

    `miss_chance` bounds the probability that two texts exactly at the threshold share no band. A
    tile holds two blocks of about `block_shingles` shingles each.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-6
    block_shingles: int = 500_000
    seed: int = 0


def duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `class_id` (smallest id) and `class_size` (row count) for each row's duplicate class.

    The full text is lowercased and tokenized on ASCII whitespace. A text shorter than one shingle
    only matches texts with the same words; null, empty and blank texts form one class. Every row
    counts as a document, even if its id is null or duplicated, and `class_id` is null only if all
    ids in the class are null. Empty input produces empty output.
    """
    labeled_docs = _assign_duplicate_classes(docs, config, id_col, text_col)
    return unpack_row(
        labeled_docs,
        class_id=coalesce("class_id", "id"),
        class_size=coalesce("class_size", lit(1)),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id from each class found by `duplicate_classes`."""
    labeled_docs = _assign_duplicate_classes(docs, config, id_col, text_col)
    representatives = labeled_docs.filter("keeps AND id <=> class_id").dropDuplicates(
        ["fingerprint"]
    )
    return unpack_row(
        labeled_docs.filter("class_size IS NULL").unionByName(representatives)
    )


def _assign_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return the packed rows with their class columns, which are null for singletons."""
    text = clean_text(text_col)
    key_cols = [col(id_col).alias("id"), unhex(md5(text)).alias("fingerprint")]
    with scratch("near-duplicates") as materialize_temp:
        texts = docs.select(*key_cols, text.alias("text"))
        variants = materialize_temp(_build_variants(texts, config))
        edges = _find_duplicate_edges(texts, variants, config, materialize_temp)
        classes = materialize(
            _assign_variant_classes(variants, connected_components(edges)),
            "duplicate-classes",
        )
    return lookup_join(
        docs.select(pack_row(), *key_cols), classes, ["fingerprint"], "id", "left"
    )


def _build_variants(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with a unique `node` id.

    Signatures are computed before the shuffle, in the tasks that read the texts.
    """
    banding = Banding.for_threshold(config.threshold, config.miss_chance)
    return (
        add_bands(texts, banding, config.shingle_words, config.seed)
        .groupBy("fingerprint", "bands")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _find_duplicate_edges(
    texts: DataFrame,
    variants: DataFrame,
    config: SimilarityConfig,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return enough verified edges (`a`, `b`) to connect all matching variants that share a band.

    The skew-aware joins in `operators.lanes` read their input twice, so each starts from a
    materialized table. Nesting them in one query plan would double its size and recompute stages.
    """
    collisions = materialize_temp(_find_bucket_collisions(variants))
    colliding_variants = variants.join(collisions.select("node").distinct(), "node")
    colliding_variants = materialize_temp(
        colliding_variants.select("fingerprint", "first_id", "node")
    )
    bags = materialize_temp(
        _build_variant_bags(texts, colliding_variants, config.shingle_words)
    )
    candidates = materialize_temp(_assign_leaders(collisions).join(bags, "node"))
    followers = materialize_temp(_verify_candidates(candidates, bags, config.threshold))
    unresolved = materialize_temp(
        _find_unresolved_followers(followers).join(bags, "node")
    )
    prefixes = materialize_temp(_compute_prefix_shingles(unresolved, config.threshold))
    pools = materialize_temp(_build_candidate_pools(prefixes, config.threshold))
    leader_edges = followers.filter("linked").selectExpr("leader AS a", "node AS b")
    return leader_edges.union(_links_in_pools(pools, bags, config, materialize_temp))


def _find_bucket_collisions(variants: DataFrame) -> DataFrame:
    """Return the members of each LSH bucket that holds more than one variant.

    `reach` is the total size of the shared buckets a variant belongs to.
    """
    buckets = variants.select("node", explode("bands").alias("band"))
    bucket_size = count("*").alias("crowd")
    collisions = with_group_totals(
        buckets, ["band"], "node", [bucket_size], having="crowd > 1"
    )
    total_bucket_size = F.sum("crowd").over(Window.partitionBy("node"))
    return collisions.select("band", "node", total_bucket_size.alias("reach"))


def _assign_leaders(collisions: DataFrame) -> DataFrame:
    """Return each follower with its distinct `leaders`, at most one per band."""
    leader = F.max(struct("reach", "node")).getField("node").alias("leader")
    with_leaders = with_group_totals(collisions, ["band"], "node", [leader])
    return (
        with_leaders.filter("node != leader")
        .groupBy("node")
        .agg(collect_set("leader").alias("leaders"))
    )


def _build_variant_bags(
    texts: DataFrame, variants: DataFrame, shingle_words: int
) -> DataFrame:
    """Build the set of shingle occurrences for each given variant, from one copy of its text."""

    def shingle_batch(batch: pa.Array) -> dict:
        return {"bag": to_occurrence_sets(build_shingle_bags(batch, shingle_words))}

    matched_texts = lookup_join(texts, variants, ["fingerprint"], "id")
    variant_texts = (
        matched_texts.filter("id <=> first_id").select("node", "text").distinct()
    )
    return add_text_columns(
        variant_texts, "text", shingle_batch, "bag array<long>"
    ).drop("text")


def _verify_candidates(
    candidates: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    followers = candidates.select(explode("leaders").alias("leader"), "node", "bag")
    leaders = bags.selectExpr("node AS leader", "bag AS leader_bag")
    pairs = spread_join(followers, leaders, ["leader"], "node").selectExpr(
        "leader",
        "node",
        "size(bag) AS size",
        "size(bag) + size(leader_bag) AS together",
        "size(array_intersect(bag, leader_bag)) AS overlap",
    )
    is_match = pairs.overlap / (pairs.together - pairs.overlap) >= threshold
    return pairs.select("leader", "node", "size", is_match.alias("linked"))


def _find_unresolved_followers(followers: DataFrame) -> DataFrame:
    """Return all followers of leaders that have multiple followers, at least one unmatched."""
    aggregates = [count("*").alias("members"), bool_and("linked").alias("settled")]
    return with_group_totals(
        followers, ["leader"], "node", aggregates, having="members > 1 AND NOT settled"
    ).select(followers.columns)


def _compute_prefix_shingles(unresolved: DataFrame, threshold: float) -> DataFrame:
    """Return the prefix shingles: those that could be the first shared by two matching followers.

    Within each unresolved leader group, shingles are ordered by ascending frequency. A follower's
    `loss` at a shingle is the number of its earlier shingles divided by the number remaining,
    including that one. The similarity of two followers is at most 1 / (1 + the sum of their losses
    at their first shared shingle).
    """
    postings = (
        unresolved.withColumn("shingle", explode("bag"))
        .withColumn("shingle", xxhash64("leader", "shingle"))
        .drop("bag")
    )
    doc_frequency = count("*").alias("holders")
    shared_postings = with_group_totals(
        postings, ["shingle"], "node", [doc_frequency], having="holders > 1"
    )
    frequency_window = Window.partitionBy("leader", "node").orderBy(
        desc("holders"), "shingle"
    )
    ranked = shared_postings.withColumn(
        "loss", col("size") / row_number().over(frequency_window) - 1
    )
    return ranked.filter(_is_within_loss_bound(col("loss"), threshold)).drop("holders")


def _build_candidate_pools(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Group followers into pools so that every edge of an unmatched follower falls within a pool.

    Followers that share a shingle join the pool of the unmatched follower with the lowest loss at
    that shingle. This is usually the same follower for all shingles of a shared passage, so each
    follower ends up in only a few pools.
    """
    aggregates = [
        count("*").alias("holders"),
        F.min("loss").alias("least_loss"),
        F.min(when(~col("linked"), struct("loss", "node"))).alias("outsider"),
    ]
    shared_prefixes = with_group_totals(
        prefixes,
        ["shingle"],
        "node",
        aggregates,
        having="holders > 1 AND outsider IS NOT NULL",
    )
    return (
        shared_prefixes.filter(
            _is_within_loss_bound(
                expr("loss + if(linked, outsider.loss, least_loss)"), threshold
            )
        )
        .select(
            xxhash64("leader", "outsider.node").alias("pool"), "node", "size", "linked"
        )
        .distinct()
    )


def _is_within_loss_bound(loss: Column, threshold: float) -> Column:
    return loss <= 1 / threshold - 1 + 1e-9


def _links_in_pools(
    pools: DataFrame,
    bags: DataFrame,
    config: SimilarityConfig,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return edges that connect the near duplicates within each pool.

    Each pool is hash-partitioned into blocks, and every block of unmatched followers is compared
    with every other block.
    """

    def count_blocks(predicate: str) -> Column:
        total_weight = expr(f"sum(if({predicate}, size + {_VARIANT_WEIGHT}, 0))")
        return ceil(total_weight / config.block_shingles)

    aggregates = [
        count("*").alias("members"),
        count_blocks("NOT linked").alias("outer_blocks"),
        count_blocks("linked").alias("inner_blocks"),
    ]
    block_assignments = with_group_totals(
        pools, ["pool"], "node", aggregates, having="members > 1 AND outer_blocks > 0"
    ).selectExpr(
        "pool",
        "node",
        "outer_blocks + inner_blocks AS blocks",
        "if(linked, outer_blocks, blocks) AS partners",
        "if(linked, outer_blocks + pmod(xxhash64(node), inner_blocks),"
        " pmod(xxhash64(node), outer_blocks)) AS block",
    )
    tiles = (
        materialize_temp(block_assignments)
        .join(bags, "node")
        .selectExpr("*", "explode(sequence(0, partners - 1)) AS partner")
        .filter("partner != block OR blocks = 1")
        .selectExpr("pool", "sort_array(array(block, partner)) AS tile", "node", "bag")
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        roots = nodes[
            _find_component_roots(
                _compute_jaccard_matrix(tile["bag"]) >= config.threshold
            )
        ]
        return pa.table({"a": roots[roots != nodes], "b": nodes[roots != nodes]})

    return tiles.groupBy("pool", "tile").applyInArrow(find_tile_edges, "a long, b long")


def _compute_jaccard_matrix(bags: pa.ChunkedArray) -> np.ndarray:
    """Compute a tile's Jaccard matrix by multiplying incidence matrices of its shared shingles."""
    sizes = pc.list_value_length(bags).to_numpy()
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    _, shingle_ids, doc_frequencies = np.unique(
        pc.list_flatten(bags), return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies > 1
    row_indices = row_indices[is_shared[shingle_ids]]
    col_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    overlaps = np.zeros((len(sizes), len(sizes)))
    for offset in range(0, is_shared.sum(), _TILE_COLUMNS):
        in_slice = (col_indices >= offset) & (col_indices < offset + _TILE_COLUMNS)
        incidence = np.zeros(
            (len(sizes), min(is_shared.sum() - offset, _TILE_COLUMNS)), np.float32
        )
        incidence[row_indices[in_slice], col_indices[in_slice] - offset] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, sizes)
    return overlaps / (sizes[:, None] + sizes - overlaps)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component.

    `adjacency` must be symmetric and include self-loops.
    """
    roots = np.arange(len(adjacency))
    while True:
        min_neighbor_roots = np.where(adjacency, roots, len(roots)).min(axis=1)
        if np.array_equal(min_neighbor_roots, roots):
            return roots
        roots = min_neighbor_roots[min_neighbor_roots]


def _assign_variant_classes(variants: DataFrame, components: DataFrame) -> DataFrame:
    """Assign a class to each variant that has exact or near duplicates.

    `keeps` flags the variant containing the class's representative row.
    """
    members = (
        variants.drop("bands")
        .join(components, "node", "left")
        .filter("copies > 1 OR label IS NOT NULL")
        .withColumn("label", coalesce("label", "node"))
    )
    aggregates = [
        F.min(struct(isnull("first_id"), "first_id", "fingerprint")).alias("head"),
        F.sum("copies").alias("class_size"),
    ]
    return with_group_totals(members, ["label"], "node", aggregates).selectExpr(
        "fingerprint",
        "head.first_id AS class_id",
        "class_size",
        "fingerprint = head.fingerprint AS keeps",
    )
