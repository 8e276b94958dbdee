"""Approximate nearest neighbours by a hash-prefix forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a vector with a string of bits, one per random hyperplane, and is just the sorted
array of these labels: the vectors that share a prefix are one stretch of it. A query descends every
tree to its longest matching prefix. Then all trees ascend in step, one bit at a time, until enough
candidates have come into view, and those are ranked by their exact Euclidean distance.

All trees put the same digit before their bits: the number of the vector's cell. The forest is
stored by that digit, and a query visits only the cells nearest to it. A large cell is dealt at
random into shards of bounded size, which the queries visit in blocks, so no group of equal or
similar vectors or queries can overload a task.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    row_number,
    size,
    struct,
)
from pyspark.sql.types import StructType

from anchorline.llm.cells import fit_centroids, assign_cells, find_nearest_cells
from anchorline.llm.prefix_trees import LABEL_BITS, Shard, compute_hash_labels
from anchorline.llm.repeats import split_by_id_frequency
from anchorline.llm.sampling import sample_rows
from anchorline.operators.lanes import lookup_join
from anchorline.sources.keyed import in_list_sql
from anchorline.sources.tables import small_table
from anchorline.sources.workspace import materialize

_QUERIES_PER_BLOCK = 8192
# Finding a query's place in a shard takes about as long as ranking this many candidates.
_VISIT_COST = 2000
_RESULT_SCHEMA = "query_id long, neighbour_id long, distance double"
# NaN is the largest number here, and `array_contains` is null if it finds nothing beside a null.
_VALID_VECTOR_PREDICATE = (
    "id IS NOT NULL AND (array_max(vector) > 0 OR array_min(vector) < 0)"
    " AND array_max(vector) < float('inf') AND NOT array_contains(vector, float('-inf'))"
)


@dataclass(frozen=True)
class Forest:
    """`shards` is a stored table with one row per shard. `planes` has a column per label bit.

    `centres` and `sizes` go by cell.
    """

    shards: DataFrame
    centres: np.ndarray
    sizes: np.ndarray
    planes: np.ndarray


class SearchParams(NamedTuple):
    """A query visits its nearest `cells`, and ranks `candidates` vectors of each shard there."""

    cells: int
    candidates: int


def build_forest(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    trees: int = 128,
    shard_size: int = 16_384,
    max_cells: int = 1024,
    examples_per_cell: int = 50,
    seed: int = 0,
) -> Forest:
    """Index every usable vector under its integer id.

    There is a cell for every `shard_size` vectors. Beyond `max_cells`, the cells get more shards.
    Only their centres come from a sample, of at most `examples_per_cell` vectors for each.

    A row takes no part if its id is null, or its vector is null, zero, holds a null or non-finite
    component, or has another length than most. Of the vectors under one id, the smallest counts.
    An empty table gives a forest in which nothing is found.
    """
    rows = _select_vectors(vectors, id_col, vector_col)
    lengths = (
        rows.filter(_VALID_VECTOR_PREDICATE)
        .groupBy(size("vector").alias("length"))
        .count()
    )
    dimensions, count = lengths.orderBy(desc("count"), "length").first() or (1, 0)
    usable = _filter_valid_vectors(rows, dimensions)
    planes = np.random.default_rng(seed).standard_normal(
        (dimensions, trees * LABEL_BITS)
    )

    cell_count = min(math.ceil(count / shard_size), max_cells)
    sample = sample_rows(usable, cell_count * examples_per_cell, seed).toArrow()[
        "vector"
    ]
    examples = (
        _to_matrix(sample, dimensions) if len(sample) else np.zeros((1, dimensions))
    )
    centres = fit_centroids(examples.astype(np.float64), max(cell_count, 1))
    cell = _assign_cell(centres).alias("cell")
    spans = (
        _to_dense_counts(usable.groupBy(cell).count(), len(centres)) // shard_size + 1
    )
    listed = zip(range(len(spans)), np.cumsum(spans) - spans, spans)
    cells = small_table(
        vectors.sparkSession, listed, "cell int, first_shard int, shards int"
    )

    def build_shard(members: pa.Table) -> pa.Table:
        members = members.sort_by("id")
        shard = Shard.grow(
            members["id"].to_numpy(), _to_matrix(members["vector"], dimensions), planes
        )
        packed = {name: [array] for name, array in shard.pack().items()}
        keys = {name: members[name][:1] for name in ("cell", "shard")}
        return pa.table({**keys, "size": [len(members)], **packed})

    # Only the vectors of repeated ids are shuffled to pick one; the rest go straight to a shard.
    alone, repeated = split_by_id_frequency(rows, "id", "vector")
    indexed = _filter_valid_vectors(alone, dimensions).union(
        _deduplicate_by_id(_filter_valid_vectors(repeated, dimensions))
    )
    arrays = ", ".join(f"`{field.name}` binary" for field in fields(Shard))
    # An inner join would compute the cells a second time, to test them for nulls.
    shards = (
        indexed.select("*", cell)
        .join(broadcast(cells), "cell", "left")
        .selectExpr(
            "id",
            "vector",
            "cell",
            "int(first_shard + pmod(xxhash64(id), shards)) shard",
        )
        .repartitionById(int(spans.sum()), "shard")
        .groupBy("shard")
        .applyInArrow(build_shard, f"cell int, shard int, size long, {arrays}")
    )
    shards = materialize(shards, "forest")
    sizes = _to_dense_counts(shards.groupBy("cell").sum("size"), len(centres))
    return Forest(shards, centres, sizes, planes)


def find_nearest_neighbours(
    forest: Forest,
    queries: DataFrame,
    k: int,
    effort: SearchParams,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """`query_id`, `rank` (from 1), `neighbour_id` and `distance` of the `k` nearest found.

    `tune_effort` finds the `effort` for a wanted recall. A query goes beyond it where it would find
    fewer than `k` vectors. It never finds its own id, and ties go to the smaller id.
    Queries are held to the rules of `build_forest`, and an unusable one has no rows.
    """

    def answer(
        shard: Shard, query_id: int, vector: np.ndarray, labels: np.ndarray
    ) -> tuple:
        reached = shard.candidates(
            labels, shard.ids != query_id, max(effort.candidates, k)
        )
        return shard.closest(reached, vector, k)

    visits = _route_queries_to_shards(
        forest, _select_vectors(queries, id_col, vector_col), effort.cells, k
    )
    return _search_top_k(visits, forest.planes, k, answer, _RESULT_SCHEMA).drop("cells")


def find_exact_neighbours(
    forest: Forest,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """`nearest_neighbours` by brute force, with the `candidates` and `cells` each row needs."""

    def answer(
        shard: Shard, query_id: int, vector: np.ndarray, labels: np.ndarray
    ) -> tuple:
        others = shard.ids != query_id
        places, distances = shard.closest(np.flatnonzero(others), vector, k)
        return places, distances, shard.candidates_needed(labels, others, places)

    visits = _route_queries_to_shards(
        forest, _select_vectors(queries, id_col, vector_col), len(forest.centres), k
    )
    return _search_top_k(
        visits, forest.planes, k, answer, f"{_RESULT_SCHEMA}, candidates long"
    )


def tune_search_params(
    forest: Forest,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    *,
    probes: int = 200,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    seed: int = 1,
) -> SearchParams:
    """The least effort that reaches `recall` against brute force on up to `probes` queries."""
    if not 0 < recall <= 1:
        raise ValueError("The recall must lie in (0, 1]")
    usable = _filter_valid_vectors(
        _select_vectors(queries, id_col, vector_col), len(forest.planes)
    )
    sample = sample_rows(_deduplicate_by_id(usable), probes, seed)
    exact = find_exact_neighbours(
        forest, sample, k, id_col="id", vector_col="vector"
    ).toArrow()
    cells, candidates = (exact[name].to_numpy() for name in SearchParams._fields)
    hits = math.ceil(recall * len(exact))
    enough = [
        SearchParams(int(count), int(np.sort(candidates[cells <= count])[hits - 1]))
        for count in np.unique(np.sort(cells)[hits - 1 :])
    ]
    return min(
        enough,
        key=lambda e: e.cells * (e.candidates + _VISIT_COST),
        default=SearchParams(1, k),
    )


def measure_recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the exact neighbours that were found; 1 if there are none."""
    keys = ["query_id", "neighbour_id"]
    matched = exact.select(keys).join(found.select(*keys, "rank"), keys, "left")
    hits, wanted = matched.agg(F.count("rank"), F.count("*")).first()
    return hits / wanted if wanted else 1.0


def _select_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Vectors in single precision stay so, which halves what is shuffled and stored."""
    rows = table.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    if dict(rows.dtypes)["vector"] == "array<float>":
        return rows
    return rows.withColumn("vector", rows.vector.cast("array<double>"))


def _filter_valid_vectors(rows: DataFrame, dimensions: int) -> DataFrame:
    return rows.filter(size("vector") == dimensions).filter(_VALID_VECTOR_PREDICATE)


def _deduplicate_by_id(usable: DataFrame) -> DataFrame:
    return usable.groupBy("id").agg(F.min("vector").alias("vector"))


def _assign_cell(centres: np.ndarray) -> Column:
    @arrow_udf("int")
    def home_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(
            assign_cells(_to_matrix(vectors, centres.shape[1]), centres), pa.int32()
        )

    return home_cell("vector")


def _to_dense_counts(counts: DataFrame, cell_count: int) -> np.ndarray:
    """Rows of a cell and a number, as an array that has 0 for the other cells."""
    found = dict(counts.collect())
    return np.array([found.get(cell, 0) for cell in range(cell_count)])


def _route_queries_to_shards(
    forest: Forest, queries: DataFrame, cells: int, k: int
) -> DataFrame:
    """Each shard with each block of the `queries` that call at its cell. No other shard is read."""
    centres = forest.centres
    sizes = forest.sizes
    dimensions = len(forest.planes)

    @arrow_udf("array<int>")
    def route(vectors: pa.Array) -> pa.Array:
        routes = find_nearest_cells(
            _to_matrix(vectors, dimensions), centres, sizes, cells, k + 1
        )
        return pa.array([own.astype(np.int32) for own in routes], pa.list_(pa.int32()))

    routed = _deduplicate_by_id(_filter_valid_vectors(queries, dimensions)).withColumn(
        "route", route("vector")
    )
    calls = materialize(routed, "queries").selectExpr(
        "*", "posexplode(route) AS (stop, cell)"
    )
    demand = _to_dense_counts(calls.groupBy("cell").count(), len(centres))
    visited = np.flatnonzero(demand)
    listed = [(cell, math.ceil(demand[cell] / _QUERIES_PER_BLOCK)) for cell in visited]
    counts = small_table(queries.sparkSession, listed, "cell int, blocks long")
    blocks = (
        calls.join(broadcast(counts), "cell")
        .groupBy("cell", expr("pmod(xxhash64(id), blocks) AS block"))
        .agg(collect_list(struct("id", "vector", "stop")).alias("queries"))
    )
    hosts = (
        forest.shards.filter(in_list_sql("cell", visited.tolist()))
        .join(broadcast(counts), "cell")
        .withColumn("block", expr("explode(sequence(0L, blocks - 1))"))
    )
    return lookup_join(
        hosts, materialize(blocks, "query-blocks"), ["cell", "block"], "shard"
    )


def _search_top_k(
    visits: DataFrame,
    planes: np.ndarray,
    k: int,
    answer: Callable[..., tuple],
    schema: str,
) -> DataFrame:
    """Each query's `k` best answers of all visits, and after how many `cells` it met them."""
    schema = StructType.fromDDL(f"{schema}, cells int")
    names = schema.names

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            shard = Shard.unpack(row)
            ids, vectors, stops = row["queries"].values.flatten()
            ids = ids.to_numpy()
            vectors = _to_matrix(vectors, len(planes))
            labels = compute_hash_labels(vectors - shard.centre, planes)
            places, *measures = zip(*map(partial(answer, shard), ids, vectors, labels))
            askers = np.repeat(np.arange(len(ids)), [len(own) for own in places])
            found = [shard.ids[np.concatenate(places)], *map(np.concatenate, measures)]
            yield pa.record_batch(
                [ids[askers], *found, stops.to_numpy()[askers] + 1], names
            )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    ranked = visits.mapInArrow(visit, schema).select(
        "query_id", rank.alias("rank"), *names[1:]
    )
    return ranked.filter(ranked["rank"] <= k)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimensions)
