"""Link customers who share session ids, either directly or transitively."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count

from anchorline.operators.components import connected_components
from anchorline.operators.features import add_features
from anchorline.operators.lanes import can_broadcast, spread_join, with_group_totals
from anchorline.operators.measures import STANDARD_FEATURES, Feature, get_feature_names
from anchorline.operators.skew import salted_join
from anchorline.operators.tasks import deal, estimate_task_count
from anchorline.operators.timeline import distinct_anchors
from anchorline.sources.keyed import apply_hash_filter
from anchorline.sources.workspace import materialize, temporary

PLACEHOLDER_ID = 0

# Maximum number of customers per id that one batch sends to that id's task. The rest are linked
# by a join, so that an id shared by everyone does not shuffle all customers to a single task.
_MAX_CUSTOMERS_PER_ID = 16

# Ids that are close in value share a bucket because they compress well together.
_IDS_PER_RANGE = 256

# Enough buckets to hash evenly across tasks; more would only make the arrays shorter.
_BUCKETS_PER_TASK = 8


def find_linked_groups(sessions: DataFrame) -> DataFrame:
    """Return `group_id` (the smallest cid) and `group_size` for each customer linked to another.

    Null ids and the placeholder id do not create links.
    """
    id_arrays = sessions.select("cid", "sessionids").where("cid IS NOT NULL")
    with temporary(_find_shared_ids(id_arrays), "shared-ids") as shared_ids:
        return find_connected_components(_build_edges(id_arrays, shared_ids))


def assign_customer_groups(sessions: DataFrame) -> DataFrame:
    """Extend `find_linked_groups` to all customers. Each unlinked customer forms a singleton group."""
    customers = sessions.select("cid").where("cid IS NOT NULL").distinct()
    return customers.join(find_linked_groups(sessions), "cid", "left").selectExpr(
        "cid",
        "coalesce(group_id, cid) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def compute_group_features(
    anchors: DataFrame,
    sessions: DataFrame,
    features: Sequence[Feature] = STANDARD_FEATURES,
) -> DataFrame:
    """Compute each distinct anchor's features over the sessions of its customer's whole group."""
    group_mapping = (
        find_linked_groups(sessions).where("cid != group_id").select("cid", "group_id")
    )
    with temporary(group_mapping, "groups") as groups:
        use_broadcast = can_broadcast(groups)

        def rekey_by_group(df: DataFrame) -> DataFrame:
            df = df.where("cid IS NOT NULL")
            if use_broadcast:
                joined = df.join(broadcast(groups), "cid", "left")
            else:
                joined = salted_join(df, groups, "left")
            rekeyed = joined.withColumn("cid", coalesce("group_id", "cid")).drop(
                "group_id"
            )
            return materialize(rekeyed, "regrouped")

        group_anchors = rekey_by_group(
            distinct_anchors(anchors).withColumn("member", col("cid"))
        )
        group_sessions = rekey_by_group(sessions)
    return add_features(group_anchors, group_sessions, features).select(
        col("member").alias("cid"),
        "eventdate",
        col("cid").alias("group_id"),
        *get_feature_names(features),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected components of the edges from `a` to `b`, as in `find_linked_groups`."""
    agg_exprs = [F.min("node").alias("group_id"), count("*").alias("group_size")]
    members = with_group_totals(
        connected_components(edges), ["label"], "node", agg_exprs
    )
    return members.selectExpr("node AS cid", "group_id", "group_size")


def _find_shared_ids(lists: DataFrame) -> DataFrame:
    """Find each `session_id` shared by several customers, with its `smallest` cid and each other `cid`.

    A null `cid` flags a hot id whose remaining customers still need to be looked up. The ids are
    shuffled as sorted arrays, which take a fraction of the space of one row per id.
    """
    spark = lists.sparkSession
    (id_count,) = lists.selectExpr("sum(array_size(sessionids))").first()
    num_tasks = max(
        estimate_task_count(spark, ids=id_count or 0),
        spark.sparkContext.defaultParallelism,
    )

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _bucket_id_customer_pairs(batch, num_tasks * _BUCKETS_PER_TASK)

    bucket_template = lists.selectExpr(
        "0 AS bucket", "sessionids AS session_id", "array(cid) AS cid"
    )
    output_template = lists.selectExpr(
        "sessionids[0] AS session_id", "cid", "cid AS smallest"
    )
    return (
        deal(
            lists.mapInArrow(bucket_batches, bucket_template.schema.toNullable()),
            num_tasks,
            "bucket",
        )
        .groupBy("bucket")
        .applyInArrow(_find_shared_ids_in_bucket, output_template.schema.toNullable())
    )


def _bucket_id_customer_pairs(batch: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    """Return the distinct (`session_id`, `cid`) pairs per id `bucket`, as two parallel arrays.

    An id's customers beyond the first `_MAX_CUSTOMERS_PER_ID` are replaced by a single null.
    """
    ids = batch["sessionids"]
    customer_ids = batch["cid"].take(pc.list_parent_indices(ids))
    pairs = pa.table({"session_id": pc.list_flatten(ids), "cid": customer_ids})
    pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
    pairs = pairs.filter(
        pc.not_equal(pairs["session_id"].cast(pa.int64()), PLACEHOLDER_ID)
    )

    id_ranges = pairs["session_id"].cast(pa.int64()).to_numpy() // _IDS_PER_RANGE
    bucket = (hash_array(id_ranges) % buckets).astype(np.int32)
    pairs = pairs.add_column(0, "bucket", [bucket])
    pairs = pairs.sort_by([(name, "ascending") for name in pairs.column_names])

    offsets = _run_bounds(pairs["session_id"])
    rank = np.arange(len(pairs)) - np.repeat(offsets[:-1], np.diff(offsets))
    capped_customer_ids = pc.if_else(rank < _MAX_CUSTOMERS_PER_ID, pairs["cid"], None)
    pairs = pairs.set_column(2, "cid", capped_customer_ids).filter(
        rank <= _MAX_CUSTOMERS_PER_ID
    )

    offsets = _run_bounds(pairs["bucket"])
    bucket, ids, customer_ids = (column.combine_chunks() for column in pairs.columns)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values) for values in (ids, customer_ids)
    ]
    return pa.record_batch(
        [bucket.take(offsets[:-1]), *list_arrays], pairs.column_names
    )


def _find_shared_ids_in_bucket(lists: pa.Table) -> pa.Table:
    pairs = pa.table(
        {name: pc.list_flatten(lists[name]) for name in ("session_id", "cid")}
    )
    by_id = pairs.group_by("session_id", use_threads=False)
    cid_bounds = by_id.aggregate([("cid", "min"), ("cid", "max")])
    shared_ids = cid_bounds.filter(
        pc.less(cid_bounds["cid_min"], cid_bounds["cid_max"])
    )
    min_cid = shared_ids["cid_min"].take(
        pc.index_in(pairs["session_id"], shared_ids["session_id"])
    )
    is_other_customer = pc.or_kleene(
        pairs["cid"].is_null(), pc.not_equal(pairs["cid"], min_cid)
    )
    pairs = pairs.append_column("smallest", min_cid).filter(is_other_customer)
    return pairs.group_by(pairs.column_names, use_threads=False).aggregate([])


def _run_bounds(column: pa.ChunkedArray) -> np.ndarray:
    """Return run offsets: 0, followed by the exclusive end of each run of equal values."""
    return np.append(0, pc.run_end_encode(column.combine_chunks()).run_ends)


def _build_edges(lists: DataFrame, shared_ids: DataFrame) -> DataFrame:
    """Build an edge from each customer of a shared id to its smallest cid, instead of one per pair."""
    links = shared_ids.where("cid IS NOT NULL")
    hot_ids = shared_ids.where("cid IS NULL").drop("cid")
    if not hot_ids.isEmpty():
        links = links.unionByName(_join_customers_by_id(hot_ids, lists))
    return links.selectExpr("cid AS a", "smallest AS b")


def _join_customers_by_id(ids: DataFrame, lists: DataFrame) -> DataFrame:
    id_customer_pairs = lists.selectExpr("explode(sessionids) AS session_id", "cid")
    if can_broadcast(ids):
        return id_customer_pairs.join(broadcast(ids), "session_id")
    candidates = apply_hash_filter(id_customer_pairs, ids, ["session_id"]).distinct()
    return spread_join(candidates, ids, ["session_id"], "cid")
