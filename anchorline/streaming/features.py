"""Streaming feature computation, with either sessions or anchors as the streaming input."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from anchorline.jobs.history_store import serve_features
from anchorline.jobs.live_features import LiveFeatureTable
from anchorline.operators.measures import DAY_RANGES
from anchorline.streaming.sinks import commit_each_batch, write_each_batch


def update_from_sessions(
    sessions: DataFrame,
    anchors: DataFrame,
    output_path: str,
    ranges: Sequence[int] = DAY_RANGES,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update a `LiveFeatureTable` of static anchors from a session stream."""
    table = LiveFeatureTable(anchors.sparkSession, output_path, ranges)
    if not table.exists():
        table.create(anchors)
    return commit_each_batch(sessions, table.store, table.add_sessions, interval)


def serve_arriving_anchors(
    anchors: DataFrame,
    history: DataFrame,
    output_path: str,
    ranges: Sequence[int] = DAY_RANGES,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich streaming anchors with features from stored history and append them to Parquet.

    The output is partitioned by `batch_id`. Each micro-batch reads only its customers' history.
    """
    compute_features = partial(serve_features, history=history, ranges=ranges)
    return write_each_batch(anchors, compute_features, output_path, interval)
