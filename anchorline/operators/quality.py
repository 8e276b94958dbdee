"""Data quality checks for the anchor and session inputs of a feature run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from anchorline.operators.timeline import union_by_name
from anchorline.schemas import ValueRanges


def filter_valid_sessions(
    sessions: DataFrame, valid_ranges: ValueRanges = ValueRanges()
) -> DataFrame:
    """Return the sessions whose day and counters are non-null and within the valid ranges."""
    return sessions.filter(
        col("sessiondate").between(*valid_ranges.days)
        & col("pagecount").between(*valid_ranges.counters)
        & col("viewcount").between(*valid_ranges.counters)
    )


def build_quality_report(
    anchors: DataFrame, sessions: DataFrame, valid_ranges: ValueRanges = ValueRanges()
) -> DataFrame:
    """Return one row per table and check, with `failed_rows` and the table's `total_rows`.

    Each table is scanned once. Identical rows are grouped and counted, and that count is used both
    to detect duplicates and to weight the other checks.
    """

    def out_of_range_sql(column: str, bounds: tuple[int, int]) -> str:
        return f"{column} NOT BETWEEN {bounds[0]} AND {bounds[1]}"

    def build_common_checks(day_col: str) -> dict[str, str]:
        return {
            "null_cid": _count_if_sql("cid IS NULL"),
            "null_day": _count_if_sql(f"{day_col} IS NULL"),
            "day_out_of_range": _count_if_sql(
                out_of_range_sql(day_col, valid_ranges.days)
            ),
            "repeated_row": "sum(copies - 1)",
        }

    anchor_checks = build_common_checks("eventdate") | {
        "repeated_cid": f"{_count_if_sql('cid IS NOT NULL')} - count(DISTINCT cid)"
    }
    session_checks = build_common_checks("sessiondate") | {
        "no_ids": _count_if_sql("coalesce(array_size(sessionids), 0) = 0"),
        "null_id": _count_if_sql("exists(sessionids, id -> id IS NULL)"),
        "too_many_ids": _count_if_sql(
            f"array_size(sessionids) > {valid_ranges.ids_per_session[1]}"
        ),
        "null_counter": _count_if_sql("pagecount IS NULL OR viewcount IS NULL"),
        "counter_out_of_range": _count_if_sql(
            " OR ".join(
                out_of_range_sql(name, valid_ranges.counters)
                for name in ("pagecount", "viewcount")
            )
        ),
    }
    return union_by_name(
        [
            _run_checks("anchor_events", anchors, anchor_checks),
            _run_checks("customer_sessions", sessions, session_checks),
        ]
    )


def _count_if_sql(condition: str) -> str:
    return f"sum(if({condition}, copies, 0))"


def _run_checks(table_name: str, df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    failures_sql = ", ".join(
        f"'{name}', coalesce({sql}, 0)" for name, sql in checks.items()
    )
    return (
        df.groupBy(df.columns)
        .agg(count("*").alias("copies"))
        .selectExpr(
            f"map({failures_sql}) AS failures", "coalesce(sum(copies), 0) AS total_rows"
        )
        .selectExpr(
            f"'{table_name}' AS table_name",
            "explode(failures) AS (check_name, failed_rows)",
            "total_rows",
        )
    )
