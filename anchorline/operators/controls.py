"""Estimate an event's effect against matched controls: equally active customers with no event.

Every anchor is compared with all controls without a pairwise join. A customer's activity counts
before and after a day change only four times per active day. These deltas are aggregated over all
controls into one timeline per activity level, and each anchor looks up the running totals for its
level and day.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from anchorline.operators.features import filter_dated_sessions
from anchorline.operators.lanes import lookup_join
from anchorline.operators.tasks import deal, estimate_task_count
from anchorline.operators.timeline import union_by_name
from anchorline.sources.workspace import materialize

_CUSTOMER_WINDOW = "OVER (PARTITION BY cid ORDER BY day)"
_LEVEL_WINDOW = "OVER (PARTITION BY days_before ORDER BY day NULLS FIRST)"


def compare_with_controls(
    anchors: DataFrame, sessions: DataFrame, window_days: int = 28
) -> DataFrame:
    """Count active days in the `window_days` before and after each distinct anchor, with `effect`.

    `controls` counts the customers with a dated session, no anchor row and the same `days_before`
    on the anchor's day. `effect` is the anchor's `days_after` minus the control mean, or null if
    there are no controls.
    """
    activity = materialize(
        _daily_activity_counts(anchors, sessions, window_days), "activity-states"
    )
    treated = activity.filter("is_anchor").select(
        "cid", "day", "days_before", "days_after"
    )
    baselines = materialize(
        _control_baselines(activity.filter("NOT is_anchor"), treated), "baselines"
    )
    return lookup_join(treated, baselines, ["days_before", "day"], "cid").selectExpr(
        "cid",
        "int(day) AS eventdate",
        "days_before",
        "days_after",
        "controls",
        "try_divide(control_days, controls) AS control_days_after",
        "days_after - control_days_after AS effect",
    )


def _daily_activity_counts(
    anchors: DataFrame, sessions: DataFrame, window_days: int
) -> DataFrame:
    """Compute `days_before` and `days_after` at each anchor and each control's change points."""
    deltas_sql = f"""stack(4, day - {window_days}, 0, 1,  day, 0, -1,  day + 1, 1, 0,  day + {window_days + 1}, -1, 0)
                AS (day, step_before, step_after)"""
    deltas = (
        filter_dated_sessions(sessions)
        .select("cid", "day")
        .distinct()
        .selectExpr("cid", deltas_sql)
    )
    anchor_rows = anchors.filter("cid IS NOT NULL").selectExpr(
        "cid", "bigint(eventdate) day", "1 mark"
    )
    num_tasks = estimate_task_count(
        sessions.sparkSession, rows=sessions.count() + anchors.count()
    )
    return (
        deal(union_by_name([deltas, anchor_rows.distinct()]), num_tasks, "cid")
        .groupBy("cid", "day")
        .agg(
            *[
                expr(f"coalesce(sum({n}), 0) {n}")
                for n in ("step_before", "step_after", "mark")
            ]
        )
        .selectExpr(
            "* EXCEPT (mark)",
            "mark > 0 AS is_anchor",
            f"int(sum(step_before) {_CUSTOMER_WINDOW}) AS days_before",
            f"int(sum(step_after) {_CUSTOMER_WINDOW}) AS days_after",
            f"row_number() {_CUSTOMER_WINDOW} = 1 AS is_first",
            "max(mark) OVER (PARTITION BY cid) = 0 AS is_control",
        )
        .filter("is_control OR is_anchor AND day IS NOT NULL")
    )


def _control_baselines(controls: DataFrame, treated: DataFrame) -> DataFrame:
    """Count `controls` and sum their `days_after` as `control_days`, per anchor level and day.

    At each change point, a control is removed from one activity level and added to another. It
    starts in level 0 on a null day, which sorts before all other days.
    """
    transitions = controls.selectExpr("""stack(3,
            days_before, day, 1, bigint(days_after),
            int(days_before - step_before), day, -1, step_after - days_after,
            0, NULL, int(is_first), 0L) AS (days_before, day, members, days)""")
    return (
        union_by_name(
            [transitions, treated.selectExpr("days_before", "day", "true AS asked")]
        )
        .groupBy("days_before", "day")
        .agg(
            *map(
                expr,
                ["sum(members) AS members", "sum(days) AS days", "any(asked) AS asked"],
            )
        )
        .selectExpr(
            "days_before",
            "day",
            "asked",
            f"coalesce(sum(members) {_LEVEL_WINDOW}, 0) AS controls",
            f"sum(days) {_LEVEL_WINDOW} AS control_days",
        )
        .filter("asked")
    )
