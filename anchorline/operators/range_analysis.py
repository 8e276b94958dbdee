"""Analysis of how much each day range contributes to the cumulative features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline

from anchorline.operators.features import features_at
from anchorline.operators.measures import (
    DAY_RANGES,
    PAGES,
    ROWS,
    SESSION_IDS,
    VIEWS,
    Feature,
)
from anchorline.operators.timeline import DayWindow, through
from anchorline.schemas import ANCHOR_KEY

_BAND_MEASURES = {"ids": SESSION_IDS, "pages": PAGES, "views": VIEWS, "rows": ROWS}


def split_into_bands(
    anchors: DataFrame, sessions: DataFrame, band_ends: Sequence[int] = (0, *DAY_RANGES)
) -> DataFrame:
    """Compute the measures per distinct anchor and day band, omitting bands with no sessions.

    Each band covers (previous end, end], and the first includes all earlier history. `new_ids`
    counts the ids in a band that do not appear in any earlier band.
    """
    features, band_exprs = [], []
    start, prev_seen_sql = None, "0"
    for i, end in enumerate(sorted(set(band_ends))):
        window = DayWindow(start, end)
        features += [
            Feature(f"{n}{i}", m, window, "bigint") for n, m in _BAND_MEASURES.items()
        ]
        features.append(Feature(f"seen{i}", SESSION_IDS, through(end), "bigint"))
        band_exprs.append(
            f"{end}, ids{i}, seen{i} - {prev_seen_sql}, pages{i}, views{i}, rows{i}"
        )
        start, prev_seen_sql = end + 1, f"seen{i}"
    columns = "band_end, distinct_ids, new_ids, page_count, view_count, row_count"
    return (
        features_at(anchors, sessions, features)
        .selectExpr(
            *ANCHOR_KEY,
            f"stack({len(band_exprs)}, {', '.join(band_exprs)}) AS ({columns})",
        )
        .filter("row_count > 0")
    )


def audit_leakage(
    anchors: DataFrame, sessions: DataFrame, ranges: Sequence[int] = DAY_RANGES
) -> DataFrame:
    """Measure, per range, how much data from after the anchor day leaks into the PRE features.

    Rows and ids are counted per distinct anchor and then summed. `future_ids` counts the ids first
    seen for the customer after the anchor day.
    """
    features = [
        Feature(f"{name}{i}", measure, through(day_range), "bigint")
        for i, day_range in enumerate((0, *ranges))
        for name, measure in (("rows", ROWS), ("ids", SESSION_IDS))
    ]
    range_aggs = [
        expr(f"""struct(
                {day_range} AS day_range,
                count(*) AS anchors,
                count_if(rows{i} > rows0) AS leaking_anchors,
                coalesce(sum(rows{i}), 0) AS all_rows,
                coalesce(sum(greatest(rows{i} - rows0, 0)), 0) AS future_rows,
                coalesce(sum(ids{i}), 0) AS all_ids,
                coalesce(sum(greatest(ids{i} - ids0, 0)), 0) AS future_ids)""")
        for i, day_range in enumerate(ranges, start=1)
    ]
    totals = features_at(anchors, sessions, features).agg(
        array(*range_aggs).alias("ranges")
    )
    return totals.select(inline("ranges"))
