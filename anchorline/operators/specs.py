"""Config-driven features, defined by the rows of a spec table instead of in code."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from anchorline.operators.features import build_timeline, read_features
from anchorline.operators.measures import (
    PAGES,
    ROWS,
    SESSION_IDS,
    VIEWS,
    Feature,
    feature_name,
)
from anchorline.operators.timeline import distinct_anchors, union_by_name, through
from anchorline.schemas import ANCHOR_KEY
from anchorline.sources.workspace import materialize

MEASURE_BY_KIND = {
    "sessions": SESSION_IDS,
    "pages": PAGES,
    "views": VIEWS,
    "rows": ROWS,
}

_CELLS_SCHEMA = (
    "array<struct<spec_id: bigint, feature_name: string, feature_value: double>>"
)


def evaluate_specs(
    anchors: DataFrame, sessions: DataFrame, specs: DataFrame, specs_per_pass: int = 200
) -> DataFrame:
    """Return `spec_id`, `feature_name` and `feature_value` for each distinct anchor and spec.

    A spec aggregates all history up to `day_range` days after the anchor. Its value is 0 if the
    range is null or the `measure_kind` is unknown. Specs determine the query plan, so they are
    collected to the driver. Long lists are evaluated in pages of `specs_per_pass` against a single
    materialized timeline.
    """
    supported_specs = specs.filter(col("measure_kind").isin(list(MEASURE_BY_KIND)))
    max_ranges = (
        supported_specs.groupBy("measure_kind")
        .agg(F.max("day_range"))
        .dropna()
        .collect()
    )
    features = [
        Feature(kind, MEASURE_BY_KIND[kind], through(days)) for kind, days in max_ranges
    ]
    timeline = build_timeline(sessions, features, anchors) if features else None
    if features and specs.count() > specs_per_pass:
        timeline = materialize(timeline, "timeline")
    return union_by_name(
        _evaluate_page(anchors, timeline, page)
        for page in _paginate_specs(specs, specs_per_pass)
    )


def _paginate_specs(specs: DataFrame, page_size: int) -> Iterator[list[Row]]:
    page = specs.orderBy("spec_id").take(page_size)
    yield page
    while len(page) == page_size:
        page = (
            specs.filter(col("spec_id") > page[-1].spec_id)
            .orderBy("spec_id")
            .take(page_size)
        )
        yield page


def _evaluate_page(
    anchors: DataFrame, timeline: DataFrame | None, page: list[Row]
) -> DataFrame:
    features, spec_structs = [], []
    for spec in page:
        name, value = None, lit(0.0)
        if spec.day_range is not None and spec.name_template is not None:
            name = feature_name(spec.name_template, spec.day_range)
        if spec.day_range is not None and spec.measure_kind in MEASURE_BY_KIND:
            measure = MEASURE_BY_KIND[spec.measure_kind]
            features.append(
                Feature(f"value_{len(features)}", measure, through(spec.day_range))
            )
            value = col(features[-1].name)
        spec_structs.append(struct(lit(spec.spec_id), lit(name), value.alias("value")))
    wide_df = (
        read_features(timeline, anchors, features)
        if features
        else distinct_anchors(anchors)
    )
    return wide_df.select(*ANCHOR_KEY, inline(array(*spec_structs).cast(_CELLS_SCHEMA)))
