"""Feature definitions. Each feature has a name, a session measure and a day window."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, when

from anchorline.operators.timeline import (
    DayWindow,
    after,
    edge_names,
    lookback,
    through,
    window_total,
)


@dataclass(frozen=True)
class Total:
    """The sum of a SQL expression over the session rows in the window. Nulls are skipped."""

    name: str
    expression: str

    @property
    def per_day(self) -> str:
        return f"sum({self.expression})"

    def over(self, window: DayWindow) -> str:
        return window_total(self.name, self.name, window)


@dataclass(frozen=True)
class DistinctIds:
    """The distinct count of `sessionids` elements in the window. Null counts as one id."""

    name = "ids"

    def over(self, window: DayWindow) -> str:
        if window.width is None:
            return window_total("new_ids", "new_ids", window)
        return window_total(*edge_names(self.name, window.width), window)


@dataclass(frozen=True)
class DailyMeasure:
    """A measure computed per customer and active day, then aggregated over the window.

    `per_day` is a SQL aggregate over the session rows of one customer and day. `derive` optionally
    transforms that result. It receives the value, the day and an ordered window spec over all of
    the customer's active days, including those before the feature window. `combine` is the name of
    the aggregate function applied to the daily values in the window.
    """

    name: str
    per_day: str
    combine: str = "sum"
    derive: Callable[[Column, Column, WindowSpec], Column] | None = None

    def over(self, window: DayWindow) -> str:
        return f"coalesce({self.combine}(`{self.name}`) {window.over_clause}, 0)"


Measure = Total | DistinctIds | DailyMeasure


@dataclass(frozen=True)
class Feature:
    """An output column definition. Its value is 0 when the window contains no sessions."""

    name: str
    measure: Measure
    window: DayWindow
    data_type: str = "double"

    @property
    def sql(self) -> str:
        """The aliased SQL window expression that computes this feature over a timeline."""
        value_sql = "0" if self.window.is_empty else self.measure.over(self.window)
        return f"CAST({value_sql} AS {self.data_type}) AS `{self.name}`"


def _running_streak(_value: Column, day: Column, active_days: WindowSpec) -> Column:
    is_consecutive = lag(day).over(active_days).eqNullSafe(day - 1)
    return day - F.max(when(~is_consecutive, day)).over(active_days) + 1


SESSION_IDS = DistinctIds()
PAGES = Total("pages", "pagecount")
VIEWS = Total("views", "viewcount")
ROWS = Total("rows", "1")
ACTIVE_DAYS = DailyMeasure("active_days", "max(1)")
LONGEST_STREAK = DailyMeasure("streak", "max(1)", combine="max", derive=_running_streak)

# Standard day ranges, and the prefixes and suffixes of feature names such as PRE_%_PAGE_COUNT.
DAY_RANGES = (7, 28, 61, 92, 182, 365)
WINDOW_BY_PREFIX = {"PRE": through, "BACK": lookback, "POST": after}
MEASURE_BY_SUFFIX = {
    "sessions": SESSION_IDS,
    "PAGE_COUNT": PAGES,
    "VIEW_COUNT": VIEWS,
    "ROW_COUNT": ROWS,
}


def standard_templates(prefix: str = "PRE") -> tuple[str, ...]:
    """Return the name templates for the four standard measures."""
    return tuple(f"{prefix}_%_{suffix}" for suffix in MEASURE_BY_SUFFIX)


def feature_name(template: str, day_range: int) -> str:
    """Replace every % in the template with the day range."""
    return template.replace("%", str(day_range))


def feature_grid(
    ranges: Iterable[int] = DAY_RANGES,
    templates: Sequence[str] = standard_templates(),
    measures: Mapping[str, Measure] = MEASURE_BY_SUFFIX,
    sum_type: str = "double",
) -> tuple[Feature, ...]:
    """Build one feature per range and name template, ordered by range and then template.

    Templates have the form `<prefix>_%_<suffix>`. The prefix selects the window: PRE is all history
    up to r days *after* the anchor, BACK the r days before it and POST the r days after it. The
    suffix is looked up in `measures`, which may include custom measures. All features except
    distinct id counts are cast to `sum_type`; use `bigint` to keep large sums exact.
    """
    parsed = []
    for template in templates:
        prefix, _, suffix = template.partition("_%_")
        if prefix not in WINDOW_BY_PREFIX or suffix not in measures:
            raise ValueError(
                f"Unknown feature {template!r}: expected <prefix>_%_<suffix> with a prefix in "
                f"{list(WINDOW_BY_PREFIX)} and a suffix in {list(measures)}"
            )
        data_type = "double" if measures[suffix] == SESSION_IDS else sum_type
        parsed.append((template, measures[suffix], WINDOW_BY_PREFIX[prefix], data_type))
    return tuple(
        Feature(
            feature_name(template, day_range),
            measure,
            make_window(day_range),
            data_type,
        )
        for day_range in ranges
        for template, measure, make_window, data_type in parsed
    )


def get_feature_names(features: Iterable[Feature]) -> list[str]:
    return [feature.name for feature in features]


STANDARD_FEATURES = feature_grid()
LOOKBACK_FEATURES = feature_grid(templates=standard_templates("BACK"))
OUTCOME_FEATURES = feature_grid(templates=standard_templates("POST"))
