import math
from itertools import combinations

import numpy as np
import pytest

from anchorline import schemas
from anchorline.plans import formats
from anchorline.sources import generate
from tests.support import assert_same_rows, get_sample_dir, read_table_rows


def assert_uniform(values, high: int) -> None:
    """Assert values lie in [1, `high`] with a uniform distribution's mean and stddev."""
    values = np.asarray(values)
    expected_std = math.sqrt((high**2 - 1) / 12)
    assert 1 <= values.min() and values.max() <= high
    assert abs(values.mean() - (high + 1) / 2) < 5 * expected_std / math.sqrt(
        len(values)
    )
    assert values.std() == pytest.approx(expected_std, rel=0.1)


def assert_uncorrelated(pdf) -> None:
    for a, b in combinations(pdf.columns, 2):
        assert abs(pdf[a].corr(pdf[b])) < 5 / math.sqrt(len(pdf)), (a, b)


def test_events_are_uniform_with_unique_customer_ids(spark):
    row_count = len(read_table_rows(get_sample_dir("sf0.01"), "anchor_events"))
    events = (
        formats.generated_events(spark, get_sample_dir("sf0.01")).toArrow().to_pandas()
    )
    assert sorted(events.row_no) == list(range(1, row_count + 1))
    assert events.cid.is_unique
    assert_uniform(events.cid, math.ceil(2.5 * row_count))
    assert_uniform(events.eventdate, 20_000)
    assert_uncorrelated(events)


def test_sessions_are_uniform_and_uncorrelated(spark):
    sessions = (
        formats.generated_sessions(spark, get_sample_dir("sf0.01"))
        .toArrow()
        .to_pandas()
    )
    assert len(sessions) == len(
        read_table_rows(get_sample_dir("sf0.01"), "customer_sessions")
    )
    id_arrays = sessions.pop("sessionids")
    sessions["length"], sessions["first_id"] = id_arrays.map(len), id_arrays.str[0]
    assert_uniform(np.concatenate(id_arrays), 10_000)
    assert_uniform(sessions.cid, math.ceil(len(sessions) / 10))
    assert_uniform(sessions.sessiondate, 20_000)
    assert_uniform(sessions.length, 200)
    assert_uniform(sessions.pagecount, 1_000)
    assert_uniform(sessions.viewcount, 1_000)
    assert_uncorrelated(sessions)


@pytest.mark.parametrize("make", [generate.generate_events, generate.generate_sessions])
def test_generated_rows_depend_only_on_seed(spark, monkeypatch, out, make):
    generated_df = make(spark, 60, seed=3, output_path=out)
    expected_df = generated_df.drop("row_no")
    assert_same_rows(spark.read.schema(expected_df.schema).json(out), expected_df)
    assert not make(spark, 60, seed=4).intersect(generated_df).count()
    monkeypatch.setattr(generate, "_ROWS_PER_TASK", 1)
    assert_same_rows(make(spark, 60, seed=3), generated_df)


def test_event_count_can_equal_but_not_exceed_customer_count(spark):
    ranges = schemas.ValueRanges(cids=(-3, 33))
    cids = [row.cid for row in generate.generate_events(spark, 37, ranges).collect()]
    assert cids != sorted(cids) == list(range(-3, 34))
    with pytest.raises(ValueError, match="more customers"):
        generate.generate_events(spark, 38, ranges)
