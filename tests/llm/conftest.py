import pytest

from anchorline.operators.lanes import BROADCAST_BYTES_SETTING
from anchorline.sources.workspace import settings


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling broadcasts and using many small Arrow batches."""
    overrides = {
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with settings(spark, overrides):
        yield
