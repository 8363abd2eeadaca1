import pytest

from tests.support import settings
from trackloom.operators.skew import HOT_KEY_ROWS_SETTING


@pytest.fixture
def like_a_cluster(spark):
    """Force large-table code paths on small inputs: no broadcast joins, multiple partitions and batches, salted keys."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
        HOT_KEY_ROWS_SETTING: 4,
    }
    with settings(spark, conf_overrides):
        yield
