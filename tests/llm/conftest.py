import pytest

from flowsieve.operators.joins import Lookup
from flowsieve.session import overridden


@pytest.fixture
def small_batches(spark):
    """Use multiple partitions and small Arrow batches so that groups span partition and batch boundaries."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force the non-broadcast join path by treating every lookup table as too large to broadcast."""
    monkeypatch.setattr(Lookup.__init__, "__defaults__", (-1,))
