"""Tests that Python workers process models in bounded batches, regardless of series per task."""

import pytest

from ledgercast.arrays import limit_arrow_batch_size
from ledgercast.models import boosted
from ledgercast.queries import forecasts
from tests.even_tables import make_uniform_tables
from tests.odd_tables import write_tables
from tests.support import session_setting

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
NUM_SERIES = 200
# Corresponds to just over 4 MB of serialized trees.
MAX_MODELS = 160

EXPECTED_ROW_COUNTS = {
    "boosted_learning_curve": 200,
    "boosted_backtest": 12 * NUM_SERIES,
    "boosted_holdout_metrics": NUM_SERIES,
    "boosted_forecast_run": 12 * NUM_SERIES,
    "retrain_changed_series": NUM_SERIES,
    "boosted_feature_importance": 8,
    "boosted_score_saved_models": 12 * NUM_SERIES,
}


@pytest.fixture
def default_batches(spark):
    """Reset the Arrow batch size limit to its default before and after the test."""
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    yield
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_python_workers_process_models_in_bounded_batches(
    spark, default_batches, tmp_path, monkeypatch, name
):
    def with_batch_size_check(func):
        def wrapper(models):
            if len(models) > MAX_MODELS:
                raise ValueError(f"{len(models)} models at once")
            return func(models)

        return wrapper

    for func_name in ("_as_parameters", "_ensembles"):
        monkeypatch.setattr(
            boosted, func_name, with_batch_size_check(getattr(boosted, func_name))
        )
    data_dir = write_tables(make_uniform_tables(NUM_SERIES), tmp_path)
    with session_setting(spark, "spark.sql.shuffle.partitions", "1"):
        assert (
            len(getattr(forecasts, name)(spark, data_dir).collect())
            == EXPECTED_ROW_COUNTS[name]
        )


def test_preserves_user_configured_arrow_batch_limit(spark, default_batches):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "1000000")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1000000"
