"""Test that a published run aggregates by month once and materializes predictions, not trees."""

from ledgercast.functions.money import cast_to_doubles
from ledgercast.models import fitted
from ledgercast.operators.cleaning import clean_lines
from ledgercast.operators.history import (
    build_history_from_totals,
    monthly_actuals,
    build_monthly_history,
)
from ledgercast.plans.forecast_run import build_ledger_history, train_all
from ledgercast.queries import forecasts
from ledgercast.runtime import materialize
from ledgercast.settings import Settings
from ledgercast.sources.tables import read_table
from tests.even_tables import make_uniform_tables
from tests.odd_tables import write_tables
from tests.support import assert_same_table, physical_plan


def test_applied_models_match_fitted_forecasts_and_metrics(spark, odd_data):
    history = build_ledger_history(read_table(spark, odd_data, "revenue_ledger"))
    for models in train_all(history, Settings()):
        applied = models.applied(5)
        assert_same_table(applied.forecast(5), models.forecast(5))
        assert_same_table(applied.holdout_metrics(), models.holdout_metrics())


def test_published_run_does_not_materialize_trees(spark, tmp_path, monkeypatch):
    materialized_columns = []

    def materialize_spy(df):
        materialized_columns.extend(df.columns)
        return materialize(df)

    monkeypatch.setattr(fitted, "materialize", materialize_spy)
    forecast_df = forecasts.warehouse_forecast_run(
        spark, write_tables(make_uniform_tables(3), tmp_path)
    )
    assert (
        forecast_df.count() == 36
        and materialized_columns
        and "parameters" not in materialized_columns
    )


def test_monthly_totals_are_not_reaggregated(spark, odd_data):
    lines_df = clean_lines(read_table(spark, odd_data, "revenue_actuals"))
    monthly_df = materialize(cast_to_doubles(monthly_actuals(lines_df)))
    history_df = build_history_from_totals(monthly_df).rows
    assert "Aggregate" not in physical_plan(history_df)
    assert_same_table(history_df, build_monthly_history(monthly_df).rows)
