"""Queries that train, evaluate and run the forecast models."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ledgercast.columns import FEATURES, PRODUCT_KEYS, SERIES_KEYS
from ledgercast.models import arima, boosted, evaluation, linear, pooled, training
from ledgercast.models.boosted import BoostedTrees
from ledgercast.models.fitted import FittedModels, ForecastMethod, train
from ledgercast.models.linear import LinearRegression
from ledgercast.operators.cleaning import clean_lines, require_columns
from ledgercast.operators.history import History, build_monthly_history
from ledgercast.plans import forecast_loop, forecast_run
from ledgercast.plans.manifest import describe_outputs
from ledgercast.queries.dates import (
    AS_OF,
    BACKTEST_CUTOFF,
    EARLIER_RUNS,
    MODELS_STORED_AT,
    ROLLING_CUTOFFS,
    SAVED_MODELS_CUTOFF,
)
from ledgercast.runtime import new_temp_path
from ledgercast.settings import Settings, load_settings
from ledgercast.sources.tables import read_table, table_path
from ledgercast.sources.warehouse import open_warehouse


def full_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monthly pipeline and return the control totals of its six CSV outputs."""
    ledger_path = table_path(data_dir, "revenue_ledger")
    outputs = forecast_run.run_monthly(
        spark, ledger_path, new_temp_path(spark, "monthly")
    )
    totals = describe_outputs(outputs)
    return totals.select("output_name", "row_count", "departments", "total_actual")


def configured_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly pipeline with ``half_year_linear.yaml`` and return its control totals."""
    with resources.as_file(
        resources.files(__package__) / "half_year_linear.yaml"
    ) as path:
        settings = load_settings(path)
    ledger_path = table_path(data_dir, "revenue_ledger")
    outputs = forecast_run.run_monthly(
        spark, ledger_path, new_temp_path(spark, "monthly"), settings
    )
    amount_sql = "coalesce(total_actual, total_forecast) AS total_amount"
    return describe_outputs(outputs).selectExpr(
        "output_name", "row_count", amount_sql, "flagged_rows"
    )


def warehouse_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both models' forecasts from warehouse actuals, and return them side by side."""
    return forecast_loop.publish_run(
        spark, _create_warehouse_settings(spark, data_dir), AS_OF
    )


def publish_and_grade_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two earlier runs, the second one twice, and evaluate them against actuals."""
    settings = _create_warehouse_settings(spark, data_dir)
    for as_of in (*EARLIER_RUNS, EARLIER_RUNS[-1]):
        forecast_loop.publish_run(spark, settings, as_of)
    return forecast_loop.evaluate_published_forecasts(spark, settings)


def retrain_changed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store July's models, retrain the series with newly loaded data, and return the changes."""
    actuals = read_table(spark, data_dir, "revenue_actuals")
    store = forecast_loop.ModelStore(spark, new_temp_path(spark, "model-store"), AS_OF)
    store.refresh(actuals, before=MODELS_STORED_AT)
    store.refresh(actuals)
    return store.changes()


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which series have enough rows to train on, and where their test sets begin."""
    return training.series_eligibility(_lines(spark, data_dir))


def standardized_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible series' train/test split, standardized with its training statistics."""
    scaled_columns = [f"z_{name}" for name in FEATURES]
    split = training.split_and_standardize(_load_history(spark, data_dir))
    return split.select(
        "line_id", *SERIES_KEYS, "period", "is_train", "actual_revenue", *scaled_columns
    )


def future_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature rows for forecasting the next twelve months of each eligible series."""
    future = training.build_future_rows(_load_history(spark, data_dir))
    return future.select(*SERIES_KEYS, "step", "forecast_period", *FEATURES)


def linear_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months with prediction intervals, using one linear model per series."""
    return forecast_run.forecast_ledger(
        _load_ledger(spark, data_dir), LinearRegression()
    )


def linear_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each series' linear model, and list its coefficients and scaler."""
    folder = new_temp_path(spark, "models")
    saved_models = forecast_run.train_and_save(
        _load_ledger(spark, data_dir), LinearRegression(), folder
    )
    return linear.coefficient_table(saved_models, SERIES_KEYS)


def linear_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linear model's holdout error on the most recent 20% of its series."""
    return train(_load_history(spark, data_dir), LinearRegression()).holdout_metrics()


def linear_top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten series whose linear models have the highest holdout R-squared."""
    return evaluation.top_series_by_r2(linear_holdout_metrics(spark, data_dir))


def linear_leak_free_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear models' holdout error using features without target leakage."""
    return _train_leak_free_models(spark, data_dir).holdout_metrics()


def recursive_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months per series, feeding predictions back into lag and rolling features."""
    return linear.recursive_forecast(_train_leak_free_models(spark, data_dir))


def linear_score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from the current ledger using linear models saved at the end of last year."""
    return _save_then_score(spark, data_dir, LinearRegression())


def linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear models against the last twelve months of actuals."""
    ledger = require_columns(_load_ledger(spark, data_dir))
    return evaluation.backtest(ledger, LinearRegression(), BACKTEST_CUTOFF)


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear models' out-of-sample error by horizon, from five quarterly cutoffs."""
    ledger = require_columns(_load_ledger(spark, data_dir))
    return evaluation.rolling_backtest(ledger, LinearRegression(), ROLLING_CUTOFFS)


def product_line_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months using one linear model per department, region and product line."""
    return train(_load_product_history(spark, data_dir), LinearRegression()).forecast()


def boosted_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months with prediction intervals, using one boosted-tree model per series."""
    return forecast_run.forecast_ledger(_load_ledger(spark, data_dir), BoostedTrees())


def boosted_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save, reload and summarize each series' boosted-tree model."""
    folder = new_temp_path(spark, "models")
    saved_models = forecast_run.train_and_save(
        _load_ledger(spark, data_dir), BoostedTrees(), folder
    )
    return boosted.describe_models(saved_models, SERIES_KEYS)


def boosted_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each boosted model's error on its training set and holdout (most recent 20%)."""
    return forecast_run.report_holdouts(_load_ledger(spark, data_dir), BoostedTrees())


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted models' feature importance, averaged over all series."""
    return boosted.feature_importance(
        train(_load_history(spark, data_dir), BoostedTrees()).table
    )


def boosted_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout error per boosting round, to show when gains level off."""
    return boosted.learning_curve(train(_load_history(spark, data_dir), BoostedTrees()))


def boosted_score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from the current ledger using boosted models saved at the end of last year."""
    return _save_then_score(spark, data_dir, BoostedTrees())


def boosted_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the boosted models against the last twelve months of actuals."""
    ledger = require_columns(_load_ledger(spark, data_dir))
    return evaluation.backtest(ledger, BoostedTrees(), BACKTEST_CUTOFF)


def pooled_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last year of every product line using one model trained on all earlier rows."""
    return pooled.PooledModel(
        _load_product_history(spark, data_dir), BACKTEST_CUTOFF
    ).predictions()


def arima_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months per series with ARIMA, as a baseline for the two main models."""
    return arima.arima_forecast(_lines(spark, data_dir))


def combined_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both models' forecasts as one warehouse table, and read it back."""
    warehouse = open_warehouse(spark, {"path": new_temp_path(spark, "warehouse")})
    return forecast_run.publish_forecasts(_load_ledger(spark, data_dir), warehouse)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' holdout metrics side by side, and export them as ``model_metrics``."""
    return forecast_run.export_comparison(
        _load_ledger(spark, data_dir), new_temp_path(spark, "metrics")
    )


def champion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one forecast per series and month, from the model with the lower holdout error."""
    return forecast_run.forecast_with_champions(_load_ledger(spark, data_dir))


def backtest_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtest error over the last year, one row per model (linear, boosted, ARIMA)."""
    ledger = require_columns(_load_ledger(spark, data_dir))
    return evaluation.leaderboard(ledger, BACKTEST_CUTOFF)


def calibrated_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linear forecasts with intervals calibrated to cover 95% of last year's actuals."""
    ledger = require_columns(_load_ledger(spark, data_dir))
    return evaluation.calibrated_forecasts(ledger, LinearRegression(), BACKTEST_CUTOFF)


def _create_warehouse_settings(spark: SparkSession, data_dir: str) -> Settings:
    return Settings(
        source={"path": data_dir}, warehouse={"path": new_temp_path(spark, "warehouse")}
    )


def _load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "revenue_ledger")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(require_columns(_load_ledger(spark, data_dir)))


def _load_history(spark: SparkSession, data_dir: str) -> History:
    return forecast_run.build_ledger_history(_load_ledger(spark, data_dir))


def _load_product_history(spark: SparkSession, data_dir: str) -> History:
    lines = clean_lines(read_table(spark, data_dir, "revenue_actuals"))
    return build_monthly_history(lines, PRODUCT_KEYS)


def _train_leak_free_models(spark: SparkSession, data_dir: str) -> FittedModels:
    history = forecast_run.build_ledger_history(
        _load_ledger(spark, data_dir), leak_free=True
    )
    return train(history, LinearRegression("linear_leak_free"))


def _save_then_score(
    spark: SparkSession, data_dir: str, method: ForecastMethod
) -> DataFrame:
    raw_df = _load_ledger(spark, data_dir)
    folder = new_temp_path(spark, "models")
    forecast_run.train_and_save(raw_df, method, folder, cutoff=SAVED_MODELS_CUTOFF)
    return forecast_run.forecast_with_saved(raw_df, method, folder)
