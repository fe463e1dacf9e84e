"""Forecasting jobs, from a single model to the full monthly pipeline."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgercast.columns import SERIES_KEYS
from ledgercast.models.boosted import BoostedTrees, feature_importance
from ledgercast.models.evaluation import (
    COMPARED_MODELS,
    top_series_by_r2,
    champion_forecasts,
    compare_models,
    filter_through_cutoff,
)
from ledgercast.models.fitted import (
    FittedModels,
    ForecastMethod,
    forecast_from_table,
    train,
)
from ledgercast.models.training import HORIZON, TRAIN_FRACTION, find_short_series
from ledgercast.operators.cleaning import clean_lines, require_columns
from ledgercast.operators.features import prepare_ledger_and_history
from ledgercast.operators.history import History, line_history
from ledgercast.operators.relational import union_by_name
from ledgercast.plans.variance_run import VARIANCE_INPUTS, export_variance
from ledgercast.runtime import materialize, run_concurrently
from ledgercast.settings import Settings
from ledgercast.sources.files import export, export_concurrently, read_ledger
from ledgercast.sources.warehouse import FolderWarehouse, Warehouse

log = logging.getLogger(__name__)

MODELS_TABLE = "models"


def run_monthly(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> dict[str, DataFrame]:
    """Run the full monthly pipeline on the CSV or Parquet ledger at ``input_path``.

    Exports the prepared ledger, the forecasts of every configured model and the four variance
    reports to ``output_dir``, then reads back those six outputs and returns them by name.
    """
    raw_df = read_ledger(spark, input_path, line_breaks=settings.csv_line_breaks)
    lines_df = clean_lines(require_columns(raw_df, VARIANCE_INPUTS))

    def export_ledger_and_forecasts() -> dict[str, DataFrame]:
        prepared_df, history = prepare_ledger_and_history(
            lines_df, settings.series_keys
        )
        outputs = {
            "revenue_cleaned": lambda: prepared_df,
            "revenue_forecasts": lambda: union_forecasts(
                train_all(history, settings), settings
            ),
        }
        return export_concurrently(spark, outputs, output_dir, settings.formats)

    exported, reports = run_concurrently(
        spark,
        export_ledger_and_forecasts,
        lambda: export_variance(raw_df, output_dir, settings),
    )
    return {**exported, **reports}


def forecast_ledger(
    raw_df: DataFrame,
    method: ForecastMethod,
    keys: Sequence[str] = SERIES_KEYS,
    horizon: int = HORIZON,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Train one model per series of a raw ledger and return the forecasts.

    Also logs the number of series skipped as too short, the holdout metrics and, for boosted
    trees, the feature importances.
    """
    lines_df = clean_lines(require_columns(raw_df))
    models = train(line_history(lines_df, keys), method, train_share).materialized()
    logging_jobs = [
        lambda: log_skipped_series(lines_df, keys),
        lambda: log_holdout(models),
    ]
    if isinstance(method, BoostedTrees):
        logging_jobs.append(lambda: _log_importance(models))
    run_concurrently(raw_df.sparkSession, *logging_jobs)
    return models.forecast(horizon)


def report_holdouts(
    raw_df: DataFrame, method: ForecastMethod, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return test and training errors per series, and log the top ten series by R-squared."""
    metrics_df = materialize(
        train(build_ledger_history(raw_df, keys), method).holdout_metrics(True)
    )
    for row in top_series_by_r2(metrics_df, keys).collect():
        log.info(
            "%d. %s: r2 %s",
            row.r2_rank,
            " / ".join(str(row[key]) for key in keys),
            row.r2,
        )
    return metrics_df


def train_and_save(
    raw_df: DataFrame,
    method: ForecastMethod,
    path: str,
    keys: Sequence[str] = SERIES_KEYS,
    cutoff: str | None = None,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Train on a raw ledger, up to month ``cutoff`` if given, and overwrite the models in ``path``.

    Returns the model table read back from storage. Series keys are stored in rows rather than
    file names, so special characters in a key cannot cause collisions.
    """
    lines_df = clean_lines(require_columns(raw_df))
    history = line_history(
        filter_through_cutoff(lines_df, cutoff) if cutoff else lines_df, keys
    )
    warehouse = FolderWarehouse(raw_df.sparkSession, {"path": path})
    warehouse.load(train(history, method, train_share).table, MODELS_TABLE)
    return warehouse.read(MODELS_TABLE)


def forecast_with_saved(
    raw_df: DataFrame,
    method: ForecastMethod,
    path: str,
    keys: Sequence[str] = SERIES_KEYS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast from a raw ledger using the models saved in ``path``, without retraining."""
    models_df = FolderWarehouse(raw_df.sparkSession, {"path": path}).read(MODELS_TABLE)
    metadata = models_df.select("model", "base_year").first()
    if metadata and metadata.model != method.name:
        raise ValueError(
            f"The models in {path} are {metadata.model}, not {method.name}"
        )
    lines_df = clean_lines(require_columns(raw_df))
    history = line_history(
        lines_df, keys, base_year=metadata.base_year if metadata else None
    )
    return forecast_from_table(models_df, history, method, horizon)


def publish_forecasts(
    raw_df: DataFrame,
    warehouse: Warehouse,
    table: str = "revenue_forecasts",
    settings: Settings = Settings(),
) -> DataFrame:
    """Overwrite a warehouse table with the forecasts of all configured models and read it back."""
    fitted_models = train_all(
        build_ledger_history(raw_df, settings.series_keys), settings
    )
    warehouse.load(union_forecasts(fitted_models, settings), table)
    return warehouse.read(table)


def export_comparison(
    raw_df: DataFrame, output_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Write ``model_metrics`` as CSV to ``output_dir`` and return a comparison of both models."""
    fitted_models = _train_both(raw_df, settings)
    metrics_df = materialize(
        union_by_name(*(models.holdout_metrics() for models in fitted_models))
    )
    export(metrics_df, output_dir, "model_metrics")
    return compare_models(metrics_df, settings.series_keys)


def forecast_with_champions(
    raw_df: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Forecast each series with the model that performed best on its holdout set."""
    keys = settings.series_keys
    lazy_models = _train_both(raw_df, settings)
    fitted_models = run_concurrently(
        raw_df.sparkSession, *(models.materialized for models in lazy_models)
    )
    comparison_df = compare_models(
        union_by_name(*(models.holdout_metrics() for models in fitted_models)), keys
    )
    return champion_forecasts(
        union_forecasts(fitted_models, settings), comparison_df, keys
    )


def build_ledger_history(
    raw_df: DataFrame, keys: Sequence[str] = SERIES_KEYS, leak_free: bool = False
) -> History:
    """Validate and clean a raw ledger, then build its per-series history."""
    return line_history(clean_lines(require_columns(raw_df)), keys, leak_free=leak_free)


def train_all(history: History, settings: Settings) -> list[FittedModels]:
    """Train models for every configured forecast method."""
    return [
        train(history, method, settings.train_test_split) for method in settings.methods
    ]


def union_forecasts(
    fitted_models: Sequence[FittedModels], settings: Settings
) -> DataFrame:
    """Union the forecasts of all models, with one row per series, month and model."""
    return union_by_name(
        *(models.forecast(settings.forecast_horizon_months) for models in fitted_models)
    )


def log_skipped_series(lines_df: DataFrame, keys: Sequence[str]) -> None:
    """Log a warning if any series have too few lines to train a model."""
    if skipped_count := find_short_series(lines_df, keys).count():
        log.warning(
            "%d series are too short for a model; series_eligibility lists them",
            skipped_count,
        )


def log_holdout(models: FittedModels) -> None:
    """Evaluate the models on their holdout sets and log the median metrics."""
    median_exprs = [
        f"percentile_approx({metric}, 0.5)" for metric in ("mae", "rmse", "r2")
    ]
    summary = models.holdout_metrics().selectExpr("count(*)", *median_exprs).first()
    log.info(
        "%s: %d models, median holdout mae %s, rmse %s, r2 %s",
        models.method.name,
        *summary,
    )


def _train_both(raw_df: DataFrame, settings: Settings) -> list[FittedModels]:
    comparison_settings = replace(settings, models=tuple(COMPARED_MODELS.values()))
    return train_all(
        build_ledger_history(raw_df, settings.series_keys), comparison_settings
    )


def _log_importance(models: FittedModels) -> None:
    ranked_features = feature_importance(models.table).collect()
    summary = ", ".join(
        f"{row.feature} {row.avg_importance:.3f}" for row in ranked_features
    )
    log.info("Average feature importance: %s", summary)
