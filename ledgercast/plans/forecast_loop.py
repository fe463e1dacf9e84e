"""The forecast loop: train on warehouse actuals, publish each run, evaluate it, and retrain.

Each run has an as-of date. It uses the actuals with non-null series keys in the lookback window
through that date's month, aggregated to one row per series and month, and is issued at midnight
UTC on the following day.
"""

import logging
from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from ledgercast.columns import FORECAST_AMOUNTS, SERIES_MONTH
from ledgercast.functions.money import cast_to_doubles, sum_amounts
from ledgercast.models.evaluation import COMPARED_MODELS
from ledgercast.models.fitted import FittedModels
from ledgercast.operators import kpi
from ledgercast.operators.cleaning import (
    clean_lines,
    has_non_null_keys,
    require_columns,
)
from ledgercast.operators.history import build_history_from_totals, monthly_actuals
from ledgercast.operators.skew import sum_by_series
from ledgercast.plans.forecast_run import (
    log_holdout,
    log_skipped_series,
    union_forecasts,
    train_all,
)
from ledgercast.plans.warehouse_run import (
    ACTUALS_TABLE,
    FORECASTS_TABLE,
    filter_lookback_window,
)
from ledgercast.runtime import materialize, materialize_with_metrics, run_concurrently
from ledgercast.settings import Settings
from ledgercast.sources.stored import VersionedTable
from ledgercast.sources.warehouse import open_warehouse

log = logging.getLogger(__name__)


def publish_run(spark: SparkSession, settings: Settings, as_of: date) -> DataFrame:
    """Forecast from the source actuals and publish the run to the warehouse's forecast table.

    Earlier runs are preserved, and any previous attempt at this run is overwritten. Returns the
    run read back from the warehouse, pivoted by model to one row per series and month.
    """
    keys = list(settings.series_keys)
    target = open_warehouse(spark, settings.warehouse)
    actuals_df = open_warehouse(spark, settings.source).read(ACTUALS_TABLE)
    monthly_df, lazy_models = _models(
        _prepare_run_lines(actuals_df, as_of, settings), settings
    )
    horizon = settings.forecast_horizon_months
    fitted_models = run_concurrently(
        spark, *(partial(models.applied, horizon) for models in lazy_models)
    )
    issued_at = datetime.combine(as_of + timedelta(days=1), time(), UTC)
    is_current_run = col("issued_at") == issued_at
    forecasts_df = union_forecasts(fitted_models, settings).withColumn(
        "issued_at", lit(issued_at)
    )
    run_concurrently(
        spark,
        lambda: target.replace_where(forecasts_df, FORECASTS_TABLE, is_current_run),
        lambda: log_skipped_series(monthly_df, keys),
        *(partial(log_holdout, models) for models in fitted_models),
    )
    pivot_aggs = {
        f"{prefix}_{name}": f"max({name}) FILTER (WHERE model = '{model}')"
        for prefix, model in COMPARED_MODELS.items()
        for name in FORECAST_AMOUNTS
    }
    group_cols = [*keys, "forecast_period", "issued_at"]
    return (
        target.read(FORECASTS_TABLE)
        .where(is_current_run)
        .groupBy(*group_cols)
        .agg(*(expr(agg_sql).alias(name) for name, agg_sql in pivot_aggs.items()))
        .join(monthly_df.groupBy(*keys).agg(expr("count(*) AS history_months")), keys)
        .select(*group_cols, "history_months", *pivot_aggs)
    )


def evaluate_published_forecasts(spark: SparkSession, settings: Settings) -> DataFrame:
    """Compare actuals per series and month with the mean published forecast, without training."""
    actuals_df = open_warehouse(spark, settings.source).read(ACTUALS_TABLE)
    published_df = open_warehouse(spark, settings.warehouse).read(FORECASTS_TABLE)
    mean_aggs = {
        f"{prefix}_forecast": f"avg(forecast) FILTER (WHERE model = '{model}')"
        for prefix, model in COMPARED_MODELS.items()
    }
    run_aggs = {"averaged": "count(forecast)", "last_issued_at": "max(issued_at)"}
    comparison_df = kpi.forecast_vs_actual(
        clean_lines(actuals_df), published_df, **run_aggs, **mean_aggs
    )
    evaluation_df, metrics = materialize_with_metrics(comparison_df, months="count(*)")
    if not metrics["months"]:
        log.warning(
            "Actuals and forecasts share no month, so there is nothing to grade"
        )
    return evaluation_df.selectExpr(
        *SERIES_MONTH,
        "averaged AS forecasts",
        "last_issued_at",
        "actual",
        *mean_aggs,
        "forecast",
        "forecast_error",
        "forecast_error_pct",
    )


class ModelStore:
    """The models and forecasts of one run, refreshed incrementally as late actuals arrive.

    Each refresh writes only the series it trained as a new version, then commits by writing its
    ``loaded_at`` high-water mark. An uncommitted refresh is ignored, and a retry overwrites it.
    Loads must appear in the source atomically and in ``loaded_at`` order.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        as_of: date,
        settings: Settings = Settings(),
    ):
        self.as_of = as_of
        self.settings = settings
        self.keys = list(settings.series_keys)
        self._coverage = VersionedTable(spark, f"{base_path}/coverage")
        self._forecasts = VersionedTable(spark, f"{base_path}/forecasts", self.keys)
        self._models = {
            method.name: VersionedTable(spark, f"{base_path}/{method.name}", self.keys)
            for method in settings.methods
        }

    def refresh(self, actuals_df: DataFrame, before: datetime | None = None) -> None:
        """Retrain the series that have raw actuals loaded after the high-water mark.

        If ``before`` is given, only rows loaded before it are considered. Each affected series is
        trained on all its rows. The first refresh trains every series.
        """
        version = self._refreshes()
        if before is not None:
            actuals_df = actuals_df.where(col("loaded_at") < before)
        late_df = lines_df = _prepare_run_lines(actuals_df, self.as_of, self.settings)
        if version:
            (high_water_mark,) = (
                self._coverage.read().selectExpr("unix_micros(max(loaded_at))").first()
            )
            if high_water_mark is not None:
                late_df = lines_df.where(
                    f"loaded_at > timestamp_micros({high_water_mark})"
                )
        load_aggs = expr("count(*) AS late_rows"), expr("max(loaded_at) AS loaded_at")
        changed_series_df = materialize(late_df.groupBy(*self.keys).agg(*load_aggs))
        _, lazy_models = _models(lines_df, self.settings, only=changed_series_df)
        fitted_models = run_concurrently(
            actuals_df.sparkSession, *(models.materialized for models in lazy_models)
        )
        forecast_struct = struct("forecast_period", "model", *FORECAST_AMOUNTS)
        forecasts_df = (
            union_forecasts(fitted_models, self.settings)
            .groupBy(*self.keys)
            .agg(sort_array(collect_list(forecast_struct)).alias("forecasts"))
            .join(changed_series_df, self.keys)
            .withColumn("refresh", lit(version))
        )
        run_concurrently(
            actuals_df.sparkSession,
            partial(self._forecasts.add, forecasts_df, version),
            *(
                partial(self._models[m.method.name].add, m.table, version)
                for m in fitted_models
            ),
        )
        self._coverage.add(
            changed_series_df.selectExpr("max(loaded_at) AS loaded_at"), version
        )

    def models(self, method: str) -> DataFrame:
        """Return the current model table for the given method."""
        return self._models[method].read(before=self._refreshes())

    def forecasts(self) -> DataFrame:
        """Return the current forecasts, one row per series, month and model."""
        current_df = self._forecasts.read(before=self._refreshes())
        return current_df.select(*self.keys, inline("forecasts"))

    def changes(self) -> DataFrame:
        """Return each series' last refresh status, with current and previous forecast totals."""
        last_version = self._refreshes() - 1
        current_df = self._totals(before=last_version + 1)
        previous_df = (
            self._totals(before=last_version) if last_version else current_df.limit(0)
        )
        total_cols = [f"{prefix}_total" for prefix in COMPARED_MODELS]
        previous_cols = [
            col(name).alias(f"previous_{name}") for name in ("refresh", *total_cols)
        ]
        return current_df.join(
            previous_df.select(*self.keys, *previous_cols), self.keys, "left"
        ).select(
            *self.keys,
            expr(f"IF(refresh = {last_version}, late_rows, 0) AS late_rows"),
            expr(f"""CASE WHEN previous_refresh IS NULL THEN 'new'
                         WHEN refresh = {last_version} THEN 'retrained'
                         ELSE 'unchanged' END AS refresh_kind"""),
            "first_forecast_period",
            *(f"{prefix}{name}" for name in total_cols for prefix in ("", "previous_")),
        )

    def _refreshes(self) -> int:
        return len(self._coverage.versions())

    def _totals(self, before: int) -> DataFrame:
        forecasts_df = self._forecasts.read(before).selectExpr("*", "inline(forecasts)")
        per_model_cols = {
            f"{prefix}_total": expr(f"IF(model = '{model}', forecast, NULL)")
            for prefix, model in COMPARED_MODELS.items()
        }
        totals_df = sum_amounts(
            forecasts_df.withColumns(per_model_cols),
            [*self.keys, "refresh", "late_rows"],
            expr("min(forecast_period) AS first_forecast_period"),
            **{name: name for name in per_model_cols},
        )
        return cast_to_doubles(totals_df)


def _prepare_run_lines(
    actuals_df: DataFrame, as_of: date, settings: Settings
) -> DataFrame:
    require_columns(
        actuals_df, ("period", "year", *settings.series_keys, "actual_revenue")
    )
    lines_df = clean_lines(
        filter_lookback_window(actuals_df, as_of, settings.lookback_years)
    )
    return lines_df.where(has_non_null_keys(settings.series_keys)).where(
        f"period <= DATE '{as_of}'"
    )


def _models(
    lines_df: DataFrame, settings: Settings, only: DataFrame | None = None
) -> tuple[DataFrame, list[FittedModels]]:
    """Return monthly totals and each method's models, for all series or those in ``only``."""
    keys = list(settings.series_keys)
    monthly_df = cast_to_doubles(
        sum_by_series(lines_df, keys, partial(monthly_actuals, keys=keys))
    )
    monthly_df = materialize(
        monthly_df if only is None else monthly_df.join(only, keys, "left_semi")
    )
    return monthly_df, train_all(build_history_from_totals(monthly_df, keys), settings)
