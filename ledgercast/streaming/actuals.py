"""Streaming jobs over actuals: budget variance, series features, alerts and forecast accuracy.

Running totals are streaming aggregations. Partial aggregation runs before the shuffle, so a hot key
needs only one state row, and each micro-batch emits only the keys that it updated.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from ledgercast.columns import (
    PRODUCT_MONTH,
    DEPARTMENT_MONTH,
    SERIES_KEYS,
    SERIES_MONTH,
)
from ledgercast.functions.labels import REPORT_THRESHOLD_PCT
from ledgercast.functions.money import sum_amounts
from ledgercast.operators.accuracy import with_accuracy_metrics
from ledgercast.operators.anomalies import (
    Z_THRESHOLD,
    compute_department_statistics,
    outliers,
)
from ledgercast.operators.cells import join_budget, sum_budget_by_department
from ledgercast.operators.cleaning import (
    clean_forecasts,
    clean_lines,
    has_non_null_keys,
    filter_invalid_periods,
)
from ledgercast.operators.features import get_latest_features
from ledgercast.operators.history import monthly_actuals
from ledgercast.operators.relational import union_by_name
from ledgercast.operators.skew import GroupLookup
from ledgercast.operators.variance import compute_budget_variance
from ledgercast.runtime import materialize
from ledgercast.sources.stored import VersionedTable
from ledgercast.streaming.base import StreamingJob, build_partition_filter


class BudgetVarianceStream(StreamingJob):
    """Maintains the budget variance for each department and month that has actuals."""

    def start(
        self,
        actuals: DataFrame,
        budget: DataFrame,
        threshold_pct: float = REPORT_THRESHOLD_PCT,
    ) -> None:
        """Compare a raw actuals stream with a static budget, quarantining invalid periods."""
        self._append(filter_invalid_periods(actuals), "quarantine")
        budget_totals_df = materialize(sum_budget_by_department(budget))

        def upsert_variance(batch_df: DataFrame, batch_id: int) -> None:
            totals_df = join_budget(batch_df, budget_totals_df)
            self._report.add(
                compute_budget_variance(totals_df, threshold_pct), batch_id
            )

        running_totals_df = monthly_actuals(clean_lines(actuals), ["department"])
        self._for_each_batch(running_totals_df, "report", "update", upsert_variance)

    def read(self) -> DataFrame:
        return self._report.read()

    @property
    def _report(self) -> VersionedTable:
        return self._table("report", DEPARTMENT_MONTH)


class SeriesFeatureStream(StreamingJob):
    """Maintains the latest rolling means and lags of each series for the next forecast.

    Late data can change any month, so monthly totals are also stored and used to recompute the
    features of the series affected by each batch. The totals are hash-partitioned by series into
    ``BUCKETS`` buckets, and a batch reads only the affected ones. The bucket count must not change
    once the job has stored state.
    """

    BUCKETS = 32

    def start(self, actuals: DataFrame) -> None:
        running_totals_df = monthly_actuals(clean_lines(actuals))
        self._for_each_batch(running_totals_df, "features", "update", self._refresh)

    def read(self) -> DataFrame:
        return self._table("features", SERIES_KEYS).read()

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        monthly_table = self._table(
            "months", (*SERIES_MONTH, "bucket"), partition_by="bucket"
        )
        bucket = pmod(xxhash64(*SERIES_KEYS), lit(self.BUCKETS))
        monthly_table.add(batch_df.withColumn("bucket", bucket), batch_id)
        affected_df = _get_affected_group_rows(monthly_table, batch_id, SERIES_KEYS)
        self._table("features", SERIES_KEYS).add(
            get_latest_features(affected_df), batch_id
        )


class AnomalyAlertStream(StreamingJob):
    """Appends an alert for each newly loaded amount that is an outlier for its department."""

    def store_baseline(self, actuals: DataFrame, before: datetime) -> None:
        """Store baseline statistics for the raw actuals loaded ``before`` the given timestamp.

        An existing baseline is preserved so that scoring stays consistent across restarts.
        """
        baseline_table = self._table("baseline")
        if not baseline_table.exists():
            history_df = clean_lines(actuals.where(col("loaded_at") < before))
            baseline_table.replace(compute_department_statistics(history_df))

    def start(
        self, actuals: DataFrame, since: datetime, threshold: float = Z_THRESHOLD
    ) -> None:
        """Score the rows of a stream that were loaded at or after ``since``."""
        baseline = GroupLookup(self._table("baseline").read(), ["department"], "lines")
        new_actuals_df = clean_lines(actuals.where(col("loaded_at") >= since))
        alerts_df = outliers(new_actuals_df, baseline, threshold)
        self._append(
            alerts_df.select(*PRODUCT_MONTH, "loaded_at", "actual_revenue", "z_score"),
            "alerts",
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/alerts")


class ForecastAccuracyStream(StreamingJob):
    """Maintains accuracy metrics for each model's latest forecast as actuals or forecasts change.

    Both streams feed one aggregation: rows with an empty model hold the month's running actuals,
    and the others hold a model's latest forecast. This avoids a stream-stream join, which would
    keep every raw row in state indefinitely.
    """

    STREAMED_TABLES = ("revenue_actuals", "revenue_forecasts")
    _GRADE_KEYS = (*SERIES_KEYS, "forecast_period", "model")
    _SIDE_KEYS = ("period", *_GRADE_KEYS)

    def start(self, actuals: DataFrame, forecasts: DataFrame) -> None:
        clean_actuals_df = clean_lines(actuals).selectExpr(
            *SERIES_MONTH, "'' AS forecast_period", "'' AS model", "actual_revenue"
        )
        clean_forecasts_df = clean_forecasts(forecasts).select(
            *self._SIDE_KEYS, "issued_at", "forecast"
        )
        aggregated_df = sum_amounts(
            union_by_name(clean_actuals_df, clean_forecasts_df).where(
                has_non_null_keys(SERIES_KEYS)
            ),
            self._SIDE_KEYS,
            expr("max(issued_at) AS issued_at"),
            expr("max_by(forecast, issued_at) AS forecast"),
            actual_revenue="actual_revenue",
        )
        self._for_each_batch(aggregated_df, "grades", "update", self._regrade)

    def read(self) -> DataFrame:
        """Return the current accuracy metrics, excluding rows whose latest forecast is null."""
        return (
            self._table("grades", self._GRADE_KEYS).read().where("forecast IS NOT NULL")
        )

    def _regrade(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = self._table("sides", self._SIDE_KEYS, partition_by="period")
        state_table.add(batch_df, batch_id)
        affected_df = _get_affected_group_rows(state_table, batch_id, SERIES_MONTH)
        actuals_df = affected_df.where("forecast_period = ''").select(
            *SERIES_MONTH, "actual_revenue"
        )
        forecasts_df = affected_df.where("forecast_period != ''").drop("actual_revenue")
        joined_df = forecasts_df.join(actuals_df, list(SERIES_MONTH))
        joined_df = joined_df.select(
            *self._GRADE_KEYS, "issued_at", "actual_revenue", "forecast"
        )
        self._table("grades", self._GRADE_KEYS).add(
            with_accuracy_metrics(joined_df), batch_id
        )


def _get_affected_group_rows(
    table: VersionedTable, batch_id: int, keys: Sequence[str]
) -> DataFrame:
    """Return all current rows of every group, identified by ``keys``, that the batch updated."""
    changes_df = table.read_version(batch_id)
    if not table.exists(before=batch_id):
        return changes_df
    pruned_df = table.read().where(
        build_partition_filter(changes_df, table.partition_by)
    )
    return pruned_df.join(changes_df.select(*keys).distinct(), list(keys), "left_semi")
