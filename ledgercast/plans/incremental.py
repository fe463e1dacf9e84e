"""Incremental jobs that update a stored table without a full rebuild from its sources.

Each job is idempotent and can be rerun after a completed or interrupted run.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number

from ledgercast.columns import (
    PRODUCT_MONTH,
    DEPARTMENT_MONTH,
    FORECAST_AMOUNTS,
    PRODUCT_KEYS,
    SERIES_KEYS,
    TRAILING_FEATURES,
)
from ledgercast.functions.labels import report_flag
from ledgercast.functions.money import (
    exact_expr,
    cast_to_doubles,
    percent_or_zero,
    sum_amounts,
)
from ledgercast.operators.cells import (
    join_budget,
    booked_cells,
    sum_budget_by_department,
)
from ledgercast.operators.cleaning import (
    clean_forecasts,
    clean_lines,
    has_non_null_keys,
)
from ledgercast.operators.corrections import (
    get_latest_corrections,
    find_invalid_key_actuals,
    find_invalid_corrections,
    clean_corrections,
)
from ledgercast.operators.history import LOOKBACK, with_time_features
from ledgercast.operators.relational import get_latest_per_key, union_by_name
from ledgercast.plans.intake import quarantine
from ledgercast.runtime import materialize, run_concurrently
from ledgercast.sources.stored import VersionedTable


class CorrectedActuals:
    """Actuals with one row per product key and month, with the latest correction applied.

    Deleted rows are kept as tombstones, so a late-arriving older correction cannot restore
    them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = VersionedTable(spark, f"{folder}/corrected_actuals", PRODUCT_MONTH)

    def start(self, actuals: DataFrame) -> None:
        """Initialize the table with aggregated actuals, quarantining rows with incomplete keys."""
        cells = cast_to_doubles(booked_cells(actuals)).where(
            has_non_null_keys(PRODUCT_KEYS)
        )
        initial_df = cells.selectExpr(
            "*",
            "bigint(NULL) AS correction_id",
            "timestamp(NULL) AS issued_at",
            "false AS is_deleted",
        )
        run_concurrently(
            self.table.spark,
            lambda: self.table.replace(initial_df),
            lambda: quarantine(
                find_invalid_key_actuals(actuals), self.folder, "unkeyed_actuals"
            ),
        )

    def merge(self, corrections: DataFrame) -> None:
        """Apply corrections newer than those already applied, and quarantine invalid ones."""
        stored = self.table.read()
        applied = stored.where("correction_id IS NOT NULL").withColumn(
            "applied", lit(True)
        )
        incoming = clean_corrections(corrections).withColumn("applied", lit(False))
        latest = get_latest_corrections(union_by_name(applied, incoming))
        version = self.table.add(latest.where("NOT applied").select(*stored.columns))
        quarantine(
            find_invalid_corrections(corrections),
            self.folder,
            f"corrections_of_merge_{version}",
        )

    def read(self) -> DataFrame:
        """Return the non-deleted rows; ``correction_id`` is null for those never corrected."""
        return self.table.read().where("NOT is_deleted").drop("issued_at", "is_deleted")


class CurrentForecasts:
    """The latest forecast per series, month and model, with the time it was first issued."""

    KEYS = (*SERIES_KEYS, "forecast_period", "model")

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, f"{folder}/current_forecasts", self.KEYS)

    def upsert(self, forecasts: DataFrame) -> None:
        """Upsert raw forecast rows. An older run never overwrites a newer one.

        A run updates a large part of the table, so the table is rewritten in full.
        """
        df = clean_forecasts(forecasts).selectExpr(
            *self.KEYS, *FORECAST_AMOUNTS, "issued_at", "issued_at AS since"
        )
        if self.table.exists():
            df = union_by_name(
                df, self.read().withColumnRenamed("first_issued_at", "since")
            )
        first_issued_at = expr("min(since) AS first_issued_at")
        self.table.replace(
            get_latest_per_key(df, self.KEYS, ["issued_at"], first_issued_at).drop(
                "since"
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()


class VarianceReport:
    """Budget variance per department and month, refreshed incrementally from newly loaded rows.

    Every stored row records the ``last_loaded_at`` of its source rows. The maximum is the
    report's high-water mark, and is committed together with the amounts. Loads must therefore
    appear in the source atomically and in ``loaded_at`` order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, f"{folder}/budget_variance", DEPARTMENT_MONTH
        )

    def refresh(
        self, actuals: DataFrame, budget: DataFrame, before: datetime | None = None
    ) -> None:
        """Add raw actuals loaded after the high-water mark and prior to ``before``, if given."""
        stored = self.table.read() if self.table.exists() else None
        if before is not None:
            actuals = actuals.where(col("loaded_at") < before)
        if stored is not None:
            high_water_mark = stored.selectExpr(
                "unix_micros(max(last_loaded_at))"
            ).first()[0]
            if high_water_mark is not None:
                actuals = actuals.where(
                    f"loaded_at > timestamp_micros({high_water_mark})"
                )
        totals = sum_amounts(
            clean_lines(actuals).where("department IS NOT NULL"),
            DEPARTMENT_MONTH,
            expr("max(loaded_at) AS last_loaded_at"),
            actual_revenue="actual_revenue",
        )
        if stored is not None:
            previous_totals = stored.selectExpr(
                *DEPARTMENT_MONTH, "actual_revenue AS earlier"
            )
            totals = (
                totals.join(previous_totals, list(DEPARTMENT_MONTH), "left")
                .withColumn(
                    "actual_revenue",
                    exact_expr("$actual_revenue + coalesce($earlier, 0)"),
                )
                .drop("earlier")
            )
        variance_pct = percent_or_zero(
            "$actual_revenue - $budget_revenue", "$budget_revenue"
        )
        self.table.add(
            join_budget(totals, sum_budget_by_department(budget))
            .withColumn("variance_pct", variance_pct)
            .withColumn("flag", report_flag("variance_pct"))
        )

    def changes(self) -> DataFrame:
        """Return the full report; ``refresh_kind`` is each row's change type in the last refresh."""
        latest_version = self.table.versions()[-1]
        current = self.table.read()
        previous = (
            self.table.read(before=latest_version)
            if self.table.exists(latest_version)
            else current.limit(0)
        )
        previous = previous.selectExpr(
            *DEPARTMENT_MONTH,
            "actual_revenue AS previous_actual",
            "flag AS previous_flag",
            "last_loaded_at AS previous_loaded_at",
        )
        return cast_to_doubles(
            current.join(previous, list(DEPARTMENT_MONTH), "left")
        ).selectExpr(
            *DEPARTMENT_MONTH,
            "actual_revenue",
            "budget_revenue",
            "flag",
            "previous_actual",
            "previous_flag",
            """CASE WHEN previous_flag IS NULL THEN 'new'
                    WHEN last_loaded_at > previous_loaded_at THEN 'restated'
                    ELSE 'unchanged' END AS refresh_kind""",
        )


class FeatureTable:
    """The rolling and lag features of every ledger line, extended at each month-end close.

    Each month is stored as its own version, numbered ``YYYYMM``, so closing it again overwrites
    only that month. Each version also saves the tail (last twelve lines) of every series, which
    is the only history the next close reads.
    """

    LINE_COLUMNS = ("line_id", "period", *SERIES_KEYS, "actual_revenue")

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, f"{folder}/ledger_features")
        self._tails = VersionedTable(spark, f"{folder}/series_tails")

    def backfill(self, lines: DataFrame, through: date) -> None:
        """Initialize the table from the cleaned lines up to and including ``through``."""
        if self.table.versions() not in ([], [0]):
            raise ValueError(
                "Months have been closed already; backfill into a new folder"
            )
        backfill_df = lines.where(f"period <= DATE '{through}'").select(
            *self.LINE_COLUMNS
        )
        self._store(backfill_df, "true", version=0)

    def close(self, lines: DataFrame, month: date) -> None:
        """Add one month of features, computed from its cleaned lines and the stored series tails.

        Months must be closed in order: the latest can be closed again, but earlier ones cannot.
        """
        version = month.year * 100 + month.month
        first_day = f"DATE '{month.replace(day=1)}'"
        df = lines.where(f"period = {first_day}").select(*self.LINE_COLUMNS)
        if max(self.table.versions(), default=0) > version:
            raise ValueError(
                f"Cannot close {month:%Y-%m}: a later month is closed already"
            )
        if previous_versions := self.table.versions(before=version):
            tails = self._tails.read_version(previous_versions[-1])
            if not tails.where(f"period >= {first_day}").isEmpty():
                raise ValueError(
                    f"Cannot close {month:%Y-%m}: it is part of the backfill"
                )
            df = union_by_name(df, tails)
        self._store(materialize(df), f"period = {first_day}", version)

    def exists(self) -> bool:
        return self.table.exists()

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, df: DataFrame, new_rows_filter: str, version: int) -> None:
        """Write the tails before the features, so a version is visible only once both exist."""
        self._tails.add(self._tails_of(df), version)
        features_df = with_time_features(df).where(new_rows_filter)
        columns = (*self.LINE_COLUMNS, "period_index", *TRAILING_FEATURES)
        self.table.add(features_df.select(*columns), version)

    def _tails_of(self, df: DataFrame) -> DataFrame:
        """Return each series' latest lines, plus two null-key rows holding the min and max period.

        Spark also applies the rank limit before the shuffle, so a long series does not cause skew.
        """
        latest_first = Window.partitionBy(*SERIES_KEYS).orderBy(
            desc("period"), desc("line_id")
        )
        valid_df = df.where(has_non_null_keys(SERIES_KEYS))
        ranked_df = valid_df.withColumn("age", row_number().over(latest_first))
        period_bounds = df.selectExpr(
            "explode(array_compact(array(min(period), max(period)))) AS period"
        )
        return union_by_name(
            ranked_df.where(f"age <= {LOOKBACK}").drop("age"), period_bounds
        )
