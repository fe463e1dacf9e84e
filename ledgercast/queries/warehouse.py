"""Extract, load and reporting queries for the warehouse's actuals and budget tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ledgercast.functions.money import cast_to_doubles, exact_sum
from ledgercast.operators import anomalies, cells, executive, kpi, planning
from ledgercast.operators.cleaning import (
    clean_lines,
    filter_year_range,
    with_filled_amounts,
    with_typed_amounts,
)
from ledgercast.operators.features import with_line_metrics
from ledgercast.operators.relational import union_by_name
from ledgercast.plans import warehouse_run
from ledgercast.plans.manifest import describe_outputs
from ledgercast.queries.dates import AS_OF, THIS_HALF_YEAR
from ledgercast.runtime import new_temp_path, materialize
from ledgercast.sources.tables import read_table
from ledgercast.sources.warehouse import TableExistsError, Warehouse, open_warehouse


def extract_warehouse_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw actuals for the current year and the previous four years."""
    return warehouse_run.extract_actuals(_open_source(spark, data_dir), AS_OF)


def extract_warehouse_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all approved budget rows as stored."""
    return warehouse_run.extract_budget(_open_source(spark, data_dir))


def warehouse_ledger_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger table (actual, budget and prior-year revenue per cell) and read it back."""
    return warehouse_run.load_ledger(
        _open_source(spark, data_dir), _create_target(spark)
    )


def warehouse_kpi_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger table, publish the seven KPI reports and return their control totals."""
    reports = warehouse_run.run_kpis(
        _open_source(spark, data_dir), _create_target(spark), AS_OF
    )
    totals_df = describe_outputs(reports)
    return totals_df.selectExpr("output_name AS report", "row_count", "total_actual")


def warehouse_load_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published forecasts in each write mode and summarize the table after each load."""
    forecasts_df = read_table(spark, data_dir, "revenue_forecasts")
    is_before_cutoff = col("issued_at") < THIS_HALF_YEAR
    loads = [
        ("replace", forecasts_df),
        ("replace", forecasts_df.where(is_before_cutoff)),
        ("append", forecasts_df.where(~is_before_cutoff)),
        ("fail", forecasts_df),
    ]
    table_names = {warehouse_run.FORECASTS_TABLE: "published_forecasts"}
    target = open_warehouse(
        spark, {"path": new_temp_path(spark, "warehouse"), "table_names": table_names}
    )
    summary_dfs = []
    for load_no, (mode, batch_df) in enumerate(loads, start=1):
        try:
            target.load(batch_df, warehouse_run.FORECASTS_TABLE, mode)
            is_rejected = False
        except TableExistsError:
            is_rejected = True
        loaded_df = with_typed_amounts(
            target.read(warehouse_run.FORECASTS_TABLE), ["forecast"]
        )
        summary_df = loaded_df.select(
            lit(load_no).alias("load_no"),
            lit(mode).alias("load_mode"),
            lit(is_rejected).alias("refused"),
            expr("count(*) AS row_count"),
            expr("count_if(lower_bound IS NULL) AS null_bounds"),
            exact_sum(loaded_df, "forecast").alias("total_forecast"),
        )
        summary_dfs.append(materialize(summary_df))
    return union_by_name(*summary_dfs)


def kpi_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actuals with budget and prior year by month and department."""
    actuals_df, budget_df = _load_actuals_and_budget(spark, data_dir)
    return kpi.monthly_summary(
        cells.build_budgeted_cells(actuals_df, budget_df, with_prior_year=True)
    )


def kpi_department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, mean margin and budget attainment for each department."""
    return kpi.department_summary(
        with_line_metrics(_load_budgeted_cells(spark, data_dir))
    )


def kpi_region_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by revenue and report their revenue share and budget variance."""
    return kpi.region_rank(_load_budgeted_cells(spark, data_dir))


def kpi_budget_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each department as over, under or on budget for each month of the current year."""
    current_year_dfs = (
        filter_year_range(df, AS_OF.year)
        for df in _load_actuals_and_budget(spark, data_dir)
    )
    return kpi.budget_status(cells.build_budgeted_cells(*current_year_dfs), AS_OF)


def kpi_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per department with trailing 12-month and 3-month averages."""
    return kpi.rolling_trend(
        clean_lines(read_table(spark, data_dir, "revenue_actuals"))
    )


def kpi_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actuals with the mean published forecast by series and month, largest error first."""
    actuals_df = clean_lines(read_table(spark, data_dir, "revenue_actuals"))
    return kpi.forecast_vs_actual(
        actuals_df, read_table(spark, data_dir, "revenue_forecasts")
    )


def kpi_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warehouse cell's z-score within its department and flag anomalies."""
    return kpi.compute_z_scores(_materialize_cell_actuals(spark, data_dir))


def kpi_top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 warehouse cells with the largest absolute within-department z-scores."""
    return kpi.top_anomalies(_materialize_cell_actuals(spark, data_dir))


def series_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months whose revenue is an outlier relative to the series median."""
    return anomalies.detect_series_anomalies(
        clean_lines(read_table(spark, data_dir, "revenue_actuals"))
    )


def monthly_executive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report closing-month, year-to-date and outlook figures, company-wide and by department."""
    actuals_df, budget_df = _load_actuals_and_budget(spark, data_dir)
    forecasts_df = read_table(spark, data_dir, "revenue_forecasts")
    recent_dfs = (
        filter_year_range(df, AS_OF.year - 1, AS_OF.year)
        for df in (actuals_df, budget_df)
    )
    return executive.build_monthly_report(
        cells.build_budgeted_cells(*recent_dfs), budget_df, forecasts_df, AS_OF
    )


def budget_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile actuals with budget, reporting unmatched amounts by month and department."""
    return cells.reconcile_budget(*_load_actuals_and_budget(spark, data_dir))


def ytd_budget_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-to-date revenue with year-to-date budget by department and month."""
    return planning.compute_year_to_date(_load_budgeted_cells(spark, data_dir))


def variance_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cells driving the variance in each month a department is off budget."""
    return planning.variance_drivers(_load_budgeted_cells(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose growth by department and month into volume, price, and new and lost business."""
    return planning.price_volume_bridge(
        clean_lines(read_table(spark, data_dir, "revenue_actuals"))
    )


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yearly totals for every combination of dashboard filter dimensions."""
    return warehouse_run.publish_dashboard(
        _open_source(spark, data_dir), _create_target(spark)
    )


def year_end_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's actuals to date plus latest forecasts with its annual budget."""
    actuals_df, budget_df = _load_actuals_and_budget(spark, data_dir)
    forecasts_df = read_table(spark, data_dir, "revenue_forecasts")
    return planning.year_end_outlook(actuals_df, budget_df, forecasts_df, AS_OF)


def expected_budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag upcoming months in which a department is forecast to be off budget."""
    forecasts_df = read_table(spark, data_dir, "revenue_forecasts")
    budget_df = read_table(spark, data_dir, "revenue_budget")
    return planning.compute_expected_variance(forecasts_df, budget_df, AS_OF)


def _open_source(spark: SparkSession, data_dir: str) -> Warehouse:
    return open_warehouse(spark, {"path": data_dir})


def _create_target(spark: SparkSession) -> Warehouse:
    return open_warehouse(spark, {"path": new_temp_path(spark, "warehouse")})


def _load_actuals_and_budget(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("revenue_actuals", "revenue_budget")
    ]


def _load_budgeted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.build_budgeted_cells(*_load_actuals_and_budget(spark, data_dir))


def _materialize_cell_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize actuals per cell, since the z-score calculation reads them twice."""
    actuals_df = cells.booked_cells(read_table(spark, data_dir, "revenue_actuals"))
    return materialize(
        cast_to_doubles(with_filled_amounts(actuals_df.drop("cost", "transactions")))
    )
