"""Warehouse jobs: extract the sources, load the ledger table, publish the reports."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ledgercast.columns import PRODUCT_MONTH, PRODUCT_KEYS
from ledgercast.operators import kpi
from ledgercast.operators.cells import (
    BOOKED_VALUES,
    build_budgeted_cells,
    warehouse_ledger,
)
from ledgercast.operators.cleaning import (
    require_columns,
    filter_invalid_periods,
    with_typed_amounts,
)
from ledgercast.operators.planning import dashboard_rollup
from ledgercast.runtime import run_concurrently
from ledgercast.settings import LOOKBACK_YEARS
from ledgercast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ACTUALS_TABLE = "revenue_actuals"
BUDGET_TABLE = "revenue_budget"
FORECASTS_TABLE = "revenue_forecasts"
LEDGER_TABLE = "warehouse_ledger"

ACTUALS_COLUMNS = ("period", "year", "month", *PRODUCT_KEYS, *BOOKED_VALUES)
BUDGET_COLUMNS = (*PRODUCT_MONTH, "budget_revenue")


def extract_actuals(
    source: Warehouse, as_of: date, years: int = LOOKBACK_YEARS
) -> DataFrame:
    """Extract the actuals whose ``year`` is ``as_of.year - years`` or later.

    Filters on ``year``, even where ``period`` disagrees, to allow predicate pushdown.
    """
    actuals = require_columns(source.read(ACTUALS_TABLE), ACTUALS_COLUMNS)
    recent = filter_lookback_window(actuals, as_of, years)
    return _normalize_extract(recent.select(*ACTUALS_COLUMNS), ACTUALS_TABLE)


def filter_lookback_window(actuals: DataFrame, as_of: date, years: int) -> DataFrame:
    """Filter actuals to the year ``as_of.year - years`` or later, keeping all columns."""
    return actuals.where(f"year >= {as_of.year - years}")


def extract_budget(source: Warehouse) -> DataFrame:
    """Extract all budget rows, including future months."""
    budget = require_columns(source.read(BUDGET_TABLE), BUDGET_COLUMNS)
    return _normalize_extract(budget.select(*BUDGET_COLUMNS), BUDGET_TABLE)


def load_ledger(source: Warehouse, target: Warehouse) -> DataFrame:
    """Rebuild the ledger table from actuals and budget, and read it back.

    Rows with an invalid period are written to ``<source table>_undated``.
    """
    raw_tables = {name: source.read(name) for name in (ACTUALS_TABLE, BUDGET_TABLE)}
    tables = {
        LEDGER_TABLE: warehouse_ledger(
            raw_tables[ACTUALS_TABLE], raw_tables[BUDGET_TABLE]
        )
    }
    tables.update(
        {
            f"{name}_undated": filter_invalid_periods(df)
            for name, df in raw_tables.items()
        }
    )
    run_concurrently(
        target.spark, *(partial(target.load, df, name) for name, df in tables.items())
    )
    return target.read(LEDGER_TABLE)


def run_kpis(source: Warehouse, target: Warehouse, as_of: date) -> dict[str, DataFrame]:
    """Load the ledger table, then overwrite the seven KPI tables and read them back."""
    ledger = load_ledger(source, target)
    report_builders = {
        "kpi_monthly_summary": kpi.monthly_summary,
        "kpi_department_summary": kpi.department_summary,
        "kpi_region_rank": kpi.region_rank,
        "kpi_budget_status": partial(kpi.budget_status, as_of=as_of),
        "kpi_rolling_trend": kpi.rolling_trend,
        "kpi_forecast_vs_actual": partial(
            kpi.forecast_vs_actual, forecasts=source.read(FORECASTS_TABLE)
        ),
        "kpi_top_anomalies": kpi.top_anomalies,
    }

    def publish(name: str) -> DataFrame:
        target.load(report_builders[name](ledger), name)
        return target.read(name)

    published = run_concurrently(
        target.spark, *(partial(publish, name) for name in report_builders)
    )
    log.info("Published %d reports as of %s", len(published), as_of)
    return dict(zip(report_builders, published))


def publish_dashboard(source: Warehouse, target: Warehouse) -> DataFrame:
    """Overwrite the yearly rollup table that dashboards query, and read it back."""
    cells = build_budgeted_cells(source.read(ACTUALS_TABLE), source.read(BUDGET_TABLE))
    target.load(dashboard_rollup(cells), "dashboard_rollup")
    return target.read("dashboard_rollup")


def _normalize_extract(df: DataFrame, table_name: str) -> DataFrame:
    log.info("%s gives %d rows", table_name, df.count())
    return with_typed_amounts(df)
