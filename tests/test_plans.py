"""Tests for physical query plans and handling of empty input tables."""

import re

import pytest

from ledgercast.cli import named_queries
from ledgercast.models import evaluation
from ledgercast.operators.cleaning import clean_lines
from ledgercast.operators.features import prepare_ledger_and_history
from ledgercast.operators.history import line_history
from ledgercast.sources.tables import SCHEMAS, read_table
from tests.odd_tables import write_tables
from tests.support import physical_plan, session_setting

QUERIES = named_queries()

# Queries whose row count is independent of the input data.
FIXED_ROW_COUNTS = {
    "ledger_null_audit": 7,
    "ledger_profile": 1,
    "budget_flag_counts": 9,
    "warehouse_kpi_run": 7,
    "warehouse_load_modes": 4,
    "full_forecast_run": 6,
    "configured_forecast_run": 6,
}


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    return write_tables(dict.fromkeys(SCHEMAS, []), tmp_path_factory.mktemp("empty"))


def get_plan_operators(spark, query_name: str, data_dir: str) -> list[str]:
    """Return a query's physical plan operators with auto-broadcast joins and AQE disabled."""
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        return re.findall(
            r"^\(\d+\) (\w+)", physical_plan(QUERIES[query_name](spark, data_dir)), re.M
        )


@pytest.mark.parametrize("name", QUERIES)
def test_queries_handle_empty_tables_without_cross_joins_or_row_udfs(
    spark, empty_data, name
):
    result_df = QUERIES[name](spark, empty_data)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )
    assert len(result_df.collect()) == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    ("name", "shuffles", "python_steps"),
    [
        ("extract_ledger_files", 0, 0),
        ("prepare_ledger", 1, 0),
        ("future_features", 1, 0),
        ("linear_holdout_metrics", 2, 1),
        ("recursive_linear_forecast", 1, 1),
        ("product_line_forecast", 2, 1),
        ("boosted_learning_curve", 2, 2),
        ("arima_baseline_forecast", 2, 1),
        ("budget_reconciliation", 2, 0),
    ],
)
def test_plan_has_no_redundant_shuffles_or_python_udfs(
    spark, sample_data, name, shuffles, python_steps
):
    operators = get_plan_operators(spark, name, sample_data)
    assert (operators.count("Exchange"), operators.count("ArrowEvalPython")) == (
        shuffles,
        python_steps,
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_data):
    extract_plan = physical_plan(
        QUERIES["extract_warehouse_actuals"](spark, sample_data)
    )
    assert (
        "GreaterThanOrEqual(year,2022)" in extract_plan
        and "loaded_at" not in extract_plan
    )
    report_plan = physical_plan(QUERIES["yoy_variance"](spark, sample_data))
    scanned_cols = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", report_plan)[1])
    assert scanned_cols == [
        "period",
        "department",
        "actual_revenue",
        "prior_year_revenue",
    ]


@pytest.mark.parametrize(
    ("name", "first_years"),
    [
        ("kpi_budget_status", [2026, 2026]),
        ("year_end_outlook", [2026, 2026, 2026]),
        ("expected_budget_variance", [2026, 2026]),
        ("monthly_executive_report", [2025, 2025, 2026, 2026]),
    ],
)
def test_current_year_reports_push_period_filter_to_every_scan(
    spark, sample_data, name, first_years
):
    pushed_filters = re.findall(
        "PushedFilters: (.*)", physical_plan(QUERIES[name](spark, sample_data))
    )
    matches = [
        re.search(r"GreaterThanOrEqual\(\w*period,(\d+)-\)", filters)
        for filters in pushed_filters
    ]
    assert sorted(int(match[1]) for match in matches) == first_years


def test_backtest_excludes_later_years_from_training_scan(
    spark, sample_data, monkeypatch
):
    plans = []

    def line_history_spy(lines, keys):
        plans.append(physical_plan(lines))
        return line_history(lines, keys)

    monkeypatch.setattr(evaluation, "line_history", line_history_spy)
    QUERIES["linear_backtest"](spark, sample_data)
    assert len(plans) == 1 and "LessThan(period,2026-)" in plans[0]


def test_current_and_prior_year_actuals_share_one_scan(spark, sample_data):
    assert (
        get_plan_operators(spark, "kpi_monthly_summary", sample_data).count("Scan") == 2
    )


@pytest.mark.parametrize("name", ["variance_drivers", "extract_ledger_files"])
def test_reused_dataframes_do_not_rescan_source(spark, sample_data, name):
    assert sample_data not in physical_plan(QUERIES[name](spark, sample_data))


def test_monthly_run_reuses_exported_features_for_training(spark, sample_data):
    lines_df = clean_lines(read_table(spark, sample_data, "revenue_ledger"))
    prepared_df, history = prepare_ledger_and_history(lines_df)
    for df in (prepared_df, history.rows):
        assert not re.search("Window|Scan parquet", physical_plan(df))


def test_variance_drivers_applies_window_group_limit_before_and_after_shuffle(
    spark, sample_data
):
    assert (
        get_plan_operators(spark, "variance_drivers", sample_data).count(
            "WindowGroupLimit"
        )
        == 2
    )
