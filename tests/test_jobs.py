"""End-to-end job tests, from input files and settings to outputs, via the library and the CLI."""

import logging
from fractions import Fraction
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgercast import cli, runtime
from ledgercast.models.linear import LinearRegression
from ledgercast.operators.cleaning import MissingColumnsError
from ledgercast.plans import forecast_run, warehouse_run
from ledgercast.queries import forecasts, intake_sql, variance_sql, warehouse_sql
from ledgercast.queries.dates import AS_OF
from ledgercast.settings import Settings, load_settings
from ledgercast.sources.files import export
from ledgercast.sources.tables import read_table, table_path
from ledgercast.sources.warehouse import open_warehouse
from tests import brute_force
from tests.support import assert_same_table, ledger, run_sql


def write_settings_file(directory: Path, yaml_text: str) -> str:
    (directory / "settings.yaml").write_text(yaml_text)
    return str(directory / "settings.yaml")


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs the CLI in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "open_session", lambda: spark)

    def run_cli(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_monthly_run_reads_csv_and_overwrites_stale_output(spark, odd_data, tmp_path):
    export(
        read_table(spark, odd_data, "revenue_ledger").repartition(3),
        str(tmp_path),
        "ledger",
    )
    stale_file = tmp_path / "out/anomalies.csv/part-stale.csv"
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text("line_id\n1\n")
    outputs = forecast_run.run_monthly(
        spark, f"{tmp_path}/ledger.csv", f"{tmp_path}/out"
    )
    combined_df = forecasts.combined_forecasts(spark, odd_data)
    assert_same_table(outputs.pop("revenue_forecasts"), combined_df)
    reference_sql = {
        "revenue_cleaned": intake_sql.PREPARED_LEDGER,
        "variance_vs_budget": variance_sql.BUDGET_VARIANCE,
        "variance_yoy": variance_sql.YOY_VARIANCE,
        "executive_summary": variance_sql.EXECUTIVE_SUMMARY,
        "anomalies": variance_sql.ANOMALIES,
    }
    assert outputs.keys() == reference_sql.keys()
    for name, sql in reference_sql.items():
        assert_same_table(outputs[name], run_sql(sql, odd_data))


def test_control_totals_reconcile_with_outputs(spark, odd_data):
    totals = {
        row[0]: row[1:]
        for row in forecasts.full_forecast_run(spark, odd_data).collect()
    }
    series = brute_force.filter_eligible_series(brute_force.ledger_series(odd_data))
    assert totals["revenue_forecasts"] == (
        24 * len(series),
        len({key[0] for key in series}),
        None,
    )
    report = run_sql(variance_sql.BUDGET_VARIANCE, odd_data).to_pydict()
    expected = (
        len(report["flag"]),
        len(set(report["department"])),
        sum(report["actual_revenue"]),
    )
    assert (
        totals["variance_vs_budget"]
        == totals["variance_yoy"]
        == pytest.approx(expected)
    )


def test_configured_run_applies_all_settings(spark, odd_data):
    outputs = forecasts.configured_forecast_run(spark, odd_data).collect()
    totals = {row[0]: row[1:] for row in outputs}
    fit = partial(brute_force.LeastSquares, share=Fraction(3, 4))
    amounts = [
        row[1]
        for points in brute_force.filter_eligible_series(
            brute_force.ledger_series(odd_data)
        ).values()
        for row in brute_force.forecast(points, fit(points), horizon=6)
    ]
    expected_total = pytest.approx(sum(amounts), abs=0.02)
    assert totals["revenue_forecasts"] == (len(amounts), expected_total, None)
    variance_pcts = run_sql(variance_sql.BUDGET_VARIANCE, odd_data)[
        "variance_pct"
    ].to_pylist()
    assert totals["variance_vs_budget"][2] == sum(abs(pct) > 5 for pct in variance_pcts)
    z_scores = run_sql(variance_sql.ANOMALIES, odd_data)["z_score"].to_pylist()
    assert totals["anomalies"][0] == sum(abs(score) > 3 for score in z_scores)


def test_missing_required_columns_raise_before_writing_output(spark, tmp_path):
    export(ledger(spark).drop("region"), str(tmp_path), "ledger")
    with pytest.raises(MissingColumnsError, match="region"):
        forecast_run.run_monthly(spark, f"{tmp_path}/ledger.csv", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_forecast_accepts_custom_keys_and_horizon_and_logs_diagnostics(
    spark, odd_data, caplog
):
    caplog.set_level(logging.INFO, "ledgercast")
    raw_df = read_table(spark, odd_data, "revenue_ledger")
    forecast_df = forecast_run.forecast_ledger(
        raw_df, LinearRegression(), ["department"], horizon=2
    )
    assert forecast_df.where("department = 'constant'").collect() == [
        ("constant", month, "linear_regression", *[1234.56] * 3)
        for month in ("2026-07", "2026-08")
    ]
    assert (
        "2 series are too short" in caplog.text and "median holdout mae" in caplog.text
    )
    with pytest.raises(ValueError, match="horizon"):
        forecast_run.forecast_ledger(raw_df, LinearRegression(), horizon=0)


def test_kpi_publishing_is_idempotent(spark, odd_data, tmp_path):
    source, target = (
        open_warehouse(spark, {"path": str(path)}) for path in (odd_data, tmp_path)
    )
    for _ in range(2):
        warehouse_run.run_kpis(source, target, AS_OF)
        warehouse_run.publish_dashboard(source, target)
    reference_sql = {
        "kpi_region_rank": warehouse_sql.REGION_RANK,
        "warehouse_ledger": warehouse_sql.WAREHOUSE_LEDGER,
        "dashboard_rollup": warehouse_sql.DASHBOARD_ROLLUP,
    }
    for table, sql in reference_sql.items():
        assert_same_table(
            spark.read.parquet(f"{tmp_path}/{table}.parquet"), run_sql(sql, odd_data)
        )
    budget_rows = brute_force.read_table_rows(odd_data, "revenue_budget")
    undated_count = sum(
        not brute_force.parse_month_index(row["period"]) for row in budget_rows
    )
    assert target.read("revenue_budget_undated").count() == undated_count > 0


def test_missing_settings_use_defaults(tmp_path):
    assert load_settings(write_settings_file(tmp_path, "")) == Settings()
    yaml_text = "forecasting: {models: [xgboost, boosted_trees]}"
    settings = load_settings(write_settings_file(tmp_path, yaml_text))
    assert [method.name for method in settings.methods] == ["boosted_trees"]
    assert (settings.forecast_horizon_months, settings.formats) == (12, ["csv"])


@pytest.mark.parametrize(
    "text",
    [
        "forecasting: {horizon: 6}",
        "forcasting: {}",
        "forecasting: {forecast_horizon_months: 1.5}",
        "forecasting: {train_test_split: 1}",
        "forecasting: {anomaly_z_threshold: high}",
        "forecasting: {models: [crystal_ball]}",
        "forecasting: {series_keys: region}",
        "pipeline: {export_csv: false}",
        "warehouse: {password: '${NOT_SET_ANYWHERE}'}",
    ],
)
def test_rejects_invalid_settings(tmp_path, text):
    with pytest.raises(ValueError):
        load_settings(write_settings_file(tmp_path, text))


def test_example_settings_read_password_from_environment(monkeypatch):
    # Dummy password, used only in this test.
    monkeypatch.setenv("FINANCE_DB_PASSWORD", "made-up")
    settings = load_settings(Path(__file__).parents[1] / "settings.example.yaml")
    assert settings.source["password"] == "made-up" and "made-up" not in repr(settings)


def test_cluster_requires_and_uses_configured_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(session)
    for configured_dir in ("hdfs:///one", "hdfs:///one", "hdfs:///two"):
        session.conf["spark.checkpoint.dir"] = configured_dir
        assert runtime.get_shared_folder(session) == configured_dir
    assert checkpoint_dirs == [None, "hdfs:///one", "hdfs:///two"]


def test_cli_exports_only_configured_formats(command, odd_data, tmp_path):
    yaml_text = f"""
        forecasting: {{models: [linear_regression]}}
        pipeline: {{output_dir: {tmp_path}/out, export_csv: false, export_parquet: true}}"""
    ledger_path = table_path(odd_data, "revenue_ledger")
    stdout = command(
        "forecast", ledger_path, "--settings", write_settings_file(tmp_path, yaml_text)
    )
    assert "revenue_forecasts" in stdout
    assert (
        sorted(path.suffix for path in (tmp_path / "out").glob("*.*"))
        == [".parquet"] * 6
    )


def test_cli_trains_and_scores_separately(command, odd_data, tmp_path):
    ledger_path = table_path(odd_data, "revenue_ledger")
    model_args = (ledger_path, "--model", "linear_regression", "--models", tmp_path)
    assert "train_rows" in command("train", *model_args)
    assert "lower_bound" in command("score", *model_args, "--output", tmp_path / "out")


def test_cli_issue_grade_and_retrain_commands(command, odd_data, tmp_path):
    yaml_text = f"""
        forecasting: {{models: [linear_regression], lookback_years: 9}}
        sources: {{sql_db: {{path: {odd_data}}}}}
        warehouse: {{path: {tmp_path}/tables}}"""
    settings_args = ("--settings", write_settings_file(tmp_path, yaml_text))
    as_of_args = ("--as-of", "2026-03-31")
    assert "2026-04" in command("issue", *as_of_args, *settings_args)
    assert "2026-04-01" in command("grade", *settings_args)
    assert "new|" in command(
        "retrain", *as_of_args, *settings_args, "--output", tmp_path / "out"
    )


def test_cli_remaining_commands_smoke(command, odd_data, tmp_path):
    ledger_path = table_path(odd_data, "revenue_ledger")
    output_args = ("--output", tmp_path / "out")
    yaml_text = f"{{sources: {{sql_db: {{path: {odd_data}}}}}, warehouse: {{path: {tmp_path}/tables}}}}"
    settings_args = ("--settings", write_settings_file(tmp_path, yaml_text))
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/a.csv").write_text(
        "period,department,region,actual_revenue\n2024-1,A,N,5"
    )
    assert "latest_flag" in command("variance", ledger_path, *output_args)
    assert "2026-05-01" in command(
        "close", ledger_path, "--month", "2026-05", *output_args
    )
    assert "2024-01-01" in command("inbox", tmp_path / "inbox", *output_args)
    assert "short_records" in command("draft", tmp_path / "inbox/a.csv", *output_args)
    assert "2024-01-01" in command("watch", tmp_path / "inbox", *output_args)
    assert "kpi_top_anomalies" in command("kpi", "--as-of", AS_OF, *settings_args)
    assert "forecast_period" in command("publish", ledger_path, *settings_args)
    assert "better_model" in command("compare", ledger_path, *output_args)
    assert "correction_id" in command("correct", *settings_args, *output_args)
    assert "new|" in command("refresh", *settings_args, *output_args)
    assert "variance_pct" in command("stream", "variance", odd_data, *output_args)
    assert "z_score" in command(
        "stream", "alerts", odd_data, "--since", "2025-07-01", *output_args
    )
    assert "valid_rows" in command("query", "ledger_profile", odd_data, *output_args)
    with pytest.raises(SystemExit, match="output folder"):
        command("variance", ledger_path)
