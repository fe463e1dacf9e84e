"""Command-line interface with one subcommand per scheduled job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgercast.functions.periods import first_day
from ledgercast.operators.cleaning import clean_lines, require_columns
from ledgercast.plans import (
    forecast_loop,
    forecast_run,
    intake,
    variance_run,
    warehouse_run,
)
from ledgercast.plans.incremental import CorrectedActuals, FeatureTable, VarianceReport
from ledgercast.plans.manifest import describe_outputs
from ledgercast.queries import accuracy, forecasts, updates, variance, warehouse
from ledgercast.queries import intake as intake_queries
from ledgercast.runtime import open_session
from ledgercast.settings import METHODS, Settings, load_settings
from ledgercast.sources.files import export_formats, read_ledger
from ledgercast.sources.inbox import read_inbox
from ledgercast.sources.tables import read_table, stream_table
from ledgercast.sources.warehouse import open_warehouse
from ledgercast.streaming.actuals import (
    AnomalyAlertStream,
    BudgetVarianceStream,
    ForecastAccuracyStream,
    SeriesFeatureStream,
)
from ledgercast.streaming.feeds import CorrectionStream, InboxStream

STREAMS = {
    "variance": BudgetVarianceStream,
    "features": SeriesFeatureStream,
    "alerts": AnomalyAlertStream,
    "accuracy": ForecastAccuracyStream,
    "corrections": CorrectionStream,
    "inbox": InboxStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    settings = load_settings(options.settings) if options.settings else Settings()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgercast").setLevel(settings.log_level)
    options.job(open_session(), options, settings).show(truncate=40)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (
            intake_queries,
            variance,
            warehouse,
            accuracy,
            forecasts,
            updates,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _forecast(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Prepare a ledger, forecast it and export the six monthly outputs."""
    output_dir = _folder(options.output, settings.output_dir)
    return describe_outputs(
        forecast_run.run_monthly(spark, options.ledger, output_dir, settings)
    )


def _variance(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Export the four variance reports and show the departments that are off track."""
    output_dir = _folder(options.output, settings.reports_dir)
    scorecard = variance_run.run_variance(
        _load_ledger(spark, options, settings), output_dir, settings
    )
    return scorecard.where("off_track")


def _train(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Train one model per series and save the models."""
    raw_df = _load_ledger(spark, options, settings)
    method = METHODS[options.model]
    models_df = forecast_run.train_and_save(
        raw_df,
        method,
        options.models,
        settings.series_keys,
        train_share=settings.train_test_split,
    )
    return models_df.select(*settings.series_keys, "train_rows")


def _score(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Export forecasts from saved models, without training."""
    output_dir = _folder(options.output, settings.output_dir)
    raw_df = _load_ledger(spark, options, settings)
    method = METHODS[options.model]
    forecasts_df = forecast_run.forecast_with_saved(
        raw_df,
        method,
        options.models,
        settings.series_keys,
        settings.forecast_horizon_months,
    )
    return export_formats(
        forecasts_df, output_dir, f"forecasts_{method.name}", settings.formats
    )


def _compare(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Export the holdout metrics of the models, and show them side by side."""
    output_dir = _folder(options.output, settings.output_dir)
    return forecast_run.export_comparison(
        _load_ledger(spark, options, settings), output_dir, settings
    )


def _publish(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Overwrite the warehouse forecast table with new forecasts."""
    raw_df = _load_ledger(spark, options, settings)
    target = open_warehouse(spark, settings.warehouse)
    return forecast_run.publish_forecasts(raw_df, target, settings=settings)


def _issue(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Forecast from the source actuals and add the run to the warehouse forecast table."""
    return forecast_loop.publish_run(spark, settings, options.as_of)


def _grade(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Evaluate the forecast runs published to the warehouse against subsequent actuals."""
    return forecast_loop.evaluate_published_forecasts(spark, settings)


def _retrain(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Retrain series with newly loaded actuals; the first run for a date trains every series."""
    models_dir = (
        f"{_folder(options.output, settings.output_dir)}/models_{options.as_of}"
    )
    store = forecast_loop.ModelStore(spark, models_dir, options.as_of, settings)
    store.refresh(open_warehouse(spark, settings.source).read("revenue_actuals"))
    return store.changes().where("refresh_kind != 'unchanged'")


def _kpi(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Load the warehouse ledger and publish the seven KPI reports."""
    source, target = (
        open_warehouse(spark, config)
        for config in (settings.source, settings.warehouse)
    )
    return describe_outputs(warehouse_run.run_kpis(source, target, options.as_of))


def _inbox(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Export the records from a directory of CSV files and quarantine rejected files."""
    output_dir = _folder(options.output, settings.output_dir)
    records = intake.extract_files(read_inbox(spark, options.inbox), output_dir)
    return export_formats(records, output_dir, "inbox_records", settings.formats)


def _draft(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Export the four variance reports from the departments' CSV files."""
    output_dir = f"{_folder(options.output, settings.reports_dir)}/drafts"
    return variance_run.run_draft_variance(
        read_inbox(spark, options.inbox), output_dir, settings
    )


def _watch(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Ingest new and resubmitted files from a directory and maintain their monthly totals."""
    output_dir = f"{_folder(options.output, settings.output_dir)}/watched_inbox"
    job = InboxStream(spark, output_dir, options.interval)
    job.watch(options.inbox)
    job.wait()
    return job.read()


def _close(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Add one month to the stored feature table; the first close backfills earlier months."""
    lines = clean_lines(require_columns(_load_ledger(spark, options, settings)))
    table = FeatureTable(spark, _folder(options.output, settings.output_dir))
    if not table.exists():
        table.backfill(lines, through=options.month - timedelta(days=1))
    table.close(lines, options.month)
    return table.read().where(f"period = DATE '{options.month}'")


def _correct(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Merge source corrections into the stored actuals; the first run does the initial load."""
    source = open_warehouse(spark, settings.source)
    actuals = CorrectedActuals(spark, _folder(options.output, settings.output_dir))
    if not actuals.table.exists():
        actuals.start(source.read("revenue_actuals"))
    actuals.merge(source.read("revenue_corrections"))
    return actuals.read().where("correction_id IS NOT NULL")


def _refresh(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Incrementally refresh the stored variance report with newly loaded source actuals."""
    source = open_warehouse(spark, settings.source)
    report = VarianceReport(spark, _folder(options.output, settings.reports_dir))
    report.refresh(source.read("revenue_actuals"), source.read("revenue_budget"))
    return report.changes().where("refresh_kind != 'unchanged'")


def _stream(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Start or resume a streaming job over the files that land in a data directory."""
    output_dir = f"{_folder(options.output, settings.output_dir)}/{options.stream}"
    job = STREAMS[options.stream](spark, output_dir, options.interval)
    inputs = [
        stream_table(spark, options.data_dir, name) for name in job.STREAMED_TABLES
    ]
    if isinstance(job, BudgetVarianceStream):
        budget = read_table(spark, options.data_dir, "revenue_budget")
        inputs += [budget, settings.budget_variance_threshold_pct]
    if isinstance(job, AnomalyAlertStream):
        if options.since is None:
            raise SystemExit(
                "Alerts need --since, the load time at which the baseline ends"
            )
        job.store_baseline(
            read_table(spark, options.data_dir, "revenue_actuals"), options.since
        )
        inputs += [options.since, settings.anomaly_z_threshold]
    job.start(*inputs)
    job.wait()
    return job.read()


def _query(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run a named query over a data directory and export the result if --output is given."""
    result_df = named_queries()[options.name](spark, options.data_dir)
    if options.output:
        return export_formats(
            result_df, options.output, options.name, settings.formats, spell_out=True
        )
    return result_df


def _load_ledger(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    return read_ledger(spark, options.ledger, line_breaks=settings.csv_line_breaks)


def _folder(cli_dir: str | None, configured_dir: str | None) -> str:
    if not (cli_dir or configured_dir):
        raise SystemExit("Name an output folder, with --output or in the settings file")
    return cli_dir or configured_dir


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "ledger": {"help": "CSV file or folder, or a path ending in .parquet"},
        "inbox": {"help": "CSV file, or folder of them"},
        "name": {
            "choices": sorted(named_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "stream": {"choices": STREAMS},
        "data_dir": {"help": "folder that holds the source tables"},
        "--settings": {"help": "YAML settings file"},
        "--output": {"help": "folder to write to"},
        "--model": {"choices": METHODS, "required": True},
        "--models": {"required": True, "help": "folder of the saved models"},
        "--month": {"type": first_day, "required": True, "help": "YYYY-MM"},
        "--interval": {
            "help": "keep running, with a batch every so often, such as '5 minutes'"
        },
        "--since": {
            "type": _instant,
            "help": "ISO date or time, in UTC unless it has an offset",
        },
        "--as-of": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "YYYY-MM-DD",
        },
    }
    jobs = {
        "forecast": (_forecast, "ledger", "--output"),
        "variance": (_variance, "ledger", "--output"),
        "train": (_train, "ledger", "--model", "--models"),
        "score": (_score, "ledger", "--model", "--models", "--output"),
        "compare": (_compare, "ledger", "--output"),
        "publish": (_publish, "ledger"),
        "issue": (_issue, "--as-of"),
        "grade": (_grade,),
        "retrain": (_retrain, "--as-of", "--output"),
        "kpi": (_kpi, "--as-of"),
        "inbox": (_inbox, "inbox", "--output"),
        "draft": (_draft, "inbox", "--output"),
        "watch": (_watch, "inbox", "--output", "--interval"),
        "close": (_close, "ledger", "--month", "--output"),
        "correct": (_correct, "--output"),
        "refresh": (_refresh, "--output"),
        "stream": (_stream, "stream", "data_dir", "--output", "--interval", "--since"),
        "query": (_query, "name", "data_dir", "--output"),
    }
    parser = argparse.ArgumentParser(prog="ledgercast")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, *arg_names) in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in (*arg_names, "--settings"):
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
