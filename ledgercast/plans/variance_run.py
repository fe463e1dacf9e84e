"""Variance analysis jobs that build four reports from a raw ledger."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from ledgercast.columns import DEPARTMENT_MONTH, REQUIRED_COLUMNS
from ledgercast.functions.labels import REPORT_THRESHOLD_PCT
from ledgercast.operators import variance
from ledgercast.operators.anomalies import anomalies
from ledgercast.operators.cleaning import clean_lines, require_columns
from ledgercast.operators.relational import get_latest_per_key
from ledgercast.plans.intake import screen_files, screen_ledger
from ledgercast.runtime import materialize, materialize_with_metrics, run_concurrently
from ledgercast.settings import Settings
from ledgercast.sources.files import export_concurrently
from ledgercast.sources.inbox import extract_accepted_records, parse_files

log = logging.getLogger(__name__)

VARIANCE_INPUTS = (*REQUIRED_COLUMNS, "budget_revenue")


def build_budget_report(
    totals: DataFrame, threshold_pct: float = REPORT_THRESHOLD_PCT
) -> DataFrame:
    """Build the budget variance report by month, worst shortfall first, and log flag counts."""
    report, flag_counts = materialize_with_metrics(
        variance.compute_budget_variance(totals, threshold_pct),
        over="count_if(flag = 'OVER')",
        under="count_if(flag = 'UNDER')",
    )
    log.info(
        "%(over)d department months are over budget and %(under)d under", flag_counts
    )
    return report.orderBy("period", "variance_pct", "department")


def build_yoy_report(totals: DataFrame) -> DataFrame:
    """Build the year-over-year report by month and department."""
    return variance.yoy_variance(totals).orderBy(*DEPARTMENT_MONTH)


def build_summary_report(totals: DataFrame) -> DataFrame:
    """Build the executive summary, sorted by department revenue in descending order."""
    return variance.executive_summary(totals).orderBy(
        desc("total_actual"), "department"
    )


def export_variance(
    raw_df: DataFrame, folder: str, settings: Settings
) -> dict[str, DataFrame]:
    """Validate a raw ledger, export its four variance reports, and read them back.

    Three of the reports share one pass over the ledger. Each export fully overwrites the previous
    one, so rerunning after an interruption leaves no partial or duplicate output.
    """
    spark = raw_df.sparkSession
    lines = clean_lines(require_columns(raw_df, VARIANCE_INPUTS))
    totals, anomalies_df, _ = run_concurrently(
        spark,
        lambda: materialize(variance.aggregate_department_months(lines)),
        lambda: anomalies(lines, settings.anomaly_z_threshold),
        lambda: screen_ledger(raw_df, folder),
    )
    report_builders = {
        "variance_vs_budget": lambda: build_budget_report(
            totals, settings.budget_variance_threshold_pct
        ),
        "variance_yoy": lambda: build_yoy_report(totals),
        "executive_summary": lambda: build_summary_report(totals),
        "anomalies": lambda: anomalies_df,
    }
    return export_concurrently(
        spark, report_builders, folder, settings.formats, spell_out=True
    )


def run_variance(
    raw_df: DataFrame, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Write the four variance reports to ``folder``, and return a scorecard built from them."""
    reports = export_variance(raw_df, folder, settings)
    return variance.build_department_scorecard(
        reports["executive_summary"],
        reports["variance_vs_budget"],
        reports["variance_yoy"],
        reports["anomalies"],
    )


def run_draft_variance(
    files: DataFrame, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Write the four variance reports directly from inbox files, before ledger consolidation.

    Accepted files are deduplicated by name, keeping the latest. Rejected files and records without
    a period are quarantined. Returns submission counts and report metrics per department.
    """
    parsed = screen_files(parse_files(files), folder)
    accepted = parsed.where("status = 'accepted'").select(
        "file_name", "received_at", "file_id"
    )
    latest_files = get_latest_per_key(
        accepted, ["file_name"], ["received_at", "file_id"]
    )
    deduplicated = parsed.join(latest_files, "file_id", "left_semi")
    records = materialize(extract_accepted_records(deduplicated, mark_short=True))
    reports = export_variance(records, folder, settings)

    def count_by_department(df: DataFrame, *count_exprs: str) -> DataFrame:
        return df.groupBy("department").agg(*map(expr, count_exprs))

    submission_counts = count_by_department(
        records.where("period IS NOT NULL"),
        "count(DISTINCT file_id) AS files",
        "count(*) AS records",
        "count_if(is_short) AS short_records",
    )
    off_budget_counts = count_by_department(
        reports["variance_vs_budget"], "count_if(flag != 'OK') AS months_off_budget"
    )
    summary = reports["executive_summary"].drop(
        "total_prior_year", "budget_variance_amt"
    )
    return (
        submission_counts.join(summary, "department")
        .join(off_budget_counts, "department")
        .join(
            count_by_department(reports["anomalies"], "count(*) AS anomalies"),
            "department",
            "left",
        )
        .fillna(0, ["anomalies"])
    )
