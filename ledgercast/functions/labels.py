"""Variance labels used in reports. "Over" always means revenue above budget."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ledgercast.functions.money import double_sql

# Default thresholds, in percent, for line-level budget variance, monthly department variance, the
# warehouse status report, and accurate and acceptable forecasts.
LINE_THRESHOLD_PCT = 5.0
REPORT_THRESHOLD_PCT = 10.0
STATUS_TOLERANCE_PCT = 5.0
ACCURACY_BANDS_PCT = (5.0, 15.0)

# Labels for above, below and within the threshold.
LINE_FLAGS = ("over_budget", "under_budget", "on_track")
REPORT_FLAGS = ("OVER", "UNDER", "OK")
BUDGET_STATUSES = ("OVER BUDGET", "UNDER BUDGET", "ON TRACK")


def line_flag(variance_pct: str, threshold_pct: float = LINE_THRESHOLD_PCT) -> Column:
    """Return one of ``LINE_FLAGS``; a variance exactly at the threshold is on track."""
    return _label_by_threshold(variance_pct, threshold_pct, LINE_FLAGS)


def report_flag(
    variance_pct: str, threshold_pct: float = REPORT_THRESHOLD_PCT
) -> Column:
    """Return one of ``REPORT_FLAGS``; a variance exactly at the threshold is OK."""
    return _label_by_threshold(variance_pct, threshold_pct, REPORT_FLAGS)


def budget_status(
    actual: str, budget: str, tolerance_pct: float = STATUS_TOLERANCE_PCT
) -> Column:
    """Return one of ``BUDGET_STATUSES``, using exact amounts rather than a rounded percentage."""
    upper_diff, lower_diff = (
        double_sql(f"${actual} * 100 - ${budget} * (100 {sign} {tolerance_pct}BD)")
        for sign in "+-"
    )
    return _label_by_condition(
        f"{upper_diff} > 0", f"{lower_diff} < 0", BUDGET_STATUSES
    )


def accuracy_flag(
    error_pct: str, bands_pct: tuple[float, float] = ACCURACY_BANDS_PCT
) -> Column:
    """Classify a forecast by absolute percentage error; a null error is labelled inaccurate."""
    accurate_pct, acceptable_pct = bands_pct
    return expr(f"""CASE WHEN abs({error_pct}) <= {accurate_pct}D THEN 'ACCURATE'
                 WHEN abs({error_pct}) <= {acceptable_pct}D THEN 'ACCEPTABLE'
                 ELSE 'INACCURATE' END""")


def _label_by_threshold(
    value: str, threshold: float, labels: tuple[str, str, str]
) -> Column:
    return _label_by_condition(
        f"{value} > {threshold}D", f"{value} < -{threshold}D", labels
    )


def _label_by_condition(
    is_above: str, is_below: str, labels: tuple[str, str, str]
) -> Column:
    above, below, within = labels
    return expr(
        f"CASE WHEN {is_above} THEN '{above}' WHEN {is_below} THEN '{below}' ELSE '{within}' END"
    )
