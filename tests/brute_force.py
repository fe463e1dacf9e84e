"""Single-machine reference implementations of the library's computations, written for clarity."""

import math
import re
import statistics
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_month_index(text: str | None) -> int | None:
    """Parse a period into months since January of year 0, or return None if it is invalid."""
    match = re.fullmatch(r"(\d{4})-(\d\d?)", text or "", re.ASCII)
    if match and 1900 <= int(match[1]) <= 2199 and 1 <= int(match[2]) <= 12:
        return 12 * int(match[1]) + int(match[2]) - 1
    return None


def format_month(month: int) -> str:
    return f"{month // 12}-{month % 12 + 1:02d}"


def number_of(value) -> Fraction | None:
    text = str(value)
    match = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII)
    return Fraction(text) if match and math.isfinite(float(text)) else None


def ledger_series(data_dir: str, cutoff: str = "2199-12") -> dict[tuple, list[tuple]]:
    """Return ``(month, actual)`` pairs per non-null series key, ordered by month and line ID."""
    series = defaultdict(list)
    for row in sorted(
        read_table_rows(data_dir, "revenue_ledger"), key=lambda row: row["line_id"]
    ):
        key, month = (row["department"], row["region"]), parse_month_index(
            row["period"]
        )
        if month and None not in key and month <= parse_month_index(cutoff):
            series[key].append((month, number_of(row["actual_revenue"]) or Fraction(0)))
    return {
        key: sorted(points, key=lambda point: point[0])
        for key, points in series.items()
    }


def product_series(data_dir: str) -> dict[tuple, list[tuple]]:
    """Return monthly totals of the warehouse actuals by department, region and product line."""
    series = defaultdict(list)
    for row in read_table_rows(data_dir, "revenue_actuals"):
        key = (row["department"], row["region"], row["product_line"])
        month = parse_month_index(row["period"])
        if month and None not in key:
            series[key].append((month, number_of(row["actual_revenue"]) or Fraction(0)))
    return {
        key: sorted(monthly_totals(points).items()) for key, points in series.items()
    }


def monthly_totals(points: list[tuple]) -> dict[int, Fraction]:
    totals = defaultdict(Fraction)
    for month, actual in points:
        totals[month] += actual
    return dict(totals)


def filter_eligible_series(series: dict) -> dict:
    return {key: points for key, points in series.items() if len(points) >= 24}


def calendar_features(month: int) -> list[float]:
    angle = 2 * math.pi * (month % 12 + 1) / 12
    return [month + 1, math.sin(angle), math.cos(angle), month % 12 >= 9]


def build_design_matrix(
    points: list[tuple], leak_free: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and target vector for the rows with a full lag history."""
    actuals = [actual for _, actual in points]
    rows = []
    for i in range(12, len(points)):
        end = i if leak_free else i + 1
        means = [sum(actuals[end - window : end]) / window for window in (3, 12)]
        means = means if leak_free else [round(mean, 2) for mean in means]
        rows.append(
            [*calendar_features(points[i][0]), *means, actuals[i - 1], actuals[i - 12]]
        )
    return np.array(rows, float), np.array(actuals[12:], float)


def train_count(points: list[tuple], share: Fraction = Fraction(4, 5)) -> int:
    return math.floor((len(points) - 12) * share)


class LeastSquares:
    """A linear regression for one series, fitted with NumPy's SVD-based least-squares solver."""

    def __init__(
        self, points, leak_free: bool = False, share: Fraction = Fraction(4, 5)
    ):
        n_train = train_count(points, share)
        features, target = (
            array[:n_train] for array in build_design_matrix(points, leak_free)
        )
        has_variance = features.std(axis=0) > 1e-9
        self.means = features.mean(axis=0)
        self.scales = np.where(has_variance, features.std(axis=0), 1)
        self.intercept = target.mean()
        scaled = (features - self.means) / self.scales * has_variance
        self.coefficients = np.linalg.lstsq(
            scaled, target - self.intercept, rcond=1e-11
        )[0]

    def __call__(self, features) -> np.ndarray:
        scaled = (np.array(features, float) - self.means) / self.scales
        return self.intercept + scaled @ self.coefficients


def forecast(points: list[tuple], model, horizon: int = 12) -> list[tuple]:
    """Return ``(month, forecast, lower bound, upper bound)`` for the next ``horizon`` months."""
    actuals = [actual for _, actual in points]
    margin = 1.96 * statistics.stdev(actuals)
    fixed_features = [
        round(sum(actuals[-3:]) / 3, 2),
        round(sum(actuals[-12:]) / 12, 2),
        actuals[-1],
    ]
    rows = []
    for month in range(points[-1][0] + 1, points[-1][0] + 1 + horizon):
        seasonal = [
            actual for past_month, actual in points if past_month % 12 == month % 12
        ] or actuals
        value = float(
            model(
                [
                    *calendar_features(month),
                    *fixed_features,
                    sum(seasonal) / len(seasonal),
                ]
            )
        )
        rows.append(
            (month, *(round(value + offset, 2) for offset in (0, -margin, margin)))
        )
    return rows


def compute_holdout_metrics(
    points: list[tuple], model, leak_free: bool = False
) -> tuple:
    """Return MAE, RMSE and R squared on the test split, plus the train and test row counts."""
    n_train = train_count(points)
    features, target = (
        array[n_train:] for array in build_design_matrix(points, leak_free)
    )
    errors = target - model(features)
    mae = round(float(np.abs(errors).mean()), 2)
    rmse = round(math.sqrt((errors**2).mean()), 2)
    r2 = (
        float(rmse == 0)
        if len(set(target)) == 1
        else 1 - (errors**2).mean() / target.var()
    )
    return mae, rmse, round(float(r2), 4), n_train, len(target)


def parse_csv(text: str) -> tuple[list[list[str]], bool]:
    """Parse CSV character by character; return the records and whether a quote is unclosed."""
    text = text.removeprefix("\ufeff")
    records = []
    fields = [""]
    at_field_start = True
    in_quotes = False
    is_blank_line = True
    pos = 0
    while pos < len(text):
        token = (
            text[pos : pos + 2]
            if text[pos : pos + 2] == ('""' if in_quotes else "\r\n")
            else text[pos]
        )
        pos += len(token)
        if not in_quotes and token in ("\n", "\r\n"):
            records += [] if is_blank_line else [fields]
            fields = [""]
            at_field_start = True
            is_blank_line = True
            continue
        if token == '"' and (in_quotes or at_field_start):
            in_quotes = not in_quotes
        elif token == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += token[0]
        at_field_start = token == "," and not in_quotes
        is_blank_line = False
    return records + ([] if is_blank_line else [fields]), in_quotes


def validate_file(text: str) -> tuple[tuple, list[dict]]:
    """Return (status, missing columns, record count, bad period count) and the accepted records."""
    rows, has_unclosed_quote = parse_csv(text)
    header, body = (rows or [[]])[0], rows[1:]
    missing = [
        c
        for c in ("period", "department", "region", "actual_revenue")
        if c not in header
    ]
    if missing:
        return ("missing_columns", ",".join(missing), None, None), []
    if has_unclosed_quote or any(len(record) > len(header) for record in body):
        return ("malformed", None, None, None), []
    padded = [record + [""] * len(header) for record in body]
    records = [
        {name: row[header.index(name)] or None for name in header} for row in padded
    ]
    n_invalid = sum(
        bool(record["period"]) and not parse_month_index(record["period"])
        for record in records
    )
    return ("bad_period" if n_invalid else "accepted", None, len(body), n_invalid), (
        [] if n_invalid else records
    )
