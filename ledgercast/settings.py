"""Pipeline settings and their YAML loader."""

import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

import yaml

from ledgercast.columns import SERIES_KEYS
from ledgercast.functions.labels import REPORT_THRESHOLD_PCT
from ledgercast.models.boosted import BoostedTrees
from ledgercast.models.fitted import ForecastMethod
from ledgercast.models.linear import LinearRegression
from ledgercast.models.training import HORIZON, TRAIN_FRACTION
from ledgercast.operators.anomalies import Z_THRESHOLD

# Number of years before the current year to include in warehouse extracts.
LOOKBACK_YEARS = 4

# Model names accepted in a settings file; "xgboost" is an alias for "boosted_trees".
METHODS = {
    "linear_regression": LinearRegression(),
    "boosted_trees": BoostedTrees(),
    "xgboost": BoostedTrees(),
}

# Allowed keys for each section whose entries map directly to Settings fields.
SECTIONS = {
    "forecasting": (
        "forecast_horizon_months",
        "train_test_split",
        "anomaly_z_threshold",
        "budget_variance_threshold_pct",
        "models",
        "series_keys",
        "lookback_years",
    ),
    "pipeline": (
        "output_dir",
        "reports_dir",
        "log_level",
        "export_csv",
        "export_parquet",
        "csv_line_breaks",
    ),
}


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run. ``source`` and ``warehouse`` are ``open_warehouse``
    configs for reading actuals and budget and for loading results, respectively."""

    forecast_horizon_months: int = HORIZON
    train_test_split: float = TRAIN_FRACTION
    anomaly_z_threshold: float = Z_THRESHOLD
    budget_variance_threshold_pct: float = REPORT_THRESHOLD_PCT
    models: tuple[str, ...] = ("linear_regression", "boosted_trees")
    series_keys: tuple[str, ...] = SERIES_KEYS
    lookback_years: int = LOOKBACK_YEARS
    output_dir: str | None = None
    reports_dir: str | None = None
    log_level: str = "INFO"
    export_csv: bool = True
    export_parquet: bool = False
    csv_line_breaks: bool = True
    source: Mapping[str, Any] = field(default_factory=dict, repr=False)
    warehouse: Mapping[str, Any] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        def get_number_or_nan(name: str) -> float:
            value = getattr(self, name)
            return value if type(value) in (int, float) else float("nan")

        def is_non_empty_list(name: str) -> bool:
            return (
                isinstance(getattr(self, name), (tuple, list))
                and len(getattr(self, name)) > 0
            )

        horizon = get_number_or_nan("forecast_horizon_months")
        checks = {
            "forecast_horizon_months must be a whole number from 1": (
                isinstance(horizon, int) and horizon >= 1
            ),
            "train_test_split must lie between 0.1 and 1": 0.1
            <= get_number_or_nan("train_test_split")
            < 1,
            "anomaly_z_threshold must be positive": get_number_or_nan(
                "anomaly_z_threshold"
            )
            > 0,
            "budget_variance_threshold_pct must not be negative": (
                get_number_or_nan("budget_variance_threshold_pct") >= 0
            ),
            f"models must list some of {', '.join(METHODS)}": (
                is_non_empty_list("models") and set(self.models) <= METHODS.keys()
            ),
            "series_keys must list column names": is_non_empty_list("series_keys"),
            "lookback_years must be a whole number from 0": (
                isinstance(get_number_or_nan("lookback_years"), int)
                and self.lookback_years >= 0
            ),
            "csv_line_breaks must be true or false": isinstance(
                self.csv_line_breaks, bool
            ),
            "export_csv and export_parquet must be true or false, and not both false": (
                {type(self.export_csv), type(self.export_parquet)} == {bool}
                and bool(self.formats)
            ),
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise ValueError(f"Invalid settings: {'; '.join(errors)}")

    @property
    def methods(self) -> list[ForecastMethod]:
        """The configured forecast methods, deduplicated in order."""
        return list(dict.fromkeys(METHODS[name] for name in self.models))

    @property
    def formats(self) -> list[str]:
        """The enabled export formats."""
        format_flags = {"csv": self.export_csv, "parquet": self.export_parquet}
        return [name for name, is_enabled in format_flags.items() if is_enabled]


def load_settings(path: str | Path) -> Settings:
    """Load settings from a YAML file. Missing keys use their defaults; unknown keys are rejected.

    ``${NAME}`` in a value expands to that environment variable, which keeps passwords out of
    the file.
    """
    config = _expand_env_vars(
        yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
    )
    overrides = {}
    unknown_keys = [
        name for name in config if name not in (*SECTIONS, "sources", "warehouse")
    ]
    for section, allowed_keys in SECTIONS.items():
        section_config = config.get(section) or {}
        unknown_keys += [
            f"{section}.{key}" for key in section_config if key not in allowed_keys
        ]
        overrides.update(section_config)
    if unknown_keys:
        raise ValueError(f"Unknown settings in {path}: {', '.join(unknown_keys)}")
    source = (config.get("sources") or {}).get("sql_db") or {}
    return Settings(**overrides, source=source, warehouse=config.get("warehouse") or {})


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if isinstance(value, list):
        return tuple(map(_expand_env_vars, value))
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
    return value


def _resolve_env_var(match: re.Match) -> str:
    if match[1] not in os.environ:
        raise ValueError(
            f"The settings use the environment variable {match[1]}, which is not set"
        )
    return os.environ[match[1]]
