"""Column groups shared across the library."""

SERIES_KEYS = ("department", "region")
PRODUCT_KEYS = (*SERIES_KEYS, "product_line")

DEPARTMENT_MONTH = ("period", "department")
SERIES_MONTH = ("period", *SERIES_KEYS)
PRODUCT_MONTH = ("period", *PRODUCT_KEYS)

REQUIRED_COLUMNS = ("period", "department", "region", "actual_revenue")
LEDGER_AMOUNTS = ("actual_revenue", "budget_revenue", "prior_year_revenue", "cost")
FORECAST_AMOUNTS = ("forecast", "lower_bound", "upper_bound")

# Model features, in the order that coefficients and importances are stored.
CALENDAR_FEATURES = ("period_index", "month_sin", "month_cos", "is_q4")
TRAILING_FEATURES = ("rolling_3m_avg", "rolling_12m_avg", "lag_1m", "lag_12m")
FEATURES = (*CALENDAR_FEATURES, *TRAILING_FEATURES)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
