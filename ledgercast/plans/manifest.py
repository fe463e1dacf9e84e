"""Row counts and control totals of a job's written outputs, for sanity-checking a run."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from ledgercast.functions.money import exact_sum
from ledgercast.operators.relational import union_by_name

# Column names used for actual revenue across the reports.
ACTUAL_COLUMNS = ("actual_revenue", "total_actual", "monthly_revenue", "actual")


def describe_outputs(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of control totals per output, including empty outputs.

    A metric is null if the output lacks its source column. Only the metrics that a caller selects
    are computed.
    """
    return union_by_name(*(_describe_output(name, df) for name, df in outputs.items()))


def _describe_output(name: str, df: DataFrame) -> DataFrame:
    def count_or_null(column: str, count_sql: str) -> Column:
        return expr(count_sql if column in df.columns else "bigint(NULL)")

    def sum_or_null(*candidate_columns: str) -> Column:
        for column in candidate_columns:
            if column in df.columns:
                return exact_sum(df, column)
        return expr("double(NULL)")

    return df.select(
        lit(name).alias("output_name"),
        expr("count(*) AS row_count"),
        count_or_null("department", "count(DISTINCT nullif(department, ''))").alias(
            "departments"
        ),
        sum_or_null(*ACTUAL_COLUMNS).alias("total_actual"),
        sum_or_null("forecast").alias("total_forecast"),
        count_or_null("flag", "count_if(flag != 'OK')").alias("flagged_rows"),
    )
