"""Data-quality checks. Each returns its failing rows; empty means pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope import vocab


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact), with counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n")))


def run_quality_checks(staging: DataFrame) -> DataFrame:
    """The four staging tests as rows ``(check, value, n)``, one per failure."""
    unique = check_unique(staging, "job_id").select(
        F.lit("unique_job_id").alias("check"), F.col("job_id").alias("value"), "n")
    null_id = check_not_null(staging, "job_id").select(
        F.lit("not_null_job_id").alias("check"), F.lit(None).cast("string").alias("value"),
        F.lit(1).cast("bigint").alias("n"))
    null_city = check_not_null(staging, "clean_city").select(
        F.lit("not_null_clean_city").alias("check"), F.lit(None).cast("string").alias("value"),
        F.lit(1).cast("bigint").alias("n"))
    country = check_accepted_values(staging, "country", vocab.ACCEPTED_COUNTRIES).select(
        F.lit("accepted_country").alias("check"), F.col("country").alias("value"), "n")
    return unique.unionByName(null_id).unionByName(null_city).unionByName(country)
