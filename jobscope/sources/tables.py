"""Readers for the landed tables under one root folder.

Each table is read with its declared schema, so no footer or JSON sampling
is needed to plan a query and a drifted file fails loudly instead of
silently changing types. Filters and projections applied to the result are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope import schemas
from jobscope.sources import versioned


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` (Parquet) with its declared schema."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def files_of(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file pattern of a table, which is one file or a folder of part files."""
    path = table_path(root, name)
    if versioned.is_folder(spark, path):
        return path, "*.parquet"
    return root, f"{name}.parquet"


def search_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_pages")


def job_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_snapshots")


def page_html(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_html")


def page_refetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_refetches")


def master_pool(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "master_pool")


def fact_postings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fact_postings")


def posting_technologies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posting_technologies")


def posting_requirements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posting_requirements")
