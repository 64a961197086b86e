"""End-to-end jobs taking ``(spark, root)``, where ``root`` holds the tables
as ``<name>.parquet``."""
