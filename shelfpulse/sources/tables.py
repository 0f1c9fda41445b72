"""Schemas of the typed input tables, and helpers to read them from a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.frames import project, require_columns

_FILE_SCHEMA = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "file_bytes": "binary",
}

SCHEMAS = {
    "drop_files": _FILE_SCHEMA,
    "selection_files": _FILE_SCHEMA,
    # One row per delivery, so a path repeats when a file is redelivered under the same name.
    "workbook_files": {"delivery_id": "bigint"} | _FILE_SCHEMA,
    "weekly_metrics": {
        "row_id": "bigint",
        "asin": "string",
        "brand_name": "string",
        "vendor_code": "string",
        "week_year": "int",
        "week_number": "int",
        "ordered_revenue": "double",
        "ordered_units": "double",
        "glance_views": "double",
        "net_ppm": "double",
        "average_selling_price": "double",
        "ppm": "double",
        "contribution_margin": "double",
        "fill_rate_sourceable": "double",
        "vendor_confirmation_rate": "double",
        "soroos_pct": "double",
        "source_file": "string",
        "loaded_at": "timestamp_ntz",
    },
    "metric_history": {
        "asin": "string",
        "vendor_code": "string",
        "week_number": "int",
        "week_year": "int",
        "metric_name": "string",
        "metric_value": "double",
        "processed_timestamp": "timestamp_ntz",
        "source_file": "string",
    },
    "raw_sales": {
        "asin": "string",
        "sku": "string",
        "snapshot_date": "timestamp_ntz",
        "product_title": "string",
        "ordered_revenue": "double",
        "ordered_units": "bigint",
        "ccogs": "double",
        "promotional_rebates": "double",
        "source_file": "string",
    },
    "watch_lists": {"source_file": "string", "asin": "string"},
    "vendor_products": {
        "asin": "string",
        "vendor_code": "string",
        "vendor_name": "string",
    },
    "vendor_map": {
        "line_no": "bigint",
        "vendor_code": "string",
        "vendor_name": "string",
    },
    "metric_aliases": {"source_name": "string", "metric_name": "string"},
    "feed_aliases": {
        "alias_rank": "bigint",
        "source_name": "string",
        "target_column": "string",
    },
    "retail_calendar": {
        "calendar_date": "date",
        "fiscal_year": "int",
        "fiscal_week": "int",
        "fiscal_month": "int",
        "fiscal_quarter": "int",
    },
}


def get_table_schema(table: str) -> str:
    """Return a table's declared schema as a DDL string for Spark's readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())


def get_table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` and conform it to its declared schema."""
    return conform_to_schema(spark.read.parquet(get_table_path(data_dir, table)), table)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Order and cast columns to match the schema of ``table``, raising if any are missing."""
    schema = SCHEMAS[table]
    if df.dtypes == list(schema.items()):
        return df
    require_columns(df, schema, table)
    return project(
        df, **{name: f"CAST({name} AS {dtype})" for name, dtype in schema.items()}
    )


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema, as a placeholder for an optional input."""
    null_columns = {
        name: f"CAST(NULL AS {dtype})" for name, dtype in SCHEMAS[table].items()
    }
    return project(spark.range(0), **null_columns)
