"""Queries for vendor attribution and the vendor map."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import vendors
from shelfpulse.plans.dimensions import refresh_vendor_map
from shelfpulse.queries import inputs
from shelfpulse.queries import shared_sql as sql
from shelfpulse.sources.tables import read_table
from shelfpulse.workspace import make_unique_path

_VENDOR_NAMES_SQL = """(
    SELECT vendor_code, first(vendor_name ORDER BY line_no DESC) AS vendor_name
    FROM vendor_map GROUP BY vendor_code)"""


def _read_watch_lists_and_vendor_map(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "watch_lists"), read_table(
        spark, data_dir, "vendor_map"
    )


def watch_list_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each watch list's products to the codes of the vendor named in its file name."""
    return vendors.watch_list_vendors(
        *_read_watch_lists_and_vendor_map(spark, data_dir)
    )


WATCH_LIST_VENDORS_SQL = """
WITH named AS (
    SELECT source_file, arg_min(vendor_name, line_no) AS vendor_name
    FROM watch_lists JOIN vendor_map ON contains(lower(source_file), lower(vendor_name))
    WHERE vendor_name <> '' GROUP BY source_file)
SELECT source_file, vendor_code, asin, vendor_name, min(line_no) AS code_priority
FROM watch_lists JOIN named USING (source_file) JOIN vendor_map USING (vendor_name)
WHERE asin <> '' GROUP BY ALL"""


def vendor_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing vendor codes on product rows from the watch lists and add vendor names."""
    products_df = inputs.read_product_weeks(spark, data_dir)
    attributed_df = vendors.attribute_vendors(
        products_df, *_read_watch_lists_and_vendor_map(spark, data_dir)
    )
    return attributed_df.selectExpr(
        "row_id", "asin", "vendor_code", "vendor_name", "attributed_by"
    )


VENDOR_ATTRIBUTION_SQL = f"""
SELECT row_id, asin, vendor_code, vendor_name, attributed_by
FROM (
    SELECT row_id, asin, coalesce(nullif(w.vendor_code, ''), list_vendor) AS vendor_code,
        CASE WHEN w.vendor_code <> '' THEN 'existing' WHEN list_vendor IS NOT NULL THEN 'list'
            ELSE 'none' END AS attributed_by
    FROM {sql.PRODUCT_WEEKS} w LEFT JOIN {sql.LIST_VENDORS} USING (asin))
LEFT JOIN {_VENDOR_NAMES_SQL} USING (vendor_code)"""


def vendor_direct_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join product rows to the product-level vendor map."""
    vendor_products_df = read_table(spark, data_dir, "vendor_products")
    mapped_df = vendors.join_vendor_products(
        inputs.read_product_weeks(spark, data_dir), vendor_products_df
    )
    return mapped_df.selectExpr(
        "row_id", "asin", "vendor_code", "mapped_code", "mapped_name"
    )


VENDOR_DIRECT_JOIN_SQL = f"""
SELECT row_id, asin, coalesce(nullif(w.vendor_code, ''), e.vendor_code) AS vendor_code,
    e.vendor_code AS mapped_code, e.vendor_name AS mapped_name
FROM {sql.PRODUCT_WEEKS} w LEFT JOIN (
    SELECT * FROM vendor_products WHERE vendor_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY vendor_code, vendor_name NULLS LAST) = 1
) e USING (asin)"""


def vendor_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered file and week as single-vendor, portfolio or unknown."""
    return vendors.vendor_scope(inputs.read_product_weeks(spark, data_dir))


VENDOR_SCOPE_SQL = rf"""
WITH files AS (
    SELECT source_file, week_year, week_number, count(code) AS assigned_rows,
        list_sort(list_distinct(list(code))) AS codes
    FROM (
        SELECT *, CASE WHEN regexp_matches(vendor_code, '\S') THEN vendor_code END AS code
        FROM {sql.PRODUCT_WEEKS})
    GROUP BY ALL)
SELECT source_file, week_year, week_number, len(codes) AS vendor_count,
    coalesce(array_to_string(codes, ','), '') AS vendor_codes, assigned_rows,
    CASE len(codes) WHEN 0 THEN 'unknown' WHEN 1 THEN 'single' ELSE 'portfolio' END AS scope,
    nullif(regexp_extract(source_file, '^([A-Z0-9]{{5}})-[^-]', 1), '') AS name_vendor,
    CASE WHEN list_contains(codes, name_vendor) THEN 'both'
        WHEN name_vendor IS NOT NULL THEN 'filename'
        WHEN len(codes) > 0 THEN 'data' ELSE 'unknown' END AS detected_from
FROM files"""


def vendor_map_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the vendor codes found in file names to the vendor map and publish it as CSV."""
    files_df = read_table(spark, data_dir, "drop_files")
    path = f"{make_unique_path(spark, 'vendors')}/vendor_map.csv"
    return refresh_vendor_map(
        files_df, *_read_watch_lists_and_vendor_map(spark, data_dir), path
    )


VENDOR_MAP_REFRESH_SQL = f"""
WITH found AS (
    SELECT regexp_extract(split_part(file_path, '/', -1), '^([A-Z0-9]{{5}})-[^-]', 1) AS code
    FROM drop_files WHERE file_path LIKE 'weekly/performance/%.csv'
    UNION
    SELECT regexp_extract(source_file, '^([A-Z0-9]+)-', 1)
    FROM watch_lists WHERE source_file LIKE '%.csv')
SELECT code AS vendor_code, coalesce(nullif(n.vendor_name, ''), code) AS vendor_name,
    n.vendor_code IS NULL AS is_new
FROM (SELECT code FROM found WHERE code <> '' UNION SELECT vendor_code FROM vendor_map)
LEFT JOIN {_VENDOR_NAMES_SQL} n ON n.vendor_code = code"""
