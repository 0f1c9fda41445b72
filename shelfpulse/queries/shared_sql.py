"""Shared DuckDB subqueries and expressions used to build the ``*_SQL`` constants."""

CRITICAL_COLUMNS = (
    "ordered_revenue",
    "ordered_units",
    "glance_views",
    "net_ppm",
    "average_selling_price",
)
CHANGE_COLUMNS = (
    "revenue_wow",
    "units_wow",
    "glance_views_wow",
    "net_ppm_wow",
    "asp_wow",
)


def format_each(template: str, *sequences: tuple) -> str:
    """Zip ``sequences``, format ``template`` with each tuple and join the results with commas."""
    return ", ".join(template.format(*args) for args in zip(*sequences, strict=True))


def snap_to_zero(expr: str) -> str:
    return f"CASE WHEN abs({expr}) <= 1e-9 THEN 0 ELSE {expr} END"


def change(current: str, previous: str) -> str:
    return f"(({current}) - ({previous})) / nullif(abs({previous}), 0)"


def status(
    expr: str, red_threshold: float, amber_threshold: float, operator: str = "<"
) -> str:
    return f"""CASE WHEN {expr} IS NULL THEN 'N/A' WHEN {expr} {operator} {red_threshold} THEN 'RED'
        WHEN {expr} {operator} {amber_threshold} THEN 'AMBER' ELSE 'GREEN' END"""


def is_anomalous(expr: str, partition_by: str) -> str:
    window = f"OVER (PARTITION BY {partition_by})"
    return f"""coalesce(count({expr}) {window} >= 3 AND min({expr}) {window} < max({expr}) {window}
        AND abs({expr} - avg({expr}) {window}) > 3 * stddev_samp({expr}) {window}, false)"""


WEEK_START = """CASE WHEN week_number BETWEEN 1 AND weekofyear(make_date(week_year, 12, 28))
    THEN date_trunc('week', make_date(week_year, 1, 4))::DATE + 7 * (week_number - 1) END"""

PRODUCT_WEEKS = (
    f"(SELECT *, {WEEK_START} AS week_start FROM weekly_metrics WHERE asin IS NOT NULL)"
)
ROW_ORDER = "PARTITION BY asin ORDER BY week_year, week_number, row_id"

_ROW_CHANGE = change("{0}", f"lag({{0}}) OVER ({ROW_ORDER})") + " AS {1}"
ROW_CHANGES = f"(SELECT *, {format_each(_ROW_CHANGE, CRITICAL_COLUMNS, CHANGE_COLUMNS)} FROM {PRODUCT_WEEKS})"

METRIC_VALUES = f"""(
    SELECT row_id, asin, week_year, week_number, week_start,
        unnest(['Ordered_Revenue', 'Ordered_Units', 'Glance_Views', 'Net_PPM',
                'Average_Selling_Price']) AS metric,
        unnest([{", ".join(CRITICAL_COLUMNS)}]) AS v,
        unnest([10, 8, 4, 7, 6]) AS weight,
        unnest([1, 2, 3, 4, 5]) AS metric_order
    FROM {PRODUCT_WEEKS})"""

REPORT_ROWS = f"""(
    SELECT *, 'vendor' AS scope FROM {PRODUCT_WEEKS} WHERE vendor_code IS NOT NULL
    UNION ALL
    SELECT * REPLACE ('ALL' AS vendor_code), 'portfolio' FROM {PRODUCT_WEEKS})"""

TREND = """CASE WHEN revenue_wow IS NULL THEN 'N/A'
    WHEN round(revenue_wow, 9) > 0.05 THEN '↑ Improving'
    WHEN round(revenue_wow, 9) < -0.05 THEN '↓ Declining' ELSE '→ Stable' END"""

IS_LISTED = """(asin IN (SELECT asin FROM watch_lists WHERE asin <> '')
    OR NOT EXISTS (SELECT 1 FROM watch_lists WHERE asin <> ''))"""

LIST_VENDORS = """(
    SELECT asin, arg_min(vendor_code, line_no) AS list_vendor
    FROM watch_lists JOIN vendor_map ON contains(lower(source_file), lower(vendor_name))
    WHERE asin <> '' AND vendor_name <> '' GROUP BY asin)"""
