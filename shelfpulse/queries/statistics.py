"""Weekly statistics, benchmarks, anomalies and summaries."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.metrics import BENCHMARK_METRICS, CRITICAL_METRICS, WEEK_COLUMNS
from shelfpulse.operators import anomalies, benchmarks, quality, statistics, summaries
from shelfpulse.operators.status import add_trend
from shelfpulse.operators.temporal import add_row_changes
from shelfpulse.plans import analysis
from shelfpulse.queries import inputs
from shelfpulse.queries import shared_sql as sql
from shelfpulse.sources.tables import read_table
from shelfpulse.workspace import make_unique_path

_BENCHMARK_COLUMNS = tuple(metric.column for metric in BENCHMARK_METRICS)
_WEEK_KEY = "week_year, week_number"


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, median, min, max and sum of each critical metric per week."""
    return statistics.compute_summary_statistics(
        inputs.read_product_weeks(spark, data_dir)
    )


SUMMARY_STATISTICS_SQL = f"""
SELECT {_WEEK_KEY}, metric, count(*) AS total_rows, count(DISTINCT asin) AS total_asins,
    count(v) AS value_count, avg(v) AS mean_value, median(v) AS median_value,
    min(v) AS min_value, max(v) AS max_value, sum(v) AS sum_value
FROM {sql.METRIC_VALUES} GROUP BY ALL"""


def distribution_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles and dispersion statistics for each critical metric per week."""
    return statistics.compute_distribution_statistics(
        inputs.read_product_weeks(spark, data_dir)
    )


DISTRIBUTION_STATISTICS_SQL = f"""
SELECT {_WEEK_KEY}, metric, {sql.format_each("quantile_cont(v, 0.{0}) AS p{0}", (25, 50, 75, 90, 95))},
    {sql.snap_to_zero("avg(v)")} AS mean_value, stddev_samp(v) AS std_value,
    std_value / nullif(mean_value, 0) AS cv, min(v) AS min_value, max(v) AS max_value
FROM {sql.METRIC_VALUES} WHERE v IS NOT NULL GROUP BY 1, 2, 3"""


def approx_distribution_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate weekly percentiles in a single pass, with a relative rank error of up to 0.001."""
    return statistics.compute_approx_distribution(
        inputs.read_product_weeks(spark, data_dir)
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per week and critical metric using the 1.5 * IQR rule."""
    return statistics.count_iqr_outliers(inputs.read_product_weeks(spark, data_dir))


IQR_OUTLIERS_SQL = f"""
WITH quartiles AS (
    SELECT *, quantile_cont(v, 0.25) OVER w AS q1, quantile_cont(v, 0.75) OVER w AS q3
    FROM {sql.METRIC_VALUES} WHERE v IS NOT NULL WINDOW w AS (PARTITION BY {_WEEK_KEY}, metric)
), fenced AS (
    SELECT *, round(q1 - 1.5 * (q3 - q1), 9) AS lower_bound,
        round(q3 + 1.5 * (q3 - q1), 9) AS upper_bound
    FROM quartiles)
SELECT {_WEEK_KEY}, metric, count(*) AS value_count, lower_bound, upper_bound,
    count(*) FILTER (v < lower_bound OR v > upper_bound) AS outlier_count,
    100 * outlier_count / value_count AS outlier_percentage
FROM fenced GROUP BY {_WEEK_KEY}, metric, lower_bound, upper_bound"""


def peer_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product row's percent deviation from the weekly vendor and portfolio means."""
    benchmarks_df = benchmarks.add_peer_benchmarks(
        inputs.read_product_weeks(spark, data_dir)
    )
    deviation_columns = (
        f"{c}_vs_{scope}"
        for c in _BENCHMARK_COLUMNS
        for scope in ("portfolio", "vendor")
    )
    return benchmarks_df.selectExpr("row_id", "asin", "vendor_code", *deviation_columns)


_PEER_DEVIATIONS = ", ".join(
    "100 * "
    + sql.change("{0}", sql.snap_to_zero(f"avg({{0}}) OVER (PARTITION BY {keys})"))
    + alias
    for keys, alias in (
        (_WEEK_KEY, " {0}_vs_portfolio"),
        (f"{_WEEK_KEY}, vendor_code", " {0}_vs_vendor"),
    )
)
PEER_BENCHMARKS_SQL = f"""
SELECT row_id, asin, vendor_code, {sql.format_each(_PEER_DEVIATIONS, _BENCHMARK_COLUMNS)} FROM {sql.PRODUCT_WEEKS}"""


def performer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each week's top and bottom deciles by revenue, units, margin and views."""
    flagged_df = benchmarks.add_performer_flags(
        inputs.read_product_weeks(spark, data_dir)
    )
    flag_columns = (
        f"{column}_{suffix}"
        for column in _BENCHMARK_COLUMNS
        for suffix in ("top", "bottom")
    )
    return flagged_df.selectExpr("row_id", "asin", *flag_columns)


# Compare ranks to avoid rounding errors: a value is in the top (bottom) decile if at least 90%
# of the other values are less (greater) than or equal to it.
_DECILE_FLAGS = ", ".join(
    f"{{0}} IS NOT NULL AND 10 * (count({{0}}) OVER (PARTITION BY {_WEEK_KEY} ORDER BY {{0}} {direction})"
    f" - 1) >= 9 * (count({{0}}) OVER (PARTITION BY {_WEEK_KEY}) - 1) AS {{0}}_{suffix}"
    for direction, suffix in (("ASC", "top"), ("DESC", "bottom"))
)
PERFORMER_FLAGS_SQL = f"""
SELECT row_id, asin, {sql.format_each(_DECILE_FLAGS, _BENCHMARK_COLUMNS)} FROM {sql.PRODUCT_WEEKS}"""


def performance_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every weekly row with its margin RAG status, anomaly flags and data quality flag.

    Also publishes the weekly findings, statistics and status counts.
    """
    weekly_df = read_table(spark, data_dir, "weekly_metrics")
    detail_df = analysis.analyze_performance(
        weekly_df, make_unique_path(spark, "analysis")
    )["detail"]
    flag_columns = (f"{metric.column}_anomaly" for metric in CRITICAL_METRICS)
    return detail_df.selectExpr(
        "row_id",
        "asin",
        *WEEK_COLUMNS,
        "net_ppm_rag",
        *flag_columns,
        "data_quality_flag",
    )


_ANOMALY = (
    "asin IS NOT NULL AND "
    + sql.is_anomalous("{0}", f"{_WEEK_KEY}, asin IS NULL")
    + " {0}_anomaly"
)
PERFORMANCE_ANALYSIS_SQL = f"""
SELECT row_id, asin, {_WEEK_KEY}, {sql.status("net_ppm", 0.05, 0.15)} AS net_ppm_rag,
    {sql.format_each(_ANOMALY, sql.CRITICAL_COLUMNS)},
    CASE WHEN asin IS NULL OR ordered_revenue IS NULL OR ordered_units IS NULL
        THEN 'ISSUE' ELSE 'OK' END AS data_quality_flag
FROM weekly_metrics"""


def iterative_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect revenue anomalies iteratively, including those masked by larger outliers."""
    flagged_df = anomalies.iterative_anomalies(
        inputs.read_product_weeks(spark, data_dir)
    )
    return flagged_df.selectExpr(
        "row_id", "asin", *WEEK_COLUMNS, "ordered_revenue", "flagged_round", "z_score"
    )


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, negative values and duplicate products per week in the weekly metrics table."""
    return quality.quality_findings(read_table(spark, data_dir, "weekly_metrics"))


QUALITY_ISSUES_SQL = f"""
WITH weeks AS (
    SELECT {_WEEK_KEY}, count(*) AS n, [
        count(*) - count(asin), count(*) - count(ordered_revenue), count(*) - count(ordered_units),
        count(*) FILTER (ordered_revenue < 0), count(*) FILTER (ordered_units < 0),
        count(*) FILTER (glance_views < 0), count(*) - count(DISTINCT [asin])] AS counts
    FROM weekly_metrics GROUP BY ALL
), findings AS (
    SELECT {_WEEK_KEY}, n,
        unnest(['null_values', 'null_values', 'null_values', 'negative_values', 'negative_values',
                'negative_values', 'duplicate_asins']) AS issue_type,
        unnest(['asin', 'ordered_revenue', 'ordered_units', 'ordered_revenue', 'ordered_units',
                'glance_views', 'asin']) AS column_name,
        unnest(counts) AS issue_count
    FROM weeks)
SELECT * EXCLUDE (n),
    CASE WHEN issue_type <> 'duplicate_asins' THEN 100 * issue_count / n END AS issue_percentage
FROM findings WHERE issue_count > 0"""


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vendors each week by product count, revenue, units, margin and most common trend."""
    changes_df = add_row_changes(inputs.read_product_weeks(spark, data_dir))
    return summaries.vendor_scorecard(add_trend(changes_df))


VENDOR_SCORECARD_SQL = f"""
WITH votes AS (
    SELECT *, count(*) OVER (PARTITION BY {_WEEK_KEY}, vendor_code, trend) AS votes
    FROM (SELECT *, {sql.TREND} AS trend FROM {sql.ROW_CHANGES}) WHERE vendor_code IS NOT NULL)
SELECT {_WEEK_KEY}, vendor_code, count(DISTINCT asin) AS products,
    coalesce(sum(ordered_revenue), 0) AS revenue, coalesce(sum(ordered_units), 0) AS units,
    avg(net_ppm) AS mean_net_ppm, first(trend ORDER BY votes DESC, trend) AS modal_trend
FROM votes GROUP BY 1, 2, 3 QUALIFY count(*) OVER (PARTITION BY {_WEEK_KEY}) >= 2"""


def vendor_portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly totals, margin statuses and anomalies to vendor and portfolio level."""
    return summaries.vendor_portfolio_rollup(inputs.read_product_weeks(spark, data_dir))


VENDOR_PORTFOLIO_ROLLUP_SQL = f"""
SELECT {_WEEK_KEY}, scope, vendor_code, count(*) AS total_rows, count(DISTINCT asin) AS total_asins,
    sum(ordered_revenue) AS revenue, sum(ordered_units) AS units,
    median(ordered_revenue) AS median_revenue, avg(net_ppm) AS mean_net_ppm,
    count(*) FILTER (net_ppm < 0.05) AS red_margins,
    count(*) FILTER (net_ppm >= 0.05 AND net_ppm < 0.15) AS amber_margins,
    count(*) FILTER (is_anomaly) AS revenue_anomalies
FROM (
    SELECT *, {sql.is_anomalous("ordered_revenue", f"{_WEEK_KEY}, scope, vendor_code")} AS is_anomaly
    FROM {sql.REPORT_ROWS})
GROUP BY ALL"""


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly KPIs in long format and publish them with each week's top three issues."""
    products_df = inputs.read_product_weeks(spark, data_dir)
    return analysis.summarize_weeks(products_df, make_unique_path(spark, "summary"))[
        "summary"
    ]


EXECUTIVE_SUMMARY_SQL = f"""
WITH lines AS (
    SELECT {_WEEK_KEY}, 'key_metrics' AS section, metric AS item, ['headline', 'min', 'max'] AS names,
        [CASE WHEN metric IN ('Net_PPM', 'Average_Selling_Price') THEN avg(v) ELSE sum(v) END,
         min(v), max(v)] AS amounts
    FROM {sql.METRIC_VALUES} WHERE v IS NOT NULL GROUP BY {_WEEK_KEY}, metric
    UNION ALL
    SELECT {_WEEK_KEY}, 'statistics', metric, ['mean', 'p25', 'p50', 'p75', 'p90'],
        [avg(v)] || quantile_cont(v, [0.25, 0.5, 0.75, 0.9])
    FROM {sql.METRIC_VALUES} WHERE v IS NOT NULL GROUP BY {_WEEK_KEY}, metric
    UNION ALL
    SELECT {_WEEK_KEY}, 'status', 'Net_PPM', ['RED', 'AMBER', 'GREEN', 'total'],
        [count(*) FILTER (net_ppm < 0.05), count(*) FILTER (net_ppm >= 0.05 AND net_ppm < 0.15),
         count(*) FILTER (net_ppm >= 0.15), count(net_ppm)]
    FROM {sql.PRODUCT_WEEKS} GROUP BY {_WEEK_KEY}
    UNION ALL
    SELECT {_WEEK_KEY}, 'vendors', vendor_code, ['products', 'revenue', 'units'],
        [products, revenue, units]
    FROM ({VENDOR_SCORECARD_SQL}))
SELECT {_WEEK_KEY}, section, item, unnest(names) AS measure, unnest(amounts) AS amount FROM lines"""
