"""Header validation and data quality audits for incoming files."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import headers, profiling
from shelfpulse.plans import audits
from shelfpulse.queries import inputs
from shelfpulse.sources.sheets import IS_LOADABLE
from shelfpulse.workspace import checkpoint, make_unique_path

_HEADER_COLUMNS = ("file_path", "column_no", "raw_header")


def _read_loadable_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.sheets(spark, data_dir).filter(IS_LOADABLE)


def _profile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_columns(inputs.exports(spark, data_dir))


def header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the headers of every loadable file into metric, unit and period."""
    parsed_df = headers.header_audit(_read_loadable_sheets(spark, data_dir), aliases={})
    period_cols = ("period_type", "period_label", "week_number")
    return parsed_df.selectExpr(
        *_HEADER_COLUMNS, "metric_text", "unit", *period_cols, "is_percentage"
    )


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header's audit trail: format, parsed fields, metric and validation status."""
    return headers.header_audit(
        _read_loadable_sheets(spark, data_dir), inputs.metric_aliases(spark, data_dir)
    )


def metric_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header with its canonical metric and mapping confidence."""
    audit = header_audit(spark, data_dir)
    return audit.selectExpr(
        *_HEADER_COLUMNS, "metric_name", "confidence", "flag_status"
    )


def critical_metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the five critical metrics each weekly or historical file contains."""
    sheets = _read_loadable_sheets(spark, data_dir).filter(audits.HAS_METRIC_HEADERS)
    audit = headers.header_audit(sheets, inputs.metric_aliases(spark, data_dir))
    return headers.critical_metric_coverage(checkpoint(headers.header_counts(audit)))


def header_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the header audit, and return the validation results per file and overall."""
    aliases = inputs.metric_aliases(spark, data_dir)
    return audits.audit_headers(
        inputs.sheets(spark, data_dir), aliases, make_unique_path(spark, "headers")
    )


def required_columns_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the presence and position of the ID column in each loadable file."""
    return headers.required_columns(_read_loadable_sheets(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column: type, null and distinct counts, string lengths and ID format."""
    profile = _profile_exports(spark, data_dir).filter("total_values > 0")
    return profile.selectExpr(*_HEADER_COLUMNS, *profiling.GENERAL_STATS)


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric export columns: range, central tendency, spread, outliers and negatives."""
    profile = _profile_exports(spark, data_dir).filter(
        "column_type = 'numeric' AND null_count < total_values"
    )
    return profile.selectExpr(*profiling.COLUMN_KEY, *profiling.NUMERIC_STATS)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all profiles, and summarize nulls and low-quality critical columns per export."""
    return audits.audit_quality(
        inputs.sheets(spark, data_dir), make_unique_path(spark, "quality")
    )


def quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality across all exports in a single row."""
    return profiling.summarize_overall_quality(_profile_exports(spark, data_dir))
