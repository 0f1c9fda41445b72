"""Parse daily order reports: ragged files with a daily matrix among notes and other sections."""

from pyspark.sql import DataFrame

from shelfpulse.frames import (
    aggregate,
    with_columns,
    with_columns_once,
    latest_per_group,
    project,
)
from shelfpulse.functions import dates, filenames, numbers
from shelfpulse.functions.arithmetic import relative_change
from shelfpulse.functions.sql import cell_at, first_position, text, texts

# Leading cells of the matrix header, and the matrix row labels.
MATRIX_HEADER = ("Period", "Merchant Type", "Metric Type")
CURRENT_PERIOD = "Selected period"
PREVIOUS_YEAR = "Previous year"
REVENUE_LINE = "NET_OPS"
UNITS_LINE = "NET_UNITS"
SALES_LINE = "NET_GMS"
COST_LINE = "NET_SPOT_CP"


def unpivot_matrix(reports: DataFrame) -> DataFrame:
    """Unpivot to one row per matrix row and date. Rows are identified by content, not position."""
    is_header = " AND ".join(
        f"get(_cells, {index}) ILIKE {text(label)}"
        for index, label in enumerate(MATRIX_HEADER)
    )
    indexed_df = with_columns_once(
        reports, header_at=first_position("rows", "_cells", is_header)
    )
    matrices = with_columns_once(
        indexed_df.filter("header_at > 0"),
        days=f"transform(element_at(rows, header_at), _cell -> {dates.parse_heading_date('_cell')})",
    )
    source_columns = ("file_path", "modified_at")
    metric_rows = project(
        matrices,
        *source_columns,
        "days",
        cells="explode(slice(rows, header_at + 1, size(rows)))",
    ).filter(
        f"get(cells, 2) IN ({texts((REVENUE_LINE, UNITS_LINE, SALES_LINE, COST_LINE))})"
    )
    labelled_df = project(
        metric_rows,
        "*",
        period_label="cells[0]",
        merchant_type="cells[1]",
        metric_type="cells[2]",
    )
    id_columns = (*source_columns, "period_label", "merchant_type", "metric_type")
    date_cell_pairs = f"transform(days, (_day, _place) -> struct(_day, {cell_at('cells', '_place + 1')}))"
    cells = labelled_df.selectExpr(
        *id_columns, f"inline({date_cell_pairs}) AS (report_date, cell)"
    )
    return project(
        cells.filter("report_date IS NOT NULL"),
        *id_columns,
        "report_date",
        amount=numbers.parse_number("cell"),
    )


def compute_daily_totals(
    matrix: DataFrame,
    period: str = CURRENT_PERIOD,
    merchant_type: str = "All",
    revenue_metric: str = REVENUE_LINE,
) -> DataFrame:
    """Aggregate revenue, units and cost by file and date.

    The matrix includes subtotals, prior-year figures and two revenue metrics, so one merchant
    type, period and revenue metric are selected to avoid double counting.
    """
    filtered_df = matrix.filter(
        f"startswith(period_label, {text(period)}) AND merchant_type = {text(merchant_type)} "
        f"AND metric_type IN ({texts((revenue_metric, UNITS_LINE, COST_LINE))})"
    )

    def sum_metric(metric_type: str) -> str:
        return f"coalesce(sum(amount) FILTER (WHERE metric_type = {text(metric_type)}), 0D)"

    return aggregate(
        filtered_df,
        ("file_path", "report_date"),
        ordered_revenue=sum_metric(revenue_metric),
        ordered_units=numbers.to_unit_count(sum_metric(UNITS_LINE)),
        ccogs=sum_metric(COST_LINE),
    )


def compute_year_over_year(matrix: DataFrame) -> DataFrame:
    """Daily revenue per vendor and merchant type against the year before.

    Reports overlap. The newest one that knows a day's revenue wins, so an unfinished day never
    replaces a finished one.
    """

    def sum_period(period: str) -> str:
        return f"sum(amount) FILTER (WHERE startswith(period_label, {text(period)}))"

    daily_revenue = aggregate(
        matrix.filter(f"metric_type = {text(REVENUE_LINE)}"),
        ("file_path", "modified_at", "merchant_type", "report_date"),
        revenue=sum_period(CURRENT_PERIOD),
        previous_year_revenue=sum_period(PREVIOUS_YEAR),
    )
    valid_df = with_columns(
        daily_revenue,
        vendor_code=filenames.name_vendor("substring_index(file_path, '/', -1)"),
    ).filter("vendor_code IS NOT NULL AND revenue IS NOT NULL")
    dedup_keys = ("vendor_code", "merchant_type", "report_date")
    return project(
        latest_per_group(valid_df, dedup_keys, ("modified_at", "file_path")),
        *dedup_keys,
        "revenue",
        "previous_year_revenue",
        revenue_yoy=relative_change("revenue", "previous_year_revenue"),
        file_path="file_path",
    )
