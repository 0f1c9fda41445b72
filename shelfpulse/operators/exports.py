"""Reshape wide weekly exports, with one column per metric and period, into typed rows.

``add_column_layout`` parses each export's headers once. Cells are then looked up by position, so
cell data is never shuffled, regardless of how many layouts the drop zone contains.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfpulse.frames import with_columns, with_columns_once, has_column, project
from shelfpulse.functions import dates, filenames, numbers
from shelfpulse.functions import headers as grammar
from shelfpulse.functions.arithmetic import percent
from shelfpulse.functions.arrays import count_where
from shelfpulse.functions.sql import case_when, cell_at, let, record, text, texts
from shelfpulse.metrics import REVIEW_METRICS, Metric
from shelfpulse.sources.sheets import (
    aggregate_across_parts,
    get_delivery_columns,
    has_parts,
    filter_first_parts,
    explode_sheet_rows,
)

# Maps static headers to output column names.
DESCRIPTIVE_COLUMNS = {
    "Brand Name": "brand_name",
    "SKU": "sku",
    "Product Title": "product_title",
}

_ID_COLUMN = f"int(array_position(headers, {text(grammar.ID_HEADER)}))"
_METRIC_COLUMNS = "filter(layout, _column -> _column.period IS NOT NULL)"
_WEEKS = "array_distinct(array_compact(layout.week_start))"
_APPLIES_TO_WEEK = (
    "_column.week_start = _week OR _column.period_type IN ('t12m', 'month', 'quarter')"
)
_HAS_PERCENT_POINT_VALUES = (
    "_column.unit <=> '%' AND "
    f"exists(rows, _cells -> {numbers.implies_percentage_points(cell_at('_cells', '_column.column_no'))})"
)


def add_column_layout(exports: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Add ``layout``, an array of each column's metric, unit, period and week start (Monday).

    Week numbers belong to the file's reporting year, unless the file has both weeks >= 52 and
    weeks <= 2, in which case it spans the year boundary. The parts of a large export also get
    ``point_columns``, the columns expressed in percentage points. This is aggregated across parts
    because a single row can determine the scale of a column.

    ``product_ids`` is stored separately so that audits of stored exports can skip the cell data.
    """
    parsed = with_columns_once(
        exports,
        _decoded=f"transform(headers, _header -> {grammar.parse_header('_header')})",
        _year=filenames.infer_reporting_year("file_name", "modified_at"),
    )
    year = "_year + int(_crosses AND _column.week_number <= 2)"
    column_struct = record(
        column_no="_place + 1",
        metric_name=grammar.metric_name("_column", aliases),
        unit="_column.unit",
        period_type="_column.period_type",
        period="_column.period",
        week_number="_column.week_number",
        week_start=case_when(
            (
                "_column.period_type = 'week'",
                dates.week_start(year, "_column.week_number"),
            ),
            (
                "_column.period_type = 'daterange'",
                grammar.range_week_start("_column.period"),
            ),
        ),
    )
    layout = let(
        f"transform(_decoded, (_column, _place) -> {column_struct})",
        _crosses="array_min(_decoded.week_number) <= 2 AND array_max(_decoded.week_number) >= 52",
    )
    with_layout = with_columns_once(parsed, layout=layout).drop("_decoded", "_year")
    with_layout = with_columns(with_layout, product_ids=_product_ids_expr(exports))
    if not has_parts(exports):
        return with_layout
    point_columns = f"filter(layout, _column -> {_HAS_PERCENT_POINT_VALUES}).column_no"
    return aggregate_across_parts(
        with_layout,
        point_columns=f"array_distinct(flatten(collect_set({point_columns})))",
    )


def extract_metric_cells(exports: DataFrame) -> DataFrame:
    """Return the raw and parsed value of every metric cell, including those in totals rows."""
    is_metric = grammar.is_metric_header("element_at(headers, _no)")
    with_positions = with_columns_once(
        exports, places=f"filter(sequence(1, size(headers)), _no -> {is_metric})"
    )
    cells = project(
        explode_sheet_rows(with_positions, "places"), "*", column_no="explode(places)"
    )
    raw_values = with_columns_once(cells, raw_value=cell_at("cells", "column_no"))
    return project(
        raw_values,
        "file_path",
        "row_no",
        "column_no",
        "raw_value",
        parsed_number=numbers.parse_number("raw_value"),
    )


def normalize_percent_cells(parsed_exports: DataFrame) -> DataFrame:
    """Return each percent cell as a fraction, flagging columns rescaled from percentage points."""
    source_columns = _source_columns_expr(
        parsed_exports, "filter(layout, _column -> _column.unit = '%')"
    )
    cell_struct = record(
        column_no="_source.column_no",
        fraction=_value(),
        column_rescaled="_source.in_points",
    )
    rows = explode_sheet_rows(
        with_columns_once(parsed_exports, sources=source_columns), "sources"
    )
    return rows.selectExpr(
        "file_path", "row_no", f"inline(transform(sources, _source -> {cell_struct}))"
    )


def unpivot_weeks(
    parsed_exports: DataFrame,
    metrics: Sequence[Metric] = REVIEW_METRICS,
    with_totals: bool = False,
) -> DataFrame:
    """Unpivot to one row per product row and week, with one column per metric (null if missing).

    If several columns match a metric and week, the leftmost is used. Monthly, quarterly and
    trailing-twelve-month columns apply to every week. Totals rows, if included, have a null ID.
    """
    metric_columns = let(
        _first_matching_columns_expr(
            f"array({texts(metric.name for metric in metrics)})", "_serving"
        ),
        _serving=f"filter(layout, _column -> {_APPLIES_TO_WEEK})",
    )
    week_struct = record(
        week_start="_week", sources=_source_columns_expr(parsed_exports, metric_columns)
    )
    positions = {
        name: f"int(array_position(headers, {text(header)}))"
        for header, name in ({grammar.ID_HEADER: "asin"} | DESCRIPTIVE_COLUMNS).items()
    }
    with_sources = with_columns_once(
        parsed_exports,
        weeks=f"transform({_WEEKS}, _week -> {week_struct})",
        **positions,
    )
    delivery_columns = ("modified_at", *get_delivery_columns(parsed_exports))
    products = with_columns(
        explode_sheet_rows(with_sources, *delivery_columns, "weeks", *positions),
        **{name: f"nullif({cell_at('cells', name)}, '')" for name in positions},
    ).filter("true" if with_totals else "asin IS NOT NULL")
    values_struct = record(
        week_start="_week.week_start",
        figures=f"transform(_week.sources, _source -> {_value()})",
    )
    lineage_columns = ("file_path", *delivery_columns, "row_no")
    weeks = products.selectExpr(
        *lineage_columns,
        *positions,
        f"inline(transform(weeks, _week -> {values_struct}))",
    )
    metric_exprs = {metric.column: f"figures[{i}]" for i, metric in enumerate(metrics)}
    return project(weeks, *lineage_columns, "week_start", *positions, **metric_exprs)


def list_metrics_by_week(
    parsed_exports: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """Return each ``file_path, week_start, metric`` with a source column for ``unpivot_weeks``."""
    weeks = project(
        filter_first_parts(parsed_exports),
        "file_path",
        "layout",
        _week=f"explode({_WEEKS})",
    )
    available_metrics = f"filter(layout, _column -> {_APPLIES_TO_WEEK}).metric_name"
    matched_metrics = f"array_intersect(array({texts(metric.name for metric in metrics)}), {available_metrics})"
    return project(
        weeks, "file_path", week_start="_week", metric=f"explode({matched_metrics})"
    )


def select_week(parsed_exports: DataFrame, week_number: int | None = None) -> DataFrame:
    """Return one week of each export in long format, including unknown metrics.

    Defaults to the highest week number in each export.
    """
    week = (
        "array_max(layout.week_number)" if week_number is None else f"{week_number:d}"
    )
    applies_to_week = (
        "_column.period_type != 'week' OR _column.week_number = week_number"
    )
    metric_columns = let(
        _first_matching_columns_expr("array_distinct(_usable.metric_name)", "_usable"),
        _usable=f"filter({_METRIC_COLUMNS}, _column -> {applies_to_week})",
    )
    selected = with_columns_once(
        with_columns_once(parsed_exports, week_number=week),
        chosen=metric_columns,
        asin=_ID_COLUMN,
    )
    with_sources = with_columns_once(
        selected,
        names="chosen.metric_name",
        sources=_source_columns_expr(parsed_exports, "chosen"),
    )
    rows = explode_sheet_rows(with_sources, "asin", "week_number", "names", "sources")
    products = with_columns(rows, asin=cell_at("cells", "asin")).filter("asin != ''")
    metric_struct = record(metric_name="_name", metric_value=_value())
    values = products.selectExpr(
        "*", f"inline(zip_with(names, sources, (_name, _source) -> {metric_struct}))"
    )
    return values.selectExpr(
        "file_path", "row_no", "metric_name", "asin", "week_number", "metric_value"
    )


def export_products(exports: DataFrame, *kept: str) -> DataFrame:
    """Return the distinct products of each export, or one row with a null ID if it has none."""
    ids = f"array_distinct({_product_ids_expr(exports)})"
    products = project(exports, "file_path", *kept, asin=f"explode_outer({ids})")
    return products.distinct() if has_parts(exports) else products


def products_of_named_week(exports: DataFrame) -> DataFrame:
    """Return ``export_products`` plus ``week_start`` for exports with a week in the file name."""
    with_week = with_columns(
        exports,
        _year=filenames.infer_reporting_year("file_name", "modified_at"),
        _week=filenames.extract_week("file_name"),
        has_embedded_wow="exists(headers, _header -> contains(_header, 'WoW'))",
    )
    with_week_start = with_columns_once(
        with_week, week_start=dates.week_start("_year", "_week")
    )
    return export_products(
        with_week_start.filter("week_start IS NOT NULL"),
        "week_start",
        "has_embedded_wow",
    )


def export_lines(parsed_exports: DataFrame) -> DataFrame:
    """Return each product row's ID with its export's ``weeks`` and header parse success rate."""
    parsed_count = count_where(
        "layout", "_column", "_column.period_type != 'undecoded'"
    )
    with_stats = with_columns_once(
        parsed_exports,
        weeks=_WEEKS,
        parse_success_rate=percent(parsed_count, "size(layout)"),
    )
    ids = _product_ids_expr(parsed_exports)
    return project(
        with_stats, "file_path", "weeks", "parse_success_rate", asin=f"explode({ids})"
    )


def _product_ids_expr(exports: DataFrame) -> str:
    if has_column(exports, "product_ids"):
        return "product_ids"
    ids = f"transform(rows, _cells -> {cell_at('_cells', '_id_column')})"
    return let(f"array_remove({ids}, '')", _id_column=_ID_COLUMN)


def _first_matching_columns_expr(metric_names: str, columns: str) -> str:
    """Build SQL that finds the first match in ``columns`` for each metric name, or null."""
    return let(
        f"transform({metric_names}, _name -> get({columns}, int(array_position(_found, _name)) - 1))",
        _found=f"{columns}.metric_name",
    )


def _source_columns_expr(parsed_exports: DataFrame, columns: str) -> str:
    """Build SQL that maps each of ``columns`` to its position and a percentage-point flag."""
    in_points = _HAS_PERCENT_POINT_VALUES
    if has_parts(parsed_exports):
        in_points = (
            f"coalesce(array_contains(point_columns, _column.column_no), {in_points})"
        )
    source_struct = record(column_no="_column.column_no", in_points=in_points)
    return f"transform({columns}, _column -> {source_struct})"


def _value() -> str:
    """Build SQL that parses the element of a row's ``cells`` referenced by ``_source``."""
    value = numbers.parse_cell_value(
        cell_at("cells", "_source.column_no"), "_source.in_points"
    )
    return f"if(_source.column_no IS NULL, NULL, {value})"
