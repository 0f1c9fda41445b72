"""Incrementally update the weekly review as exports arrive, in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.frames import (
    aggregate,
    with_columns,
    has_column,
    project,
    union_sources,
)
from shelfpulse.functions.sql import comma_join
from shelfpulse.operators.exports import export_products, add_column_layout
from shelfpulse.operators.temporal import TRAILING_WEEKS
from shelfpulse.plans.review import SheetReader, archive_rows
from shelfpulse.plans.sections import review_sections, stage_by_report
from shelfpulse.plans.transform import (
    ReviewContext,
    add_vendors,
    newest_rows,
    transform_weeks,
    weeks_of_each_delivery,
)
from shelfpulse.session import compilable_code
from shelfpulse.sinks.editions import PERIOD, Editions, periods_of
from shelfpulse.sinks.history import append_history, not_yet_archived
from shelfpulse.sinks.keyed import KeyedTable
from shelfpulse.sinks.reports import DETAIL, label_weeks, shelve
from shelfpulse.sources.sheets import (
    IS_EXPORT,
    filter_export_folder,
    read_sheets,
    get_rejected_files,
)
from shelfpulse.sources.tables import empty_table
from shelfpulse.streaming.batches import get_interrupted_batch, process_available
from shelfpulse.streaming.intake import (
    DELIVERED,
    PRODUCT_YEAR_KEYS,
    IngestionTables,
    add_year,
)
from shelfpulse.workspace import stage

# State tables stored with the reports: the underlying rows, partitioned by week, and each
# product's row count and row hashes per year, keyed by product.
TRANSFORMED = "transformed_weeks"
PRODUCT_YEARS = "product_years"


class IncrementalReview:
    """Maintain the reports in ``folder`` from a stream of delivered files.

    Each batch is merged into ``intake`` and archived. An export redelivered under the same name
    fully replaces the earlier version: rows it omits fall back to other exports or are deleted.

    The ``reports`` are then refreshed. Monthly, quarterly and yearly changes look back to the start
    of a calendar year, so each product is recomputed from the earliest year in which it changed.
    State lookups read only the buckets of the affected paths and products, and only the years of
    history that a product's windows need. A week is read in full only if one of its rows differs
    from the published version, since that changes the week's benchmarks for all products.

    ``archive_to`` must not be the table backing ``context.history``, or results would depend on
    arrival order.
    """

    def __init__(
        self,
        context: ReviewContext,
        folder: str,
        archive_to: str | None = None,
        sheet_reader: SheetReader = read_sheets,
    ) -> None:
        spark = context.history.sparkSession
        self.intake = IngestionTables(spark, f"{folder}/intake")
        self.reports = Editions(spark, folder)
        self._product_years = KeyedTable(self.reports, PRODUCT_YEARS, "asin")
        self._context = context
        self._archive_to = archive_to
        self._read = sheet_reader

    def catch_up(
        self, file_stream: DataFrame, publish_each_batch: bool = False
    ) -> Editions:
        """Ingest all unprocessed files and return the updated reports.

        Reports are refreshed once after the whole backlog, unless ``publish_each_batch`` is set.
        """
        interrupted_batch_id = get_interrupted_batch(self.intake)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._take_in(
                batch_df, batch_id, is_replay=batch_id == interrupted_batch_id
            )
            if publish_each_batch:
                self._refresh_reports()

        with compilable_code(file_stream.sparkSession):
            process_available(file_stream, self.intake, process_batch)
            if not self.intake.has(DELIVERED):
                self._take_in(
                    empty_table(file_stream.sparkSession, "drop_files"),
                    -1,
                    is_replay=False,
                )
            self._refresh_reports()
        return self.reports

    def _take_in(self, files: DataFrame, batch_id: int, is_replay: bool) -> None:
        if not has_column(files, "delivery_id"):
            files = with_columns(files, delivery_id=f"{batch_id}L")
        sheets = stage(
            add_column_layout(
                self._read(filter_export_folder(files)), self._context.aliases
            )
        )
        exports = sheets.filter(IS_EXPORT)
        context = self._context.for_products(export_products(exports))
        weekly_df = stage(weeks_of_each_delivery(exports, context))
        if self._archive_to is not None:
            self._archive(archive_rows(add_vendors(weekly_df, context)), is_replay)
        self.intake.take_in(
            exports, weekly_df, get_rejected_files(sheets, IS_EXPORT), batch_id
        )

    def _archive(self, history_df: DataFrame, is_replay: bool) -> None:
        if is_replay:
            history_df = not_yet_archived(history_df, self._archive_to)
        append_history(history_df, self._archive_to)

    def _refresh_reports(self) -> None:
        pending_batch_ids = range(
            self.reports.last_batch + 1, self.intake.last_batch + 1
        )
        if not self.reports.has(TRANSFORMED):
            transformed_df = stage_by_report(self._transform(self.intake.rows_of()))
            self._publish(
                transformed_df, set(), _summarise_years(transformed_df), set()
            )
        elif pending_batch_ids:
            self._restate(self.intake.touched_by(pending_batch_ids))

    def _restate(self, changed_keys: DataFrame) -> None:
        changed_products = stage(aggregate(changed_keys, ["asin"], since="min(year)"))

        def flag_affected(df: DataFrame) -> DataFrame:
            joined_df = df.join(changed_products, "asin", "left")
            return project(
                joined_df, *df.columns, _due="coalesce(year >= since, false)"
            )

        def filter_affected(df: DataFrame) -> DataFrame:
            return flag_affected(df).filter("_due").drop("_due")

        def filter_unaffected(df: DataFrame) -> DataFrame:
            return flag_affected(df).filter("NOT _due").drop("_due")

        buckets = self._product_years.buckets_of(changed_products)
        published_summary = self._product_years.read(buckets)
        required_keys = stage(
            union_sources(
                changed_keys,
                _get_years_with_lookback(published_summary, changed_products),
            ).distinct()
        )
        recomputed_df = stage(
            filter_affected(
                add_year(self._transform(self.intake.rows_of(required_keys)))
            ).drop("year")
        )
        new_summary = stage(_summarise_years(recomputed_df))
        changed_weeks = _find_changed_weeks(
            new_summary, filter_affected(published_summary)
        )
        restated_df = label_weeks(recomputed_df).filter(
            F.col(PERIOD).isin(changed_weeks)
        )
        unchanged_df = filter_unaffected(
            add_year(self.reports.read(TRANSFORMED, changed_weeks))
        )
        transformed_df = stage_by_report(
            union_sources(restated_df, unchanged_df).drop(PERIOD, "year")
        )
        self._publish(
            transformed_df,
            changed_weeks,
            union_sources(new_summary, filter_unaffected(published_summary)),
            buckets,
        )

    def _transform(self, delivered_df: DataFrame) -> DataFrame:
        latest_df = stage(newest_rows(delivered_df))
        return transform_weeks(latest_df, self._context.for_products(latest_df))

    def _publish(
        self,
        transformed_df: DataFrame,
        changed_weeks: set[str],
        product_years: DataFrame,
        buckets: set[str],
    ) -> None:
        weekly_tables = shelve(
            review_sections(transformed_df, self._context.rules)
            | {TRANSFORMED: transformed_df}
        )
        self.reports.publish(
            weekly_tables | {PRODUCT_YEARS: self._product_years.dealt(product_years)},
            dict.fromkeys(weekly_tables, changed_weeks) | {PRODUCT_YEARS: buckets},
            self.intake.last_batch,
            lined_up=(DETAIL, TRANSFORMED),
        )


def _summarise_years(df: DataFrame) -> DataFrame:
    """Return the row count (``rows``) and weekly row hashes (``weeks``) per product and year."""
    hashed_df = add_year(
        label_weeks(with_columns(df, digest=_row_hash_sql(sorted(df.columns))))
    )
    week_hashes_sql = f"collect_list(struct({PERIOD}, digest))"
    return aggregate(
        hashed_df, PRODUCT_YEAR_KEYS, rows="count(*)", weeks=week_hashes_sql
    )


def _row_hash_sql(columns: list[str]) -> str:
    """Build SQL for a 128-bit row hash. ``xxhash64`` skips nulls, so null flags are hashed too."""
    fields = comma_join((*columns, *(f"{column} IS NULL" for column in columns)))
    hash_parts = (f"lpad(hex(xxhash64({seed}, {fields})), 16, '0')" for seed in (0, 1))
    return f"unhex(concat({comma_join(hash_parts)}))"


def _get_years_with_lookback(
    published_summary: DataFrame, changed_products: DataFrame
) -> DataFrame:
    """Return each product's years from ``since`` on, plus the lookback its longest window needs."""
    earlier_rows_sql = "if(year < since, rows, 0)"
    lookback_rows_sql = f"sum({earlier_rows_sql}) OVER (PARTITION BY asin ORDER BY year DESC) - {earlier_rows_sql}"
    product_years = project(
        published_summary.join(changed_products, "asin"),
        *PRODUCT_YEAR_KEYS,
        lead_in=lookback_rows_sql,
    )
    return product_years.filter(f"lead_in < {max(TRAILING_WEEKS) - 1}").drop("lead_in")


def _find_changed_weeks(
    new_summary: DataFrame, published_summary: DataFrame
) -> set[str]:
    row_hashes = union_sources(new_summary, published_summary).selectExpr(
        "asin", "inline(weeks)"
    )
    return periods_of(
        row_hashes.groupBy(*row_hashes.columns).count().filter("count = 1")
    )
