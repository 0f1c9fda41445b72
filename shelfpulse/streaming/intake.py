"""Track the latest version of each export. Cost scales with batch size, not with total history."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.frames import with_columns, latest_per_group, project, union_sources
from shelfpulse.functions.sql import text
from shelfpulse.plans.transform import DELIVERY
from shelfpulse.sinks.editions import PERIOD, Editions
from shelfpulse.sinks.keyed import KeyedTable
from shelfpulse.workspace import stage

STANDING = "standing_exports"
DELIVERED = "delivered_weeks"
REJECTED = "rejected_files"
TOUCHED = "touched_products"
PRODUCT_YEAR_KEYS = ("asin", "year")


class IngestionTables(Editions):
    """Four ingestion tables that each batch updates in a single commit.

    ``STANDING`` is an index keyed by file path. It has one row with a null ``asin`` identifying the
    current export at that path, plus one row per product-year in the export. ``DELIVERED`` holds
    the rows of those exports, keyed by product within each calendar year. ``REJECTED`` and
    ``TOUCHED`` log the rejected files and the changed product-years of each batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._standing = KeyedTable(self, STANDING, "file_path")
        self._delivered = KeyedTable(self, DELIVERED, "asin", segment="string(year)")

    def take_in(
        self,
        exports: DataFrame,
        weekly_df: DataFrame,
        rejected_files: DataFrame,
        batch: int,
    ) -> None:
        """Merge a batch of ``exports`` and their rows in ``weekly_df``. Both should be staged.

        An export fully replaces an older one at the same path, and is ignored if a newer one exists.
        """
        incoming_exports = project(
            exports, *DELIVERY, asin="string(NULL)", year="int(NULL)"
        )
        path_buckets = self._standing.buckets_of(incoming_exports)
        index_df = (
            self._standing.read(path_buckets)
            if self._standing.exists
            else incoming_exports.limit(0)
        )
        candidates = union_sources(
            with_columns(incoming_exports, is_new="true"),
            index_df.filter("asin IS NULL"),
        )
        latest_exports = latest_per_group(
            candidates, DELIVERY[:1], (*DELIVERY[1:], "is_new")
        )
        accepted_exports = stage(latest_exports.filter("is_new").select(*DELIVERY))

        def drop_superseded(stored_df: DataFrame) -> DataFrame:
            return stored_df.join(accepted_exports, "file_path", "left_anti")

        weekly_df = add_year(weekly_df).join(
            accepted_exports, list(DELIVERY), "left_semi"
        )
        new_entries = weekly_df.select(*DELIVERY, *PRODUCT_YEAR_KEYS).distinct()
        superseded_entries = index_df.filter("asin IS NOT NULL").join(
            accepted_exports, "file_path", "left_semi"
        )
        changed_keys = stage(
            union_sources(new_entries, superseded_entries)
            .select(*PRODUCT_YEAR_KEYS)
            .distinct()
        )
        product_buckets = self._delivered.buckets_of(changed_keys)
        if product_buckets:
            weekly_df = union_sources(
                weekly_df, drop_superseded(self._delivered.read(product_buckets))
            )

        batch_partition = {PERIOD: text(_batch_label(batch))}
        tables = {
            STANDING: self._standing.dealt(
                union_sources(drop_superseded(index_df), accepted_exports, new_entries)
            ),
            DELIVERED: self._delivered.dealt(weekly_df),
            REJECTED: with_columns(rejected_files, **batch_partition),
            TOUCHED: with_columns(changed_keys, **batch_partition),
        }
        self.publish(
            tables, {STANDING: path_buckets, DELIVERED: product_buckets}, batch
        )

    def touched_by(self, batch_ids: Iterable[int]) -> DataFrame:
        """Return the product-years with rows inserted, updated or deleted by the given batches.

        The result may contain duplicates.
        """
        return self.read(TOUCHED, set(map(_batch_label, batch_ids))).drop(PERIOD)

    def rows_of(self, product_years: DataFrame | None = None) -> DataFrame:
        """Return the rows of the current exports, optionally filtered to ``product_years``."""
        if product_years is None:
            return self._delivered.read().drop("year")
        stored_df = self._delivered.read(self._delivered.buckets_of(product_years))
        matched_df = stored_df.join(product_years, list(PRODUCT_YEAR_KEYS), "left_semi")
        return matched_df.select(*stored_df.columns).drop("year")


def add_year(df: DataFrame) -> DataFrame:
    """Add the calendar ``year`` in which a row's week starts."""
    return with_columns(df, year="year(week_start)")


def _batch_label(batch: int) -> str:
    return f"batch-{batch}"
