"""Incrementally aggregate profit by product and fiscal month as sales lines arrive."""

from functools import partial

from pyspark.sql import DataFrame

from shelfpulse.operators import profitability
from shelfpulse.sinks.editions import Editions
from shelfpulse.sinks.keyed import KeyedTable
from shelfpulse.sources.tables import empty_table
from shelfpulse.streaming.batches import process_available
from shelfpulse.workspace import stage

TOTALS = "monthly_totals"
_MONTH_LABEL_SQL = "concat(string(fiscal_year), '-M', string(fiscal_month))"


def maintain_monthly_profit(
    sales_stream: DataFrame, calendar: DataFrame | None, folder: str
) -> DataFrame:
    """Merge a stream of sales lines into the totals at ``folder`` and return them with margins.

    A late line rewrites only its product's bucket for that month. Totals are stored unrounded,
    so results do not depend on batch boundaries.
    """
    store = Editions(sales_stream.sparkSession, folder)
    totals_table = KeyedTable(store, TOTALS, "asin", segment=_MONTH_LABEL_SQL)
    merge_totals = partial(
        profitability.add_up, keys=("asin", *profitability.FISCAL_MONTH)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        totals_table.upsert(
            stage(profitability.monthly_totals(batch_df, calendar)),
            merge_totals,
            batch_id,
        )

    process_available(sales_stream, store, upsert_batch)
    if not totals_table.exists:
        upsert_batch(empty_table(sales_stream.sparkSession, "raw_sales"), None)
    return profitability.add_net_margin(totals_table.read())
