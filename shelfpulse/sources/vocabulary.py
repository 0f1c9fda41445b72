"""Aliases that map export and feed headers to canonical column names.

They are manually maintained configuration, inlined into the expressions that parse headers.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

# Canonical weekly metrics and their header aliases.
_METRIC_HEADERS = {
    "Ordered_Revenue": (
        "Product GMS",
        "Product Sales",
        "Ordered Product Sales",
        "Ordered Sales",
        "Ordered Revenue",
        "Retail Net OPS",
        "All Net OPS",
        "3P Net OPS",
    ),
    "List_Price": ("List Price",),
    "Average_Selling_Price": ("ASP",),
    "Total_GMM": ("Total GMM",),
    "Deal_GMS": ("Deal GMS",),
    "Net_Receipts_Revenue": ("Net Receipts",),
    "Customer_Returns": ("Customer Returns",),
    "Cost_Price": ("CP",),
    "Ordered_Units": ("Net Ordered Units",),
    "Net_Receipts_Units": ("Net Receipts (Units)",),
    "Sellable_On_Hand_Units": ("SELLABLE_ON_HAND_UNITS",),
    "Net_PPM": ("Net PPM",),
    "PPM": ("PPM",),
    "Contribution_Margin": ("CM",),
    "Glance_Views": ("GV",),
    "Sessions": ("Sessions",),
    "SoROOS_Pct": ("SoROOS(%)",),
    "Daily_SoRoos_Pct": ("Daily SoRoos%",),
    "Conversion_Rate": (
        "Conversion Rate",
        "Conversion Rate(%)",
        "Unit Session Percentage",
    ),
    "Fill_Rate_Sourceable": ("Fill Rate - Sourceable",),
    "Vendor_Confirmation_Rate": ("Vendor Confirmation Rate - Sourceable",),
    "CCOGS_As_Pct_Of_PCOGS": ("CCOGS As A % Of PCOGS",),
    "External_Price_Competitiveness": ("External Box Price Competitiveness (% Of GV)",),
    "IDQ_Score": ("IDQ Score",),
}

# Sales columns and the feed headers that map to them, in priority order.
_FEED_HEADERS = {
    "asin": ("ASIN", "matched_asin#1.value"),
    "sku": ("SKU",),
    "product_title": (
        "Product Title",
        "Product_Title",
        "item_name.value",
        "Title",
        "Brand Name",
        "Name",
    ),
    "ordered_revenue": (
        "Product Sales",
        "Ordered Product Sales",
        "Product GMS",
        "Product GMS($)",
        "Retail Net OPS",
        "All Net OPS",
        "3P Net OPS",
        "NET_OPS",
    ),
    "ordered_units": (
        "Ordered Units",
        "Net Ordered Units",
        "Retail Net Units",
        "All Net Units",
        "3P Net Units",
        "NET_UNITS",
    ),
    "ccogs": ("CCOGS", "CP", "CP($)", "NET_SPOT_CP"),
    "promotional_rebates": ("Promotional Rebates", "Deal GMS", "Deal GMS($)"),
}


class FeedAlias(NamedTuple):
    """A mapping from a header or header substring to a sales column; a lower rank has priority."""

    alias_rank: int
    source_name: str
    target_column: str


DEFAULT_METRIC_ALIASES = {
    source: metric for metric, sources in _METRIC_HEADERS.items() for source in sources
}
DEFAULT_FEED_ALIASES = tuple(
    FeedAlias(rank, source, target)
    for rank, (source, target) in enumerate(
        (
            (source, target)
            for target, sources in _FEED_HEADERS.items()
            for source in sources
        ),
        start=1,
    )
)


def collect_metric_aliases(df: DataFrame) -> dict[str, str]:
    """Collect a ``metric_aliases`` table into a mapping from header to metric name."""
    return dict(df.select("source_name", "metric_name").collect())


def collect_feed_aliases(df: DataFrame) -> tuple[FeedAlias, ...]:
    """Collect the aliases of a ``feed_aliases`` table, sorted by rank."""
    return tuple(
        sorted(FeedAlias(*row) for row in df.select(*FeedAlias._fields).collect())
    )
