"""Reconcile products in source files against watch lists. IDs must match exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.frames import (
    aggregate,
    quoted_columns,
    with_columns,
    project,
    top_n_per_group,
    union_sources,
)
from shelfpulse.functions.arithmetic import percent
from shelfpulse.functions.sql import case_when
from shelfpulse.sizing import join_lookup

_HAS_ID = "asin != ''"
_IS_ORPHAN = "asin IS NOT NULL AND NOT is_listed"


def get_listed_products(watch_lists: DataFrame) -> DataFrame:
    return watch_lists.filter(_HAS_ID).selectExpr("asin").distinct()


def filter_listed_products(df: DataFrame, watch_lists: DataFrame | None) -> DataFrame:
    """Filter to products on a watch list. Keep all rows if the lists are absent or have no IDs."""
    if watch_lists is None or watch_lists.filter(_HAS_ID).isEmpty():
        return df
    filtered_df = join_lookup(
        df, get_listed_products(watch_lists), ["asin"], "left_semi"
    )
    return filtered_df.selectExpr(*quoted_columns(df))


def get_tracked_products(
    watch_lists: DataFrame, vendor_products: DataFrame
) -> DataFrame:
    """Return one row per product on any watch list or in the product-level vendor mapping."""
    combined_df = union_sources(
        project(watch_lists, "asin", "source_file", is_mapped="false"),
        project(vendor_products, "asin", is_mapped="true"),
    )
    return aggregate(
        combined_df.filter(_HAS_ID).distinct(),
        ["asin"],
        first_list="min(source_file)",
        list_count="count(source_file)",
        in_vendor_products="bool_or(is_mapped)",
    )


def cross_reference(df: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Label each product as matched, orphaned (data only) or missing (watch list only)."""
    combined_df = union_sources(
        project(df, "asin", in_data="true"),
        project(watch_lists, "asin", in_data="false"),
    )
    status = case_when(
        ("bool_and(in_data)", "'orphaned'"),
        ("bool_or(in_data)", "'matched'"),
        otherwise="'missing'",
    )
    return aggregate(combined_df.filter(_HAS_ID), ["asin"], status=status)


def match_products(file_products: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Add ``is_listed`` to distinct ``file_path, asin`` pairs; a null ID marks an empty file."""
    listed_df = with_columns(get_listed_products(watch_lists), is_listed="true")
    return with_columns(
        join_lookup(file_products, listed_df, ["asin"]),
        is_listed="is_listed IS NOT NULL",
    )


def overlap(matches: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Return matched, orphaned and missing product counts and match rates for each file."""
    return project(
        _add_list_sizes(_count_matches(matches), watch_lists),
        "file_path",
        total_raw_asins="products",
        total_reference_asins="lists.products",
        matched_asins="matched",
        orphaned_asins="products - matched",
        missing_asins="lists.products - matched",
        duplicate_reference_asins="lists.lines - lists.products",
        match_percentage="match_percentage",
        overlap_percentage=f"coalesce({percent('matched', 'lists.products')}, 0D)",
    )


def summarize_overlap(matches: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Aggregate overlap statistics across all files into exactly one row."""
    totals = aggregate(
        _count_matches(matches),
        [],
        files="count(*)",
        products="coalesce(sum(products), 0L)",
        matched="coalesce(sum(matched), 0L)",
        mean_match="avg(match_percentage)",
    )
    orphans = aggregate(matches.filter(_IS_ORPHAN), [], orphans="count(DISTINCT asin)")
    return project(
        _add_list_sizes(totals, watch_lists).withColumn("orphans", orphans.scalar()),
        file_count="files",
        raw_asins="products",
        reference_asins="lists.products",
        matched_asins="matched",
        orphaned_asins="products - matched",
        missing_asins="files * lists.products - matched",
        unique_orphans="orphans",
        mean_match_percentage="mean_match",
    )


def recurring_orphans(matches: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top unlisted products by file count, excluding those found in only one file."""
    orphans = aggregate(matches.filter(_IS_ORPHAN), ["asin"], file_count="count(*)")
    top_orphans = (
        orphans.filter("file_count > 1")
        .orderBy(F.desc("file_count"), "asin")
        .limit(limit)
    )
    ranking = aggregate(
        top_orphans,
        [],
        entries="sort_array(collect_list(struct(-file_count AS n, asin)))",
    )
    entries = ranking.selectExpr("posexplode(entries) AS (place, entry)")
    return project(
        entries, "entry.asin", file_count="-entry.n", orphan_rank="place + 1"
    )


def sample_unmatched_products(
    matches: DataFrame, watch_lists: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the first ``limit`` orphaned and first ``limit`` missing products for each file.

    Avoids cross joining files with the full watch list. A file with ``m`` listed products is
    missing at least ``limit`` of the first ``m + limit``, so only that prefix of the list is
    ranked. Its length is bounded by the largest file's product count plus ``limit``.
    """
    orphaned_df = top_n_per_group(
        matches.filter(_IS_ORPHAN), ["file_path"], ["asin"], limit, "sample_rank"
    )
    max_matched = (
        aggregate(_count_matches(matches), [], most="max(matched)").first().most or 0
    )
    candidates = (
        get_listed_products(watch_lists).orderBy("asin").limit(max_matched + limit)
    )
    ranked_df = aggregate(
        candidates, [], ids="sort_array(collect_list(asin))"
    ).selectExpr("posexplode(ids) AS (place, asin)")
    matched_ranks = aggregate(
        join_lookup(matches, ranked_df, ["asin"]),
        ["file_path"],
        held="collect_list(place)",
    )
    gaps_expr = (
        f"slice(array_except(sequence(0, size(held) + {limit:d}), held), 1, {limit:d})"
    )
    missing_ranks = matched_ranks.selectExpr(
        "file_path", f"posexplode({gaps_expr}) AS (gap, place)"
    )
    missing_df = join_lookup(missing_ranks, ranked_df, ["place"], "inner")
    return union_sources(
        project(
            orphaned_df,
            "file_path",
            side="'orphaned'",
            sample_rank="sample_rank",
            asin="asin",
        ),
        project(
            missing_df,
            "file_path",
            side="'missing'",
            sample_rank="gap + 1",
            asin="asin",
        ),
    )


def _count_matches(matches: DataFrame) -> DataFrame:
    counts = aggregate(
        matches, ["file_path"], products="count(asin)", matched="count_if(is_listed)"
    )
    return with_columns(
        counts, match_percentage=f"coalesce({percent('matched', 'products')}, 0D)"
    )


def _add_list_sizes(df: DataFrame, watch_lists: DataFrame) -> DataFrame:
    sizes = "struct(count(DISTINCT asin) AS products, count(*) AS lines)"
    return df.withColumn(
        "lists", aggregate(watch_lists.filter(_HAS_ID), [], n=sizes).scalar()
    )


def merge_watch_lists(watch_lists: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Keep all existing rows and append distinct ``source_file, asin`` pairs not yet present."""
    existing_df = watch_lists.select("source_file", "asin")
    return existing_df.union(
        incoming_df.select(*existing_df.columns).subtract(existing_df)
    )
