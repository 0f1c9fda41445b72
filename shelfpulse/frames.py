"""DataFrame helpers that take named Spark SQL expressions."""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfpulse.functions.sql import comma_join, record


class MissingColumns(ValueError):
    """Raised when a table or file is missing required columns."""


def has_column(df: DataFrame, name: str) -> bool:
    """Check whether a column exists, ignoring case to match Spark's name resolution."""
    return name.lower() in map(str.lower, df.columns)


def quoted_columns(df: DataFrame, without: Collection[str] = ()) -> list[str]:
    """Return backtick-quoted column names that are safe to use in SQL expressions."""
    selected = (column for column in df.columns if column.lower() not in without)
    return [f"`{column.replace('`', '``')}`" for column in selected]


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    if missing := [column for column in required if not has_column(df, column)]:
        raise MissingColumns(
            f"{table_name} lacks required columns: {comma_join(missing)}"
        )


def _alias_expressions(columns: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS `{name}`" for name, sql in columns.items()]


def project(df: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns unchanged, followed by the named expressions."""
    return df.selectExpr(*kept, *_alias_expressions(columns))


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def with_columns_once(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    Catalyst inlines a projected expression into every filter and lambda that references it, which
    would reparse a file for each reference. Generator output is not inlined.
    """
    return df.selectExpr("*", f"inline(array({record(**columns)}))")


def transform_columns(
    df: DataFrame, required: Iterable[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that adds or replaces columns and reads only the ``required`` ones.

    Joins and windows copy rows field by field, so pass-through columns are packed into one struct.
    """
    columns = quoted_columns(df)
    packed = quoted_columns(df, without=set(map(str.lower, required)))
    inputs = (column for column in columns if column not in packed)
    result = transform(project(df, *inputs, _others=f"struct({comma_join(packed)})"))
    outputs = quoted_columns(result, without=["_others"])
    restored = (
        column if column in outputs else f"_others.{column}" for column in columns
    )
    return result.selectExpr(
        *restored, *(column for column in outputs if column not in columns)
    )


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Aggregate by ``keys``, or return a single global aggregate row if ``keys`` is empty."""
    return df.groupBy(*keys).agg(*map(F.expr, _alias_expressions(measures)))


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], /, **measures: str
) -> DataFrame:
    """Aggregate over all grouping sets in one scan. Keys outside a row's grouping set are null."""
    keys = dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    return df.groupingSets(grouping_sets, *keys).agg(
        *map(F.expr, _alias_expressions(measures))
    )


def observe_metrics(df: DataFrame, /, **measures: str) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an Observation populated by its first action, with no extra scan."""
    observation = Observation()
    return (
        df.observe(observation, *map(F.expr, _alias_expressions(measures))),
        observation,
    )


def stack(
    df: DataFrame, kept: Sequence[str], rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Unpivot each input row into one row per mapping of column names to expressions."""
    return df.selectExpr(
        *kept, f"inline(array({comma_join(record(**row) for row in rows)}))"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``rank_col``.

    Spark applies the limit in every map task before the shuffle, so skewed groups are safe.
    """
    window = f"PARTITION BY {comma_join(keys)} ORDER BY {comma_join(order_by)}"
    return project(df, "*", **{rank_col: f"row_number() OVER ({window})"}).filter(
        f"{rank_col} <= {n}"
    )


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per group, ordered by ``order_cols`` descending with nulls last."""
    order_by = [f"{column} DESC" for column in order_cols]
    return top_n_per_group(df, keys, order_by, 1, "_recency").drop("_recency")


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
