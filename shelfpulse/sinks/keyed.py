"""Published tables that are hash-bucketed by key to support upserts of any size.

An upsert reads and rewrites only the buckets containing its keys. Each bucket is identified by a
hash prefix, and a bucket that exceeds ``MAX_BUCKET_ROWS`` is split on write using a longer prefix
(extendible hashing, Fagin et al., 1979). As a result, a small table is a single folder, the cost
per key stays constant as the table grows, and growth never rewrites an unaffected bucket.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, with_columns, union_sources
from shelfpulse.functions.sql import case_when, text, texts
from shelfpulse.sinks.editions import PERIOD, Editions, periods_of
from shelfpulse.sizing import MAX_BUCKET_ROWS
from shelfpulse.workspace import stage

_HASH_BITS = 64
# Each bucket is published as a period partition named <segment>-h<bits>.
_BUCKET_BITS_SEPARATOR = "-h"


@dataclass(frozen=True)
class KeyedTable:
    """Table ``name`` in ``store``, bucketed by the ``key`` column, which need not be unique.

    ``segment`` is a low-cardinality SQL expression, such as a year. Each segment is bucketed
    independently.
    """

    store: Editions
    name: str
    key: str
    segment: str = "'all'"

    @property
    def exists(self) -> bool:
        return self.store.has(self.name)

    def buckets_of(self, df: DataFrame) -> set[str]:
        """Return the existing buckets that the segments and keys in ``df`` map to."""
        if not self.exists:
            return set()
        return periods_of(self._located(df)) & self.store.periods(self.name)

    def read(self, buckets: Collection[str] | None = None) -> DataFrame:
        return self.store.read(self.name, buckets).drop(PERIOD)

    def around(self, df: DataFrame) -> tuple[DataFrame, set[str]]:
        """Return all stored rows in the buckets that ``df`` maps to, and the bucket names."""
        buckets = self.buckets_of(df)
        return self.read(buckets) if self.exists else df.limit(0), buckets

    def upsert(
        self,
        updates_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Apply ``merge`` to the union of new and stored rows and rewrite the affected buckets."""
        existing_df, buckets = self.around(updates_df)
        merged_df = stage(merge(union_sources(updates_df, existing_df)))
        self.store.publish({self.name: self.dealt(merged_df)}, buckets, batch_id)

    def dealt(self, df: DataFrame) -> DataFrame:
        """Assign rows to buckets for publishing, splitting any oversized buckets.

        ``df`` must hold the full new contents of the buckets being replaced. It is read twice.
        """
        bucketed_df = self._located(df)
        max_rows = MAX_BUCKET_ROWS.of(df)
        sizes_df = aggregate(
            bucketed_df,
            [PERIOD],
            rows="count(*)",
            keys=f"approx_count_distinct({self.key})",
        )
        buckets_by_depth = defaultdict(list)
        # Skip buckets that hold a single hot key, since splitting cannot shrink them.
        for bucket, row_count, key_count in sizes_df.filter(
            f"rows > {max_rows} AND keys > 1"
        ).collect():
            depth = len(_parse_bucket_bits(bucket)) + math.ceil(
                math.log2(min(row_count / max_rows, key_count))
            )
            buckets_by_depth[min(depth, _HASH_BITS)].append(bucket)
        split_cases = (
            (f"{PERIOD} IN ({texts(buckets)})", self._label(d))
            for d, buckets in buckets_by_depth.items()
        )
        return with_columns(
            bucketed_df, **{PERIOD: case_when(*split_cases, otherwise=PERIOD)}
        )

    def _located(self, df: DataFrame) -> DataFrame:
        """Add each row's bucket: the shortest prefix of its key hash that has not been split."""
        split_buckets = defaultdict(set)
        for bucket in self.store.periods(self.name) if self.exists else ():
            bits = _parse_bucket_bits(bucket)
            for depth in range(len(bits)):
                split_buckets[depth].add(bucket.removesuffix(bits[depth:]))
        unsplit_cases = (
            (
                f"{self._label(depth)} NOT IN ({texts(sorted(split_buckets[depth]))})",
                self._label(depth),
            )
            for depth in range(len(split_buckets))
        )
        return with_columns(
            df,
            **{
                PERIOD: case_when(
                    *unsplit_cases, otherwise=self._label(len(split_buckets))
                )
            },
        )

    def _label(self, depth: int) -> str:
        prefix_expr = f"shiftrightunsigned(xxhash64({self.key}), {_HASH_BITS - depth})"
        bits_expr = f"lpad(bin({prefix_expr}), {depth}, '0')" if depth else "''"
        return f"concat({self.segment}, {text(_BUCKET_BITS_SEPARATOR)}, {bits_expr})"


def _parse_bucket_bits(bucket: str) -> str:
    _, separator, bits = bucket.rpartition(_BUCKET_BITS_SEPARATOR)
    if not separator:
        raise ValueError(
            f"{bucket} is no bucket; the table was not written as a keyed one"
        )
    return bits
