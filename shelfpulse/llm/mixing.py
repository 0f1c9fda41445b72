"""Parameter mixing: merge the weight updates of parallel learners row by row on the executors.

Each learner sends a sparse update with only the rows it visited. The merged update of a row is
scaled to match what a single learner would have produced from all the visits. Deltas are therefore
summed for rare rows and averaged for frequent ones, and a learner does not affect rows it never
visited.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfpulse.frames import with_columns
from shelfpulse.llm.blocks import aligned_copy, map_batches

_ROWS_PER_CHUNK = 1 << 13
_LEARNERS_PER_GROUP = 256
# Number of visits after which a row is about halfway to its optimal weights.
_HALF_SATURATION_VISITS = 96
# One record per chunk: float32 visit counts for all rows, and float16 deltas for the visited rows.
_UPDATE_SCHEMA = "first_row bigint, visits binary, changes binary"

Learner = Callable[[Iterator[pa.RecordBatch], np.ndarray], np.ndarray]


def run_mixing_round(
    examples: DataFrame, learner_count: int, train_fn: Learner, weights: np.ndarray
) -> None:
    """Train on ``learner_count`` partitions and apply the merged update to ``weights`` in place.

    ``train_fn`` receives a partition's batches and a copy of the weights to update, and returns
    the visit count of each row. Updates are tree-aggregated, and only the result is collected.
    """
    bc_weights = examples.sparkSession.sparkContext.broadcast(weights)
    width = weights.shape[1]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = aligned_copy(bc_weights.value)
        visits = train_fn(batches, local_weights)
        for first_row in range(0, len(local_weights), _ROWS_PER_CHUNK):
            rows = slice(first_row, first_row + _ROWS_PER_CHUNK)
            if visits[rows].any():
                yield _pack_update(
                    first_row,
                    visits[rows],
                    local_weights[rows] - bc_weights.value[rows],
                )

    def merge_updates(group: pa.Table) -> pa.Table:
        visits = total_saturation = deltas = 0
        for first_row, learner_visits, learner_deltas in _unpack_updates(group, width):
            visits = visits + learner_visits
            deltas = deltas + learner_deltas
            total_saturation = total_saturation + _saturation(learner_visits)
        scales = _saturation(visits) / np.where(
            total_saturation > 0, total_saturation, 1
        )
        update = pa.table(_pack_update(first_row, visits, deltas * scales[:, None]))
        return update.append_column("sender", group["sender"][:1])

    updates = with_columns(
        map_batches(examples, train_partition, _UPDATE_SCHEMA),
        sender="spark_partition_id()",
    )
    while learner_count > 1:
        grouped = with_columns(updates, sender=f"int(sender div {_LEARNERS_PER_GROUP})")
        chunks = grouped.groupBy("first_row", "sender")
        updates = chunks.applyInArrow(merge_updates, f"{_UPDATE_SCHEMA}, sender int")
        learner_count = -(-learner_count // _LEARNERS_PER_GROUP)
    for first_row, _, deltas in _unpack_updates(updates.toArrow(), width):
        weights[first_row : first_row + len(deltas)] += deltas
    bc_weights.destroy()


def _saturation(visits: np.ndarray) -> np.ndarray:
    return visits / (visits + _HALF_SATURATION_VISITS)


def _pack_update(
    first_row: int, visits: np.ndarray, deltas: np.ndarray
) -> pa.RecordBatch:
    sparse = deltas.compress(visits > 0, axis=0).astype(np.float16)
    payload = {
        "visits": [visits.astype(np.float32).tobytes()],
        "changes": [sparse.tobytes()],
    }
    return pa.record_batch({"first_row": [first_row]} | payload)


def _unpack_updates(
    updates: pa.Table, width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    columns = (updates[name] for name in ("first_row", "visits", "changes"))
    for first_row, packed_visits, packed_deltas in zip(*columns, strict=True):
        visits = np.frombuffer(packed_visits.as_buffer(), np.float32)
        deltas = np.frombuffer(packed_deltas.as_buffer(), np.float16)
        # Unvisited rows all map to the prepended row of zeros.
        padded = np.concatenate([np.zeros(width), deltas], dtype=np.float32).reshape(
            -1, width
        )
        yield first_row.as_py(), visits, padded.take(
            np.cumsum(visits > 0) * (visits > 0), axis=0
        )
