"""Parallel computation of proportionate-fair (Pfair) schedules of any length.

Block ``k`` (zero-based) of a source with share ``w`` is released at slot ``floor(k / w)`` and is
due before slot ``ceil((k + 1) / w)``. Each slot is assigned the released block with the earliest
deadline. This meets every deadline, so in any prefix each source deviates from its share by less
than one block (Baruah et al., "Proportionate Progress", 1996).

The slots are split into segments, and the only state a segment needs is the set of blocks pending
at its start. A slot's backlog, the number of blocks pending before it, doesn't depend on which
blocks were scheduled. A block is still pending if and only if every backlog since its release was
large enough to hold it and the lower-priority blocks. The first pass therefore finds the last
occurrence of each backlog size, and the second schedules all segments in parallel. The result is
identical to scheduling the slots sequentially.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIN_SEGMENT_SLOTS = 2048
SLOTS_PER_TASK = 2_000_000


class Block(NamedTuple):
    """A block of a source. Blocks sort by priority, earliest deadline first."""

    deadline: int
    source_no: int
    block: int
    release: int


class PfairScheduler:
    """Earliest-deadline-first scheduler for sources with relative weights, using exact arithmetic."""

    def __init__(self, weights: Sequence[Fraction | int]) -> None:
        scale = math.lcm(*(weight.denominator for weight in weights))
        self._quotas = {
            source: int(weight * scale)
            for source, weight in enumerate(weights)
            if weight
        }
        self._total = sum(self._quotas.values())

    def last_backlogs(self, start: int, end: int) -> list[tuple[int, int]]:
        """Return (slot, backlog) for the last occurrence of each backlog size in ``(start, end]``."""
        arrivals = self._arrivals(start, end)
        last_slot = {}
        backlog = (
            sum(self._n_released(source, start) for source in self._quotas) - start
        )
        for slot in range(start, end):
            backlog += len(arrivals.pop(slot, ())) - 1
            last_slot[backlog] = slot + 1
        return [(slot, backlog) for backlog, slot in last_slot.items()]

    def fill(
        self, start: int, end: int, history: Iterable[tuple[int, int]]
    ) -> Iterator[tuple]:
        """Yield ``(slot, *block)`` for each slot in a segment, given earlier ``last_backlogs``."""
        arrivals = self._arrivals(start, end)
        pending = self._waiting(start, history)
        for slot in range(start, end):
            for block in arrivals.pop(slot, ()):
                heapq.heappush(pending, block)
            yield slot, *heapq.heappop(pending)

    def _waiting(self, start: int, history: Iterable[tuple[int, int]]) -> list[Block]:
        """Rebuild the heap of blocks pending at ``start``.

        Only the most recently released block of each source can still be pending.
        """
        released_counts = {
            source: self._n_released(source, start) for source in self._quotas
        }
        latest_blocks = [
            self._block(source, count - 1)
            for source, count in released_counts.items()
            if count
        ]
        latest_blocks.sort(key=lambda block: block.release, reverse=True)
        pending: list[Block] = []
        for slot, backlog in sorted(history):
            while latest_blocks and latest_blocks[-1].release < slot:
                heapq.heappush(pending, latest_blocks.pop())
            while len(pending) > backlog:
                heapq.heappop(pending)
        return pending

    def _arrivals(self, start: int, end: int) -> dict[int, list[Block]]:
        """Return the blocks released in a segment, grouped by release slot."""
        arrivals = defaultdict(list)
        for source in self._quotas:
            for block_index in range(
                self._n_released(source, start), self._n_released(source, end)
            ):
                block = self._block(source, block_index)
                arrivals[block.release].append(block)
        return arrivals

    def _n_released(self, source: int, before_slot: int) -> int:
        return -(-before_slot * self._quotas[source] // self._total)

    def _block(self, source: int, block_index: int) -> Block:
        quota = self._quotas[source]
        deadline = -(-(block_index + 1) * self._total // quota)
        return Block(deadline, source, block_index, block_index * self._total // quota)


def schedule_slots(
    spark: SparkSession, weights: Sequence[Fraction | int], n_slots: int
) -> DataFrame:
    """Return one row for each of the first ``n_slots`` slots: ``slot`` and its ``Block`` fields.

    ``source_no`` is an index into ``weights``; deadline ties go to the lowest index. For a long
    schedule, both the number of segments and their length are the square root of ``n_slots``.
    """
    scheduler = PfairScheduler(weights)
    segment_length = max(MIN_SEGMENT_SLOTS, math.isqrt(n_slots), len(weights))
    n_segments = -(-n_slots // segment_length)
    target_tasks = max(spark.sparkContext.defaultParallelism, n_slots // SLOTS_PER_TASK)
    n_tasks = max(1, min(n_segments, target_tasks))
    segments = spark.range(0, n_slots, segment_length, n_tasks).select(
        F.col("id").alias("start"),
        F.least(F.col("id") + segment_length, F.lit(n_slots)).alias("end"),
    )

    def get_backlog_rows(start: int, end: int) -> list[tuple]:
        return [
            (end, *occurrence) for occurrence in scheduler.last_backlogs(start, end)
        ]

    # An occurrence applies to later segments until the next one with that backlog supersedes it.
    occurrences = _map_segments(
        segments, get_backlog_rows, ("known_at", "slot", "backlog")
    )
    superseded_at = F.lead("known_at").over(
        Window.partitionBy("backlog").orderBy("known_at")
    )
    histories = (
        occurrences.where(F.col("known_at") < n_slots)
        .withColumn("until", F.coalesce(superseded_at, F.lit(n_slots)) - 1)
        .withColumn(
            "start", F.explode(F.sequence("known_at", "until", F.lit(segment_length)))
        )
        .groupBy("start")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "backlog"))).alias(
                "history"
            )
        )
    )
    return _map_segments(
        segments.join(histories, "start", "left").repartition(n_tasks, "end"),
        lambda start, end, history: scheduler.fill(start, end, history or ()),
        ("slot", *Block._fields),
    )


def _map_segments(
    segments: DataFrame,
    generate_rows: Callable[..., Iterable[tuple]],
    column_names: Sequence[str],
) -> DataFrame:
    """Flat-map each segment to integer rows, passing its columns to ``generate_rows`` by keyword."""
    schema = pa.schema([(name, pa.int64()) for name in column_names])

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                yield pa.record_batch(
                    list(map(list, zip(*generate_rows(**segment)))), schema=schema
                )

    return segments.mapInArrow(
        map_batches, ", ".join(f"{name} long" for name in column_names)
    )
