"""Range partitioning into ranges of roughly equal weight, using split points from weighted samples.

Sampling only provides candidate split points. Each range is then measured exactly, and an oversized one is split
again using a denser sample of its rows. A poor sample or a hot key costs another pass over the keys, but never
affects correctness.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from lakekit.functions.columns import collection_literal
from lakekit.llm.carried import PassthroughColumns
from lakekit.llm.texts import uniform
from lakekit.scratch import materialize
from lakekit.session import get_shuffle_partitions

RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 16
# A range is oversized if it exceeds this multiple of the mean weight or mean row count.
SKEW_FACTOR = 3
# Number of subranges to split a range into when searching it for a boundary.
SEARCH_PIECES = 32

Key = tuple[int, int, int]
_KEY_PARTS = ("group", "id", "serial")
_LEAST, _GREATEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class KeyRange:
    """An inclusive key range with its row count and weight, plus the totals of all preceding ranges."""

    first: Key
    last: Key
    n_rows: int
    weight: int
    rows_before: int
    weight_before: int

    @property
    def is_one_group(self) -> bool:
        return self.first[0] == self.last[0]


def find_range_index(
    key: Sequence[Column], starts: Sequence[tuple[int, ...]]
) -> Column:
    """Count the ascending `starts` that are less than or equal to a composite integer key, using binary search."""
    names = [f"part_{i}" for i in range(len(key))]
    fields = ", ".join(f"{name}: bigint" for name in names)
    search_key = struct(*(part.alias(name) for part, name in zip(key, names)))
    starts_array = collection_literal(
        [dict(zip(names, start)) for start in starts], f"array<struct<{fields}>>"
    )
    steps = collection_literal(
        [1 << bit for bit in reversed(range(len(starts).bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(starts_array, index + step - 1) <= search_key, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def lookup_by_range(values: Sequence[int]) -> Column:
    """Return the element of `values` at each row's `range` index."""
    return get(collection_literal(list(values), "array<bigint>"), "range")


class OrderedRows:
    """Rows ordered by (`group`, `row_id`), each with a positive integer `weight`. Nulls sort last.

    Rows are materialized once, with a serial number as a stable tiebreaker for duplicates. Computing ranges reads
    only the keys, and the number of keys collected to the driver depends only on the number of ranges.
    """

    def __init__(self, df: DataFrame, group: Column, row_id: Column, weight: Column):
        group, row_id = (
            coalesce(part.cast("long"), lit(_GREATEST)) for part in (group, row_id)
        )
        serial = monotonically_increasing_id()
        self._carried = PassthroughColumns(
            df, group=group, id=row_id, serial=serial, weight=weight.cast("long")
        )
        self._rows = materialize(self._carried.rows)
        self._n_tasks = get_shuffle_partitions(df.sparkSession)

    def _in_ranges(self, starts: Sequence[Key]) -> DataFrame:
        return self._rows.withColumn(
            "range", find_range_index([col(part) for part in _KEY_PARTS], starts)
        )

    def _measured(self, starts: Sequence[Key]) -> tuple[list[KeyRange], int]:
        """Return the non-empty ranges delimited by `starts`, and the maximum row weight."""
        key = struct(*_KEY_PARTS)
        aggregations = [
            F.min(key),
            F.max(key),
            F.count("*"),
            F.sum("weight"),
            F.max("weight"),
        ]
        range_stats = sorted(
            self._in_ranges(starts).groupBy("range").agg(*aggregations).collect()
        )
        if not range_stats:
            return [], 0
        _, min_keys, max_keys, sizes, weights, max_weights = zip(*range_stats)
        offsets = accumulate(sizes, initial=0), accumulate(weights, initial=0)
        return list(
            map(
                KeyRange,
                map(tuple, min_keys),
                map(tuple, max_keys),
                sizes,
                weights,
                *offsets,
            )
        ), max(max_weights)

    def _splitters(
        self, ranges: Sequence[KeyRange], subrange_counts: Sequence[int], seed: int
    ) -> Iterator[Key]:
        """Yield keys that split each range as given by `subrange_counts`, using quantiles of a weighted sample."""
        # Each row is sampled with probability weight / stride, and gets a sample weight of max(weight, stride).
        strides = [
            max(1, r.weight // (n * SAMPLES_PER_RANGE)) if n > 1 else None
            for r, n in zip(ranges, subrange_counts)
        ]
        sampled_df = self._in_ranges([r.first for r in ranges[1:]]).filter(
            uniform(lit(seed), *_KEY_PARTS) * lookup_by_range(strides) < col("weight")
        )
        sample = sampled_df.select(
            "range", *_KEY_PARTS, greatest("weight", lookup_by_range(strides))
        ).toArrow()
        range_ids, *parts, weights = (
            c.to_numpy() for c in sample.sort_by([(p, "ascending") for p in _KEY_PARTS])
        )
        keys = np.column_stack(parts)
        for range_id, offset, size in zip(
            *np.unique(range_ids, return_index=True, return_counts=True)
        ):
            cum_weights = np.cumsum(weights[offset : offset + size])
            quantiles = (
                np.arange(1, subrange_counts[range_id] + 1) / subrange_counts[range_id]
            )
            indices, hits = np.unique(
                np.searchsorted(cum_weights / cum_weights[-1], quantiles),
                return_counts=True,
            )
            for (group, row_id, serial), is_hot in zip(
                keys[offset + indices].tolist(), hits > 1
            ):
                # Split on group boundaries first. A hot key that spans several quantiles gets its own range.
                if ranges[range_id].is_one_group:
                    start = (group, row_id, serial)
                    end = (group, row_id, serial + 1)
                else:
                    start = (group, _LEAST, _LEAST)
                    end = (group, _GREATEST, _GREATEST)
                yield from (start, end) if is_hot else (start,)

    def ranges(self, n_parts: int = 1) -> list[KeyRange]:
        """Return sorted ranges, each a small fraction of a task's load by both weight and row count.

        A range is also split if it crosses a boundary between `n_parts` partitions of equal weight.
        Only a single row, or a group that weighs no more than the heaviest row, is exempt from splitting.
        """
        ranges, max_row_weight = self._measured([])
        if not ranges:
            return []
        full_range = ranges[0]
        n_ranges = self._n_tasks * RANGES_PER_TASK

        def count_subranges(r: KeyRange) -> int:
            if (
                r.is_one_group
                and r.weight <= max_row_weight
                and (r.n_rows == 1 or r.first[0] not in split_groups)
            ):
                return 1
            load = n_ranges * max(
                r.weight / full_range.weight, r.n_rows / full_range.n_rows
            )
            first_part = r.weight_before * n_parts // full_range.weight
            last_part = (
                (r.weight_before + r.weight) * n_parts - 1
            ) // full_range.weight
            return max(
                math.ceil(load) if load > SKEW_FACTOR else 1,
                SEARCH_PIECES * (last_part - first_part),
            )

        split_groups: set[int] = set()
        for seed in count():
            subrange_counts = [count_subranges(r) for r in ranges]
            if max(subrange_counts) == 1:
                return ranges
            split_groups |= {
                r.first[0]
                for r, n in zip(ranges, subrange_counts)
                if n > 1 and r.is_one_group
            }
            starts = {
                *(r.first for r in ranges),
                *self._splitters(ranges, subrange_counts, seed),
            }
            ranges, _ = self._measured(sorted(starts))

    def placed(
        self,
        ranges: Sequence[KeyRange],
        derive: Callable[[Column, Column], dict[str, Column]],
    ) -> DataFrame:
        """Range-partition and sort the rows, adding the columns returned by `derive(rows_before, weight_before)`.

        `derive` may use `lookup_by_range`. Each task gets consecutive ranges, balanced so that loads are even.
        """
        n_rows = sum(r.n_rows for r in ranges)
        weight = sum(r.weight for r in ranges)
        task_ids = [
            int((r.rows_before / n_rows + r.weight_before / weight) / 2 * self._n_tasks)
            for r in ranges
        ]
        assigned_df = self._in_ranges([r.first for r in ranges[1:]]).withColumn(
            "task", lookup_by_range(task_ids).cast("int")
        )
        window = (
            Window.partitionBy("task", "range")
            .orderBy(*_KEY_PARTS)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        offset_cols = {
            "rows_before": lookup_by_range([r.rows_before for r in ranges])
            + row_number().over(window)
            - 1,
            "weight_before": lookup_by_range([r.weight_before for r in ranges])
            + (F.sum("weight").over(window) - col("weight")),
        }
        sorted_df = assigned_df.repartitionById(self._n_tasks, "task").withColumns(
            offset_cols
        )
        return self._carried.restored(
            sorted_df, derive(col("rows_before"), col("weight_before"))
        )
