"""Skew-resistant window functions over series of any length.

A window partitioned by engine sends a whole engine to one task, and an unpartitioned window sends
the whole table. `SeriesLayout` splits the few long series into evenly sized segments and gives each
segment the overlap rows or offsets it needs, so results match the plain window exactly.

Segment boundaries are chosen by sampling the keys, as in a range partitioner. They follow the data
distribution, so gaps, ties and clustered values do not unbalance the segments. Boundaries affect
only partitioning, never the result. If no series is long, the plan is just the plain window.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wearline.frames import aggregate, extend, extend_without_inlining, project
from wearline.functions.numbers import finite

SEGMENT = "_segment"
IS_OVERLAP = "_borrowed"
_IS_SEGMENTED = "_of_cut_series"

SEGMENT_ROWS_SETTING = "spark.wearline.segmentRows"
DEFAULT_SEGMENT_ROWS = 20_000

# Segments grow beyond their configured size rather than exceed this count. This bounds the sample
# size, the boundary list and every table with one row per segment.
MAX_SEGMENTS = 16_384
_SAMPLES_PER_SEGMENT = 32


@dataclass(frozen=True)
class SeriesLayout:
    """Partitioning of series identified by `keys` and sorted by the numeric `order` columns.

    `cuts` holds the segment boundaries: each is the hash of a series' keys followed by the order
    values at which a new segment starts. Segment 0 denotes an unsegmented series. Order values must
    be unique within a series, at least after deduplication. `crowded` indicates that the duplicates
    of a single row could fill a segment.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple, ...] = ()
    crowded: bool = False

    @classmethod
    def fit(
        cls, guide: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SeriesLayout:
        """Sample the key and order columns of `guide` to choose boundaries for long series.

        `guide` only needs a similar distribution to the data being partitioned. For example, using
        the raw table in place of its cleaned version avoids running the cleaning twice.
        """
        base_layout = cls(tuple(keys), tuple(order))
        sort_keys = guide.filter(
            " AND ".join(finite(f"double({name})") for name in order)
        )
        sort_keys = sort_keys.selectExpr(base_layout._series_hash, *order)

        segment_rows = guide.sparkSession.conf.get(
            SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)
        )
        stride = min(_SAMPLES_PER_SEGMENT, int(segment_rows))
        sample_limit = stride * MAX_SEGMENTS
        samples = sort_keys.sample(stride / int(segment_rows), seed=0).take(
            sample_limit + 1
        )
        if len(samples) > sample_limit:
            samples = sort_keys.sample(sample_limit / sort_keys.count(), seed=0).take(
                2 * sample_limit
            )

        by_series = groupby(sorted(map(tuple, samples)), key=lambda sample: sample[0])
        candidates = [
            boundary
            for _, series in by_series
            for boundary in list(series)[stride::stride]
        ]
        boundaries = tuple(dict.fromkeys(candidates))
        return cls(
            base_layout.keys,
            base_layout.order,
            boundaries,
            crowded=len(boundaries) < len(candidates),
        )

    def reordered(self, guide: DataFrame, order: Sequence[str]) -> SeriesLayout:
        """Return a layout with a new sort order. Reads `guide` only if a series is segmented."""
        if self.cuts:
            return self.fit(guide, self.keys, order)
        return SeriesLayout(self.keys, tuple(order))

    @property
    def partition(self) -> list[str]:
        return [*self.keys, SEGMENT]

    @property
    def window(self) -> str:
        """The SQL window specification for one segment, for use in an OVER clause."""
        return _window(self.partition if self.cuts else self.keys, self.order)

    def segmented(self, rows: DataFrame) -> DataFrame:
        """Add the segment number if missing. Steps that reuse the result share one shuffle."""
        if SEGMENT in rows.columns:
            return rows
        return extend(rows, **{SEGMENT: self._segment_number()})

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows the layout was fitted on by segment, before deduplication.

        Deduplication and window functions then need no further shuffle. Repartitioning is skipped
        when `crowded` is set, because the duplicates must be removed first to avoid skew.
        """
        segmented = self.segmented(rows)
        if self.crowded or not (self.cuts or self.keys):
            return segmented
        if not self.cuts:
            return segmented.repartition(*self.keys)
        return _flag_segmented_rows(segmented.repartition(*self.partition))

    def with_context(
        self, rows: DataFrame, depth: int, with_last: bool = False
    ) -> DataFrame:
        """Add overlap rows so that functions over `window` can look back up to `depth` rows.

        Each segment gets copies of the preceding `depth` rows and, if `with_last` is set, of the
        series' last row. Remove the copies with `own_rows` once the functions are computed.
        """
        segmented = self.segmented(rows)
        if not self.cuts:
            return extend(segmented, **{IS_OVERLAP: "false"})

        # The segments and their trailing rows both reuse this shuffle.
        segmented = segmented.repartition(*self.partition)
        value_columns = [
            name for name in rows.columns if name not in (*self.partition, *self.order)
        ]
        row_struct = f"struct({', '.join([*self.order, *value_columns])})"
        descending_window = _window(
            self.partition, [f"{name} DESC" for name in self.order]
        )
        ranked = extend(
            _of_cut_series(segmented),
            _from_end=f"row_number() OVER ({descending_window})",
        )
        tail_rows = ranked.filter(f"_from_end <= {max(depth, 1)}")
        tails = aggregate(
            tail_rows, self.partition, _tail=f"sort_array(collect_list({row_struct}))"
        )

        # Every segment has at least one row, so looking back `depth` segments is always enough.
        series_window = _window(self.keys, [SEGMENT])
        lookback_frame = f"ROWS BETWEEN {max(depth, 1)} PRECEDING AND 1 PRECEDING"
        unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        context = extend(
            tails,
            _before=f"flatten(collect_list(_tail) OVER ({series_window} {lookback_frame}))",
            _final=f"last(_tail) OVER ({series_window} {unbounded_frame})",
            _continues=f"lead({SEGMENT}) OVER ({series_window}) IS NOT NULL",
        )
        overlap_expr = f"slice(reverse(_before), 1, {depth})"
        if with_last:
            overlap_expr = f"concat({overlap_expr}, slice(_final, -1, int(_continues)))"
        overlap_rows = context.selectExpr(*self.partition, f"inline({overlap_expr})")
        return extend(segmented, **{IS_OVERLAP: "false"}).unionByName(
            extend(overlap_rows.repartition(*self.partition), **{IS_OVERLAP: "true"})
        )

    @staticmethod
    def own_rows(rows: DataFrame) -> DataFrame:
        """Drop the overlap rows and helper columns added by `with_context`."""
        return rows.filter(f"NOT {IS_OVERLAP}").drop(IS_OVERLAP, SEGMENT, _IS_SEGMENTED)

    def with_running_sums(self, rows: DataFrame, /, **expressions: str) -> DataFrame:
        """Add each expression's running sum, including the current row, as `<name>` and its series
        total as `<name>_total`. The expression `"1"` gives the row number and row count.
        """
        over_running = f"OVER ({self.window} ROWS UNBOUNDED PRECEDING)"
        over_all = f"OVER ({self.window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        sums = {
            name: f"sum({expr}) {over_running}" for name, expr in expressions.items()
        }
        sums |= {
            f"{name}_total": f"sum({expr}) {over_all}"
            for name, expr in expressions.items()
        }
        if not self.cuts:
            return extend(rows, **sums)

        segmented = self.segmented(rows)
        totals = {name: f"sum({expr})" for name, expr in expressions.items()}
        segment_sums = SeriesLayout(self.keys, (SEGMENT,)).with_running_sums(
            aggregate(_of_cut_series(segmented), self.partition, **totals),
            **{f"{name}_so_far": name for name in expressions},
        )
        segment_key = f"struct({', '.join(self.partition)})"
        # Offsets from the other segments: one row per segment of a long series, so safe to broadcast.
        offsets = project(
            segment_sums,
            _segment_key=segment_key,
            **{f"{name}_elsewhere": f"{name}_so_far - {name}" for name in expressions},
            **{
                f"{name}_total_elsewhere": f"{name}_so_far_total - {name}"
                for name in expressions
            },
        )
        local_sums = extend(segmented, _segment_key=segment_key, **sums)
        return project(
            local_sums.join(broadcast(offsets), "_segment_key", "left"),
            *rows.columns,
            **{name: f"{name} + coalesce({name}_elsewhere, 0)" for name in sums},
        )

    def attach(
        self, rows: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `lookup` (one row per series) to `rows`, salting long series by segment."""
        return self.with_facts(rows, lookup, how).drop(SEGMENT)

    def with_facts(
        self, rows: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Like `attach`, but keep the segment column for subsequent functions over `window`."""
        if not self.cuts:
            return rows.join(lookup, list(self.keys), how)
        segments_by_series: dict[str, list[int]] = {}
        for segment, boundary in enumerate(self.cuts, start=1):
            segments_by_series.setdefault(str(boundary[0]), [segment]).append(
                segment + 1
            )
        segment_map = (
            f"from_json('{json.dumps(segments_by_series)}', 'map<string, array<int>>')"
        )
        segment_ids = (
            f"if({self._is_cut}, {segment_map}[string({self._series_hash})], array(0))"
        )
        replicated = extend(lookup, **{SEGMENT: f"explode({segment_ids})"})
        return self.segmented(rows).join(replicated, self.partition, how)

    @property
    def _series_hash(self) -> str:
        return f"xxhash64({', '.join(self.keys)})" if self.keys else "0L"

    @property
    def _is_cut(self) -> str:
        hashes = ", ".join(
            f"{key_hash}L"
            for key_hash in sorted({boundary[0] for boundary in self.cuts})
        )
        return f"{self._series_hash} IN ({hashes})"

    def _segment_number(self) -> str:
        """Build a SQL binary search: 1 + boundaries at or before the row, or 0 if unsegmented."""
        if not self.cuts:
            return "0"
        names = [f"c{index}" for index in range(len(self.cuts[0]))]
        types = [
            "double" if isinstance(value, float) else "bigint" for value in self.cuts[0]
        ]
        sort_key_type = f"struct<{', '.join(map(' '.join, zip(names, types)))}>"
        boundaries_json = json.dumps(
            [dict(zip(names, boundary)) for boundary in self.cuts]
        )
        boundaries = f"from_json('{boundaries_json}', 'array<{sort_key_type}>')"
        sort_key = f"cast(struct({self._series_hash}, {', '.join(self.order)}) AS {sort_key_type})"
        steps = ", ".join(
            str(1 << bit) for bit in reversed(range(len(self.cuts).bit_length()))
        )
        next_index = (
            f"passed + if(get({boundaries}, passed + leap - 1) <= point, leap, 0)"
        )
        search = f"aggregate(array({steps}), 0, (passed, leap) -> {next_index})"
        return f"if({self._is_cut}, 1 + transform(array({sort_key}), point -> {search})[0], 0)"


def segment_columns(rows: DataFrame) -> list[str]:
    """Return the columns added by `gathered`. Keep them in projections to reuse its shuffle."""
    return [name for name in (SEGMENT, _IS_SEGMENTED) if name in rows.columns]


def _flag_segmented_rows(segmented: DataFrame) -> DataFrame:
    """Flag the rows of segmented series. Predicate pushdown on the flag stops here, so a filtered
    branch still shares the upstream scan and shuffles with the other branches.
    """
    if _IS_SEGMENTED in segmented.columns:
        return segmented
    return extend_without_inlining(segmented, **{_IS_SEGMENTED: f"{SEGMENT} > 0"})


def _of_cut_series(segmented: DataFrame) -> DataFrame:
    return _flag_segmented_rows(segmented).filter(_IS_SEGMENTED)


def _window(partition: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(partition)} " if partition else ""
    return f"{partition_clause}ORDER BY {', '.join(order)}"
