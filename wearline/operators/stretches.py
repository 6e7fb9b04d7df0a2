"""Chunks of consecutive readings: a compact representation of training examples.

Each example repeats every reading in its lookback window, so examples take ten to thirty times the
space of their readings. A chunk stores each reading once. It also includes the preceding readings
that its first example needs, so examples can be generated from it without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wearline.config import RUL_CAP
from wearline.frames import aggregate, extend, project
from wearline.operators.cleaning import READING_KEY
from wearline.operators.labels import add_life_columns, add_labels_from_last_cycle
from wearline.operators.series import SEGMENT, SeriesLayout, segment_columns

# Indexes of the `readings` that produce examples, excluding the chunk's leading overlap.
NON_OVERLAP_INDEXES = "sequence(earlier, array_size(readings) - 1)"


def pack_chunks(
    cleaned: DataFrame,
    layout: SeriesLayout,
    engines: DataFrame,
    columns: Sequence[str],
    chunk_size: int,
    warm_up: int,
    lookback: int,
    rul_cap: int = RUL_CAP,
) -> DataFrame:
    """Pack the readings of `engines`, after the first `warm_up` of each, into `chunk_size` chunks.

    Each chunk has the columns of `engines`, the `cycle` of its first example, and `readings`:
    structs of `cycle`, `rul`, `cycle_norm` and `measured` (a struct of `columns`). The first
    `earlier` entries, at most `lookback`, are overlap from preceding readings. `first_position` is
    the 1-based position of the first entry, including overlap, in the engine's series.

    Readings already partitioned by `clean_series` are packed without another shuffle. Only
    segmented series are shuffled again, because their chunks can span segments.
    """
    rows = layout.segmented(
        cleaned.select(*READING_KEY, *segment_columns(cleaned), *columns)
    )
    position = f"bigint(row_number() OVER ({layout.window}))"
    reading_struct = (
        f"struct(cycle, rul, cycle_norm, struct({', '.join(columns)}) AS measured)"
    )

    def chunk_id_sql(row_number: str) -> str:
        return f"greatest({row_number} - {warm_up + 1}, 0) DIV {chunk_size}"

    def aggregate_chunks(numbered: DataFrame, *extra_keys: str) -> DataFrame:
        chunk_ids = f"sequence({chunk_id_sql('_number')}, {chunk_id_sql(f'_number + {lookback}')})"
        required_rows = numbered.filter(f"_number + {lookback} > {warm_up}")
        return aggregate(
            extend(required_rows, _stretch=f"explode({chunk_ids})"),
            [*engines.columns, *extra_keys, "_stretch"],
            first_position="min(_number)",
            _count="count(*)",
            readings=f"sort_array(collect_list({reading_struct}))",
        ).drop(*extra_keys)

    unsegmented = layout.with_facts(rows.filter(f"{SEGMENT} = 0"), engines)
    labelled = add_life_columns(
        extend(unsegmented, _number=position), layout.window, rul_cap
    )
    chunks = aggregate_chunks(labelled, SEGMENT)
    if layout.cuts:
        segmented = rows.filter(f"{SEGMENT} > 0")
        offsets = _segment_offsets(segmented).join(engines, "engine_id")
        joined = segmented.join(broadcast(offsets), layout.partition)
        labelled = add_labels_from_last_cycle(
            extend(joined, _number=f"_before + {position}"), "_end", rul_cap
        )
        chunks = chunks.unionByName(aggregate_chunks(labelled))
    with_overlap_count = extend(
        chunks, earlier=f"int({warm_up + 1} + _stretch * {chunk_size} - first_position)"
    )
    return project(
        with_overlap_count.filter("_count > earlier"),
        *engines.columns,
        "first_position",
        "readings",
        "earlier",
        cycle="get(readings, earlier).cycle",
    )


def _segment_offsets(segmented: DataFrame) -> DataFrame:
    """Return each segment's row offset and its engine's last cycle; bounded by the segment count."""
    return project(
        aggregate(
            segmented, ["engine_id", SEGMENT], _rows="count(*)", _last="max(cycle)"
        ),
        "engine_id",
        SEGMENT,
        _before=f"sum(_rows) OVER (PARTITION BY engine_id ORDER BY {SEGMENT}) - _rows",
        _end="max(_last) OVER (PARTITION BY engine_id)",
    )
