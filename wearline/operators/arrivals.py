"""Detection of late readings, which arrive after a higher cycle of the same engine."""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame

from wearline.config import SCORING_WINDOW
from wearline.frames import aggregate, extend, project
from wearline.operators.series import SEGMENT, SeriesLayout

LATE_SCHEMA = "reading_id bigint, engine_id bigint, cycle bigint, cycles_behind bigint, missed_window boolean"


def highest_cycles(
    readings: DataFrame, keys: list[str], window: int = SCORING_WINDOW
) -> DataFrame:
    """Collect the top `window` distinct cycles per group. The limit applies before the shuffle."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY cycle DESC"
    ranked_df = extend(
        readings.select(*keys, "cycle").distinct(),
        _age=f"row_number() OVER ({window_spec})",
    )
    return aggregate(
        ranked_df.where(f"_age <= {window}"), keys, cycles="collect_list(cycle)"
    )


def late_readings(
    arrivals: DataFrame, history: DataFrame | None = None, window: int = SCORING_WINDOW
) -> DataFrame:
    """Return the readings (`reading_id`, `engine_id`, `cycle`) that arrived after a higher cycle.

    `cycles_behind` is the distance to the highest cycle seen so far. `missed_window` is true if
    `window` distinct higher cycles had already arrived, so the reading will never be scored.
    `history` holds the `engine_id` and `cycle` of readings received before all of `arrivals`.

    No window function computes a running n-th highest distinct value, so this is done in Python,
    but only for segments with a reading late enough to have possibly missed the window.
    """
    layout = SeriesLayout.fit(arrivals, ["engine_id"], ["reading_id"])
    df = arrivals.selectExpr("reading_id", "engine_id", "cycle")
    if history is not None:
        df = df.unionByName(
            history.select("engine_id", "cycle"), allowMissingColumns=True
        )
    df = layout.segmented(df)

    if layout.cuts:
        top_cycles_df = highest_cycles(
            df.where(f"{SEGMENT} > 0"), layout.partition, window
        )
        schema = f"engine_id bigint, {SEGMENT} int, cycle bigint"
        context_df = top_cycles_df.groupBy("engine_id").applyInPandas(
            lambda pdf: _carry_forward_cycles(pdf, window), schema
        )
        df = df.unionByName(context_df, allowMissingColumns=True)

    # Rows with a null reading_id only provide context: they sort first and are never reported.
    window_spec = f"PARTITION BY {', '.join(layout.partition)} ORDER BY reading_id"
    running_max = f"max(cycle) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    df = extend(
        extend(df, cycles_behind=f"if(reading_id IS NULL, 0, {running_max} - cycle)"),
        _doubtful=f"max(cycles_behind) OVER ({window_spec} {unbounded_frame}) >= {window}",
    )
    within_window_df = project(
        df.where("NOT _doubtful AND cycles_behind > 0"),
        "reading_id",
        "engine_id",
        "cycle",
        "cycles_behind",
        missed_window="false",
    )
    sorted_df = df.where("_doubtful").sortWithinPartitions(
        *layout.partition, "reading_id"
    )
    scan_input_df = sorted_df.selectExpr(
        *layout.partition,
        "cycle",
        "reading_id IS NOT NULL AS arrived",
        "coalesce(reading_id, 0) AS reading_id",
    )
    return within_window_df.unionByName(
        scan_input_df.mapInPandas(partial(_scan, window=window), LATE_SCHEMA)
    )


def _carry_forward_cycles(segments: pd.DataFrame, window: int) -> pd.DataFrame:
    """For each segment of one engine, return the top `window` cycles from preceding segments."""
    rows, top_cycles = [], []
    for engine_id, segment, cycles in segments.sort_values(SEGMENT).itertuples(
        index=False
    ):
        rows += [(engine_id, segment, cycle) for cycle in top_cycles]
        top_cycles = sorted({*top_cycles, *cycles})[-window:]
    return pd.DataFrame(rows, columns=["engine_id", SEGMENT, "cycle"])


def _scan(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Yield late readings from sorted segments, tracking only the current segment's top cycles."""
    current_key, top_cycles = None, []
    for batch in batches:
        late_rows = []
        for engine_id, segment, cycle, is_arrival, reading_id in batch.itertuples(
            index=False, name=None
        ):
            if (engine_id, segment) != current_key:
                current_key, top_cycles = (engine_id, segment), []
            if is_arrival and top_cycles and cycle < top_cycles[-1]:
                missed_window = len(top_cycles) == window and cycle < top_cycles[0]
                late_rows.append(
                    (
                        reading_id,
                        engine_id,
                        cycle,
                        top_cycles[-1] - cycle,
                        missed_window,
                    )
                )
            if cycle not in top_cycles:
                insort(top_cycles, cycle)
                del top_cycles[:-window]
        if late_rows:
            yield pd.DataFrame(
                late_rows,
                columns=[field.split()[0] for field in LATE_SCHEMA.split(",")],
            )
