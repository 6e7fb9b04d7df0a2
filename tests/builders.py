"""Builders for small synthetic test inputs."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearline.config import MEASUREMENTS, MODEL_SENSORS
from wearline.sources.tables import SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. `schema` is DDL or an input table name; missing fields are null."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def make_df(spark, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_sorted_rows(df: DataFrame, *sort_cols: str) -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_cols]
    )


def append_parquet_file(data_dir, table_name: str, rows: list[dict] | pa.Table) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def make_reading(cycle, value=1.0, **fields) -> dict:
    """Build a reading with every measurement set to `value`, unless overridden in `fields`."""
    return {"cycle": cycle, **dict.fromkeys(MEASUREMENTS, value), **fields}


def make_degraded_reading(rng: random.Random, cycle: int, cycles_left: int) -> dict:
    """Build a noisy reading whose model sensor values rise as the engine nears end of life."""
    wear = 3 * max(0.0, 1 - cycles_left / 130)
    sensors = {
        sensor: round(500 + 100 * i + wear + rng.gauss(0, 0.2), 3)
        for i, sensor in enumerate(MODEL_SENSORS)
    }
    return make_reading(cycle, 14.62, **sensors)


def make_fleet_readings(
    cycle_counts: dict[int, int], cycles_left: int = 0, seed: int = 0
) -> list[dict]:
    """Build readings for the given number of cycles per engine, with ids in load order."""
    rng = random.Random(seed)
    return add_sequential_ids(
        [
            make_degraded_reading(rng, cycle, n_cycles - cycle + cycles_left)
            | {"engine_id": engine_id}
            for engine_id, n_cycles in cycle_counts.items()
            for cycle in range(1, n_cycles + 1)
        ]
    )


def add_sequential_ids(
    rows: list[dict], id_col: str = "reading_id", start: int = 1
) -> list[dict]:
    return [row | {id_col: row_id} for row_id, row in enumerate(rows, start)]


def text_line(row: dict) -> str:
    return " ".join(str(row[name]) for name in ("engine_id", "cycle", *MEASUREMENTS))
