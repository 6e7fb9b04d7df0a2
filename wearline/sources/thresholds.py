"""Save and load per-model anomaly thresholds as JSON Lines."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from wearline.config import Thresholds
from wearline.frames import literal_frame
from wearline.sources.warehouse import Warehouse

TABLE_NAME = "anomaly_thresholds"
SCHEMA = "model_id bigint, score_count bigint, warning double, critical double, mean double, std double"


def save_thresholds(warehouse: Warehouse, thresholds: DataFrame) -> None:
    """Replace the saved thresholds."""
    warehouse.replace(TABLE_NAME, thresholds, kind="json")


def load_thresholds(warehouse: Warehouse) -> DataFrame:
    """Load the saved thresholds, falling back to one row of defaults with a null `model_id`."""
    if not warehouse.exists(TABLE_NAME):
        return literal_frame(warehouse.spark, SCHEMA, [asdict(Thresholds())])
    return warehouse.spark.read.schema(SCHEMA).json(warehouse.location(TABLE_NAME))
