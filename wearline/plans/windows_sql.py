"""DuckDB SQL equivalents of the queries in `windows`."""

from wearline.config import MEASUREMENTS
from wearline.plans.shared_sql import (
    FEATURE_ARRAYS,
    expand_template,
    feature_windows_sql,
    numbered_readings_sql,
)

_VALID_READING_PREDICATE = (
    f"r.cycle > 0 AND {expand_template('isfinite(r.$)', MEASUREMENTS, ' AND ')}"
)

_VALIDATED_REQUESTS = f"""(SELECT *, coalesce(len(posted), 0) AS reading_count, CASE
        WHEN engine_id IS NULL OR engine_id <= 0 THEN 'bad_engine'
        WHEN reading_count = 0 THEN 'empty'
        WHEN reading_count > 50 THEN 'too_long'
        WHEN len([1 FOR r IN posted IF {_VALID_READING_PREDICATE}]) < reading_count THEN 'bad_reading' END AS reason
    FROM (SELECT DISTINCT ON (request_id) * FROM score_requests))"""

WINDOW_VERDICTS = f"""
SELECT request_id, engine_id, reading_count,
    CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN reading_count <= 10 THEN 'insufficient_data'
         ELSE 'ok' END AS status, reason
FROM {_VALIDATED_REQUESTS}"""

POSTED_READINGS = f"""
SELECT request_id, reading_no, engine_id, r.cycle AS cycle, {expand_template("r.$ AS $", MEASUREMENTS)}
FROM (SELECT request_id, engine_id, unnest(range(1, reading_count + 1)) AS reading_no,
          unnest(posted) AS r
      FROM {_VALIDATED_REQUESTS} WHERE reason IS NULL)"""

WINDOW_FEATURES = f"""
SELECT request_id, reading_no, engine_id, cycle,
    cycle / max(cycle) OVER (PARTITION BY request_id) AS cycle_norm, {FEATURE_ARRAYS}
FROM (SELECT *, reading_no AS n FROM ({POSTED_READINGS})) {feature_windows_sql("request_id")} QUALIFY n > 10"""

LATEST_WINDOWS = f"""
SELECT engine_id, count(*) AS window_size, min(cycle) AS first_cycle, max(cycle) AS last_cycle,
    list(cycle ORDER BY cycle) AS cycles,
    list([{expand_template("$", MEASUREMENTS)}] ORDER BY cycle) AS measurements
FROM {numbered_readings_sql("field_readings")} WHERE n > readings - 30 GROUP BY engine_id"""

SEQUENCE_PATCHES = f"""
SELECT request_id, (reading_no - 1) // 5 AS patch_no, cycle AS first_cycle,
    flatten(list([{expand_template("$")}]) OVER w) AS patch
FROM ({POSTED_READINGS})
WINDOW w AS (PARTITION BY request_id ORDER BY reading_no ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
QUALIFY reading_no % 5 = 1 AND count(*) OVER w = 10"""
