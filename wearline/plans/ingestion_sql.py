"""DuckDB SQL equivalents of the queries in `ingestion`."""

from wearline.config import MEASUREMENTS, SENSORS
from wearline.plans.shared_sql import (
    PARSED_LINES,
    VALID_READING_CONDITION,
    clean_readings_sql,
    expand_template,
    numbered_readings_sql,
)

LABELLED_TEST_SET = rf"""
SELECT engine_id, cycle, cycles_left_at_end,
    if(cycles_left_at_end IS NULL, NULL, least(cycles_left_at_end + life - cycle, 125)) AS rul,
    (rul <= 30)::int AS failure
FROM {numbered_readings_sql("field_readings")} LEFT JOIN (
    SELECT line_no AS engine_id,
        try_cast(regexp_extract(line, '[0-9]+') AS bigint) AS cycles_left_at_end
    FROM final_rul WHERE regexp_full_match(line, '[ \t\n\v\f\r]*[0-9]{{1,9}}[ \t\n\v\f\r]*')
) USING (engine_id)"""

REJECTED_LINES = f"""
SELECT line_id, file_name, field_count, reason FROM {PARSED_LINES} WHERE reason IS NOT NULL"""


def _violations(columns, rule: str, violation_condition: str) -> str:
    template = f"""SELECT '$' AS column_name, '{rule}' AS rule,
        count(*) FILTER ({violation_condition}) AS violations,
        min(reading_id) FILTER ({violation_condition}) AS first_reading_id, count(*) AS rows_checked
        FROM readings"""
    return expand_template(template, columns, " UNION ALL ")


RAW_SCHEMA_VIOLATIONS = " UNION ALL ".join(
    [
        _violations(["engine_id", "cycle"], "missing", "$ IS NULL"),
        _violations(["engine_id", "cycle"], "not_positive", "$ <= 0"),
        _violations(MEASUREMENTS, "missing", "$ IS NULL OR isnan($)"),
        _violations(MEASUREMENTS, "infinite", "isinf($)"),
    ]
)

LOAD_SUMMARY = expand_template(
    f"""SELECT '$' AS source, count(*) AS stored_rows,
        count(*) - count(DISTINCT reading_id) AS repeated_rows,
        count(DISTINCT reading_id) FILTER (NOT ok) AS invalid_rows,
        count(DISTINCT reading_id) FILTER (ok) - count(DISTINCT (engine_id, cycle)) FILTER (ok)
            AS superseded_rows,
        count(DISTINCT (engine_id, cycle)) FILTER (ok) AS clean_rows,
        count(DISTINCT engine_id) FILTER (ok) AS engines
    FROM (SELECT *, coalesce({VALID_READING_CONDITION}, false) AS ok FROM $)""",
    ["readings", "field_readings"],
    " UNION ALL ",
)

ENGINE_LIFETIMES = f"""
SELECT engine_id, min(cycle) AS first_cycle, max(cycle) AS last_cycle, count(*) AS clean_readings,
    max(cycle) - count(*) AS missing_cycles, greatest(count(*) - 10, 0) AS feature_rows
FROM {clean_readings_sql("readings")} GROUP BY engine_id"""

RUL_LABELS = f"""
SELECT engine_id, cycle, least(life - cycle, 125) AS rul, (rul <= 30)::int AS failure,
    cycle / life AS cycle_norm
FROM {numbered_readings_sql("readings")}"""

SENSOR_STAGE_PROFILE = f"""
WITH staged AS (
    SELECT engine_id, cycle, unnest([{expand_template("'$'")}]) AS sensor, unnest([{expand_template("$")}]) AS value,
        CASE WHEN life - cycle > 100 THEN 'healthy' WHEN life - cycle BETWEEN 30 AND 60 THEN 'mid'
             WHEN life - cycle < 15 THEN 'critical' END AS stage
    FROM {numbered_readings_sql("readings")}
), centred AS (
    SELECT *, cycle - avg(cycle) OVER w AS x, value - avg(value) OVER w AS y
    FROM staged WHERE stage IS NOT NULL WINDOW w AS (PARTITION BY stage, sensor, engine_id)
)
SELECT stage, sensor, count(*) AS reading_count, avg(value) AS mean, stddev_samp(value) AS std,
    sum(x * y) / nullif(sum(x * x), 0) AS drift_per_cycle
FROM centred GROUP BY ALL"""

SENSOR_VARIATION = f"""
SELECT sensor, avg(value) AS mean, stddev_pop(value) AS std,
    stddev_pop(value) / nullif(abs(avg(value)), 0) AS relative_std,
    min(value) AS min_value, max(value) AS max_value, stddev_pop(value) < 0.01 AS near_constant
FROM (SELECT unnest([{expand_template("'$'", SENSORS)}]) AS sensor, unnest([{expand_template("$", SENSORS)}]) AS value
      FROM {clean_readings_sql("readings")})
GROUP BY sensor"""
