"""DuckDB SQL equivalents of the queries in `features`."""

from wearline.plans.shared_sql import (
    FEATURE_ARRAYS,
    expand_template,
    feature_windows_sql,
    numbered_readings_sql,
)

_FIELD = f"{numbered_readings_sql('field_readings')} {feature_windows_sql('engine_id')}"

FEATURE_TABLE = f"""
SELECT engine_id, cycle, least(life - cycle, 125) AS rul, cycle / life AS cycle_norm,
    {FEATURE_ARRAYS}
FROM {numbered_readings_sql("readings")} {feature_windows_sql("engine_id")} QUALIFY n > 10"""

FEATURE_PROFILE = f"""
WITH cells AS (
    SELECT unnest(range(1, 156)) AS feature_no,
        unnest(['cycle_norm', {expand_template("'$'")}, {expand_template("'$_lag_1', '$_lag_3', '$_lag_5', '$_lag_10'")},
            {expand_template("'$_rmean_5', '$_rstd_5', '$_rmean_10', '$_rstd_10'")},
            {expand_template("'$_delta'")}, {expand_template("'$_trend'")}]) AS feature,
        unnest([cycle_norm] || sensor_values
            || flatten([[lag_1[s], lag_3[s], lag_5[s], lag_10[s]] FOR s IN range(1, 15)])
            || flatten([[rmean_5[s], rstd_5[s], rmean_10[s], rstd_10[s]] FOR s IN range(1, 15)])
            || delta || trend) AS value
    FROM ({FEATURE_TABLE})
)
SELECT feature, feature_no, count(*) AS row_count, count(*) - count(value) AS null_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM cells GROUP BY ALL"""

FEATURE_SCHEMA_VIOLATIONS = f"""
SELECT column_name, rule, count(*) FILTER (broken) AS violations,
    min(engine_id) FILTER (broken) AS first_engine_id, count(*) AS rows_checked
FROM (SELECT engine_id,
          unnest(['engine_id', 'engine_id', 'cycle', 'cycle', 'rul', 'rul']) AS column_name,
          unnest(['missing', 'not_positive', 'missing', 'not_positive', 'missing', 'negative'])
              AS rule,
          unnest([engine_id IS NULL, engine_id <= 0, cycle IS NULL, cycle <= 0,
              rul IS NULL, rul < 0]) AS broken
      FROM ({FEATURE_TABLE}))
GROUP BY ALL"""

REFRESHED_FEATURES = f"""
SELECT engine_id, cycle,
    if(max(reading_id) OVER (w ROWS 10 PRECEDING) > (
        SELECT min(reading_id) + 9 * (max(reading_id) - min(reading_id)) // 10 FROM field_readings
    ), 2, 1) AS load_no, {FEATURE_ARRAYS}
FROM {_FIELD} QUALIFY n > 10"""

LAGS_AND_DELTAS = f"""
SELECT engine_id, cycle,
    {", ".join(f"lag([{expand_template('$')}], {k}) OVER w AS lag_{k}" for k in (1, 3, 5, 10))},
    [{expand_template("coalesce($ - lag($) OVER w, 0)")}] AS delta
FROM {_FIELD}"""

_ROLLING = """avg($) OVER w5 AS $_rmean_5, coalesce(stddev_samp($) OVER w5, 0) AS $_rstd_5,
    avg($) OVER w10 AS $_rmean_10, coalesce(stddev_samp($) OVER w10, 0) AS $_rstd_10"""

ROLLING_STATISTICS = (
    f"SELECT engine_id, cycle, {expand_template(_ROLLING)} FROM {_FIELD}"
)

TRENDS = f"""
SELECT engine_id, cycle, {expand_template("if(n = 1, 0, regr_slope($, n) OVER w10) AS $_trend")}
FROM {_FIELD}"""

SLIDING_SEQUENCES = f"""
SELECT engine_id, cycle AS end_cycle, min(cycle) OVER w AS start_cycle,
    list([{expand_template("$")}]) OVER w AS sensor_values, least(life - cycle, 125) AS target
FROM {numbered_readings_sql("readings")} WINDOW w AS (PARTITION BY engine_id ORDER BY n ROWS 29 PRECEDING)
QUALIFY n >= 30 AND n < readings"""
