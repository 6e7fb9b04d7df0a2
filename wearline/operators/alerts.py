"""Classification of scores into anomaly and alert levels, and reports that evaluate the rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.config import FAILURE_HORIZON, STAGES, Thresholds
from wearline.frames import aggregate, extend, pad_empty_groups, project
from wearline.functions import alert_rules as rules
from wearline.functions.numbers import all_finite, double, finite_or
from wearline.operators.anomaly import TOLERANCE, rolling_volatility
from wearline.operators.series import SeriesLayout

SCORE_NUMBERS = ("forecast", "failure_probability", "anomaly_score")


def filter_successful_scores(score_log: DataFrame) -> DataFrame:
    """Return rows whose numeric outputs are all finite, including duplicates."""
    return score_log.filter(all_finite(SCORE_NUMBERS))


def deduplicate_scores(score_log: DataFrame, *columns: str) -> DataFrame:
    """Return distinct successful scores with `score_id`, `columns` and the numeric outputs."""
    return (
        filter_successful_scores(score_log)
        .selectExpr("score_id", *columns, *SCORE_NUMBERS)
        .distinct()
    )


def with_model_thresholds(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add `warning_threshold`, `critical_threshold` and `score_scale` of each row's model.

    Whatever the registry does not state takes its default. The join carries no hint: Spark
    broadcasts the registry once it has seen from the file size that it is small.
    """
    defaults = Thresholds()
    joined_df = df.join(registry.select("model_id", "thresholds"), "model_id", "left")
    return extend(
        joined_df,
        warning_threshold=finite_or("thresholds.warning", defaults.warning),
        critical_threshold=finite_or("thresholds.critical", defaults.critical),
        score_scale=finite_or("nullif(thresholds.std, 0D)", defaults.scale),
    ).drop("thresholds")


def classify_scores(scores: DataFrame, score: str = "anomaly_score") -> DataFrame:
    """Add levels, the recommended action and monitoring flags. Requires the threshold columns."""
    anomaly_expr = rules.anomaly_level(score, "warning_threshold", "critical_threshold")
    alert_expr = rules.alert_level("forecast", "failure_probability", "anomaly_level")
    return extend(
        extend(extend(scores, anomaly_level=anomaly_expr), alert_level=alert_expr),
        recommended_action=rules.recommended_action("alert_level"),
        is_anomaly="anomaly_level = 'high'",
        is_failure=rules.failure_expected("failure_probability"),
    )


def classify_score_log(
    score_log: DataFrame, registry: DataFrame, *columns: str
) -> DataFrame:
    """Deduplicate successful scores and classify them by model thresholds, keeping `columns`."""
    scores = deduplicate_scores(score_log, "model_id", *columns)
    return classify_scores(with_model_thresholds(scores, registry))


def filter_alerts(classified_df: DataFrame) -> DataFrame:
    """Return rows whose alert level is not NORMAL."""
    return classified_df.filter("alert_level <> 'NORMAL'")


def get_latest_alerts(alerts: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest `limit` alerts by descending ID, with their rank in `place`."""
    latest_df = alerts.orderBy("id", ascending=False).limit(limit)
    return latest_df.selectExpr(
        "bigint(row_number() OVER (ORDER BY id DESC)) AS place", "*"
    )


def _aggregate_by_stage(scores: DataFrame, /, **aggregates: str) -> DataFrame:
    known_stage_df = scores.filter(f"degradation IN {STAGES}")
    stages = [{"degradation": stage} for stage in STAGES]
    return aggregate(
        pad_empty_groups(known_stage_df, "degradation string", stages),
        ["degradation"],
        **aggregates,
    )


def distribution_by_stage(classified_df: DataFrame) -> DataFrame:
    """Compute score statistics and alert and anomaly level counts per degradation stage."""
    stat_funcs = {"mean": "avg", "min": "min", "max": "max", "std": "stddev_samp"}
    return _aggregate_by_stage(
        classified_df,
        samples="count(alert_level)",
        **{
            f"{col}_{stat}": f"{func}({col})"
            for col in SCORE_NUMBERS
            for stat, func in stat_funcs.items()
        },
        **{
            f"alert_{level.lower()}": f"count_if(alert_level = '{level}')"
            for level in rules.ALERT_LEVELS
        },
        **{
            f"anomaly_{level}": f"count_if(anomaly_level = '{level}')"
            for level in rules.ANOMALY_LEVELS
        },
    )


def threshold_sweep(
    scores: DataFrame,
    warning_thresholds: Sequence[int] = range(2, 9),
    critical_factor: float = 1.5,
) -> DataFrame:
    """Count alert levels per degradation stage for each candidate threshold in a single pass."""

    def build_trial_expr(warning: int) -> str:
        critical = double(warning * critical_factor)
        anomaly_expr = rules.anomaly_level("anomaly_score", double(warning), critical)
        alert_expr = rules.alert_level("forecast", "failure_probability", anomaly_expr)
        counts_sql = ", ".join(
            f"count_if(forecast IS NOT NULL AND {alert_expr} = '{level}') AS {level.lower()}_count"
            for level in rules.ALERT_LEVELS
        )
        return f"struct({warning} AS warning_threshold, {critical} AS critical_threshold, {counts_sql})"

    sweep_df = _aggregate_by_stage(
        scores, trials=f"array({', '.join(map(build_trial_expr, warning_thresholds))})"
    )
    count_columns = [f"{level.lower()}_count" for level in rules.ALERT_LEVELS]
    return sweep_df.selectExpr("degradation", "inline(trials)").select(
        "warning_threshold", "degradation", "critical_threshold", *count_columns
    )


def backtest(
    forecasts: DataFrame, registry: DataFrame, layout: SeriesLayout
) -> DataFrame:
    """Replay alert rules over full lifetimes; report counts and lead time per model and engine."""
    volatility_df = with_model_thresholds(
        rolling_volatility(forecasts, layout), registry
    )
    scores = project(volatility_df, "*", forecast="predicted_rul")
    classified_df = classify_scores(
        scores, score=f"volatility / score_scale + {TOLERANCE}"
    )
    critical_cycle = "if(alert_level = 'CRITICAL', cycle, NULL)"
    return aggregate(
        classified_df,
        ["model_id", "engine_id"],
        row_count="count(*)",
        warnings="count_if(alert_level = 'WARNING')",
        criticals="count_if(alert_level = 'CRITICAL')",
        early_alerts=f"count_if(alert_level <> 'NORMAL' AND actual_rul > {FAILURE_HORIZON})",
        first_critical_cycle=f"min({critical_cycle})",
        lead_cycles=f"min_by(actual_rul, {critical_cycle})",
    )
