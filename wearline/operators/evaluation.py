"""Evaluation metrics for RUL forecasts and failure probabilities, and model comparisons.

The metrics take rows with `actual_rul` and `predicted_rul` or `failure_probability`, and return one
row per group of `keys`, or a single row if there are no keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.config import FAILURE_HORIZON
from wearline.frames import aggregate, extend, pad_empty_groups, project
from wearline.functions.numbers import all_finite, double, safe_divide
from wearline.operators.series import SeriesLayout

DECISION_CUT = 0.5

# The ranking metric for each task, and the metrics for which higher is better.
RANKING_METRIC = {"forecast": "rmse", "failure": "auc_roc"}
HIGHER_IS_BETTER = ("r2", "auc_roc")
COMPARED_METRICS = {
    "forecast": ("rmse", "mae", "r2", "training_seconds"),
    "failure": ("auc_roc", "training_seconds"),
}

_POSITIVE = f"(actual_rul <= {FAILURE_HORIZON})"
_ERROR = "(predicted_rul - actual_rul)"
_MSE = f"avg({_ERROR} * {_ERROR})"
_ERROR_METRICS = {
    "mse": _MSE,
    "rmse": f"sqrt({_MSE})",
    "mae": f"avg(abs({_ERROR}))",
    "r2": f"if(min(actual_rul) < max(actual_rul), 1 - {_MSE} / var_pop(actual_rul), NULL)",
}


def predicted_class(probability: str) -> str:
    return f"int({probability} >= {double(DECISION_CUT)})"


def clean_probabilities(predictions: DataFrame) -> DataFrame:
    """Return each model's deduplicated probabilities in [0, 1], with their labels."""
    columns = ["model_id", "engine_id", "cycle", "actual_rul", "failure_probability"]
    valid_df = predictions.filter("failure_probability BETWEEN 0D AND 1D")
    return valid_df.selectExpr(*columns).distinct()


def regression_metrics(forecasts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute MSE, RMSE, MAE, RMSLE and R-squared. For a constant label, R-squared is 1 or 0."""
    log_error = "log1p(greatest(predicted_rul, 0)) - log1p(greatest(actual_rul, 0))"
    metrics = _ERROR_METRICS | {
        "r2": f"coalesce({_ERROR_METRICS['r2']}, double({_MSE} = 0))"
    }
    return aggregate(
        forecasts,
        keys,
        row_count="count(*)",
        **metrics,
        rmsle=f"sqrt(avg(pow({log_error}, 2)))",
    )


def classification_metrics(
    probabilities: DataFrame, keys: Sequence[str] = (), positive: str = _POSITIVE
) -> DataFrame:
    """Compute the confusion matrix at the decision threshold, its derived metrics and log loss."""
    predicted_positive = f"({predicted_class('failure_probability')} = 1)"
    likelihood = f"if({positive}, failure_probability, 1 - failure_probability)"
    counts = aggregate(
        probabilities,
        keys,
        tp=f"count_if({predicted_positive} AND {positive})",
        fp=f"count_if({predicted_positive} AND NOT {positive})",
        fn=f"count_if(NOT {predicted_positive} AND {positive})",
        tn=f"count_if(NOT {predicted_positive} AND NOT {positive})",
        log_loss=f"avg(-ln(greatest(1e-15, {likelihood})))",
    )
    return project(
        counts,
        *keys,
        "tp",
        "fp",
        "fn",
        "tn",
        precision=safe_divide("tp", "tp + fp"),
        recall=safe_divide("tp", "tp + fn"),
        f1=safe_divide("2 * tp", "2 * tp + fp + fn"),
        mean_per_class_error="(try_divide(fn, tp + fn) + try_divide(fp, fp + tn)) / 2",
        log_loss="log_loss",
    )


def probability_layout(
    probabilities: DataFrame, keys: Sequence[str] = ()
) -> SeriesLayout:
    return SeriesLayout.fit(probabilities, keys, ["failure_probability"])


def compute_auc(
    probabilities: DataFrame, layout: SeriesLayout, positive: str = _POSITIVE
) -> DataFrame:
    """Compute exact ROC AUC and precision-recall AUC for each series of `probability_layout`.

    Rows are aggregated by distinct probability, and cumulative sums over those groups avoid a
    pairwise comparison. An AUC is null if a class that it requires is absent.
    """
    threshold_counts = aggregate(
        probabilities,
        [*layout.keys, "failure_probability"],
        hits=f"count_if({positive})",
        misses=f"count_if(NOT {positive})",
    )
    cumulative = layout.with_running_sums(
        threshold_counts, hits_so_far="hits", misses_so_far="misses"
    )
    true_positives = "(hits_so_far_total - hits_so_far + hits)"
    false_positives = "(misses_so_far_total - misses_so_far + misses)"
    precision = f"({true_positives} / ({true_positives} + {false_positives}))"
    concordant_pairs = "sum(hits * (misses_so_far - misses / 2))"
    return aggregate(
        cumulative,
        layout.keys,
        positives="sum(hits)",
        negatives="sum(misses)",
        cut_count="count(*)",
        auc_roc=f"try_divide({concordant_pairs}, double(sum(hits)) * sum(misses))",
        auc_pr=f"try_divide(sum(hits * {precision}), sum(hits))",
    )


def estimate_roc_auc(
    probabilities: DataFrame,
    keys: Sequence[str] = (),
    num_quantiles: int = 500,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate ROC AUC in one pass, with an error of at most `1 / num_quantiles + 2 / accuracy`.

    Each class is summarised by evenly spaced quantiles, which adapt to skewed probability
    distributions. The exact AUC is then computed from the two summaries.
    """
    fractions = f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"

    def quantiles_expr(class_filter: str) -> str:
        class_probability = f"if({class_filter}, failure_probability, NULL)"
        return f"percentile_approx({class_probability}, {fractions}, {accuracy})"

    def to_structs(summary: str, rul: int) -> str:
        row = f"struct({rul} AS actual_rul, p AS failure_probability)"
        return f"transform(coalesce({summary}, array()), p -> {row})"

    summaries = aggregate(
        probabilities,
        keys,
        _positives=f"count_if({_POSITIVE})",
        _negatives=f"count_if(NOT {_POSITIVE})",
        failing=quantiles_expr(_POSITIVE),
        sound=quantiles_expr(f"NOT {_POSITIVE}"),
    )
    group_keys = (*keys, "_positives", "_negatives")
    structs = f"concat({to_structs('failing', 0)}, {to_structs('sound', FAILURE_HORIZON + 1)})"
    quantiles_df = summaries.selectExpr(*group_keys, f"inline({structs})")
    auc_df = compute_auc(
        quantiles_df, SeriesLayout(group_keys, ("failure_probability",))
    )
    return auc_df.selectExpr(
        *keys, "_positives AS positives", "_negatives AS negatives", "auc_roc"
    )


def model_scorecards(
    forecasts: DataFrame, auc_df: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return one row per task and rankable model, with `metric`, `value` and a `metrics` map."""
    errors = extend(
        aggregate(forecasts, ["model_id"], **_ERROR_METRICS), task="'forecast'"
    )
    metrics_df = errors.unionByName(
        project(auc_df, "model_id", "auc_roc", task="'failure'"),
        allowMissingColumns=True,
    )
    metric_names = sorted(
        {name for names in COMPARED_METRICS.values() for name in names}
    )
    ranking_cases = " ".join(
        f"WHEN '{task}' THEN '{name}'" for task, name in RANKING_METRIC.items()
    )
    scorecards = project(
        metrics_df.join(registry, "model_id", "left"),
        "task",
        "model_id",
        "model_name",
        "model_role",
        metric=f"CASE task {ranking_cases} END",
        metrics=f"map({', '.join(f'{name!r}, {name}' for name in metric_names)})",
    )
    return extend(scorecards, value="metrics[metric]").filter("value IS NOT NULL")


def _ranking_score(value: str) -> str:
    """Return SQL that rounds a `metric` value to six decimals and signs it so higher is better."""
    return f"round({value}, 6) * if(metric IN {HIGHER_IS_BETTER}, 1, -1)"


def leaderboards(scorecards: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` models for each task, breaking ties by the lower `model_id`."""
    window = f"PARTITION BY task ORDER BY {_ranking_score('value')} DESC, model_id"
    top_df = extend(scorecards, _place=f"row_number() OVER ({window})").filter(
        f"_place <= {top_n}"
    )
    return top_df.selectExpr(
        "task", "bigint(_place) AS place", "model_id", "model_name", "metric", "value"
    )


def compare_roles(scorecards: DataFrame) -> DataFrame:
    """Compare each task's best baseline and best challenger on each metric.

    A challenger must be strictly better to win, except on training time, where it wins a tie.
    """
    sort_key = f"struct({_ranking_score('value')} * -1, model_id)"
    best_by_role = aggregate(
        pad_empty_groups(
            scorecards, "task string", [{"task": task} for task in COMPARED_METRICS]
        ),
        ["task"],
        **{
            role: f"min_by((model_id, metrics), if(model_role = '{role}', {sort_key}, NULL))"
            for role in ("baseline", "challenger")
        },
    )
    metric_cases = " ".join(
        f"WHEN '{task}' THEN array{names}" for task, names in COMPARED_METRICS.items()
    )
    comparison_df = project(
        extend(best_by_role, metric=f"explode(CASE task {metric_cases} END)"),
        "task",
        "metric",
        baseline_id="baseline.model_id",
        challenger_id="challenger.model_id",
        baseline_value="baseline.metrics[metric]",
        challenger_value="challenger.metrics[metric]",
    )
    margin = (
        f"{_ranking_score('challenger_value')} - {_ranking_score('baseline_value')}"
    )
    return extend(
        comparison_df,
        winner=f"""CASE
            WHEN {all_finite(["baseline_value", "challenger_value"])} IS NOT TRUE THEN NULL
            WHEN {margin} > 0 OR {margin} = 0 AND metric = 'training_seconds' THEN 'challenger'
            ELSE 'baseline' END""",
    )
