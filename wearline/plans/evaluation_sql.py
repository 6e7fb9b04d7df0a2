"""DuckDB reference queries for `evaluation`."""

from wearline.plans.shared_sql import VALID_FORECASTS

_PROBABILITIES = """(SELECT DISTINCT *, failure_probability AS p, actual_rul <= 30 AS positive
    FROM holdout_predictions
    WHERE isfinite(failure_probability) AND failure_probability BETWEEN 0 AND 1)"""

REGRESSION_METRICS = f"""
SELECT model_id, count(*) AS row_count, avg((predicted_rul - actual_rul) ^ 2) AS mse,
    sqrt(mse) AS rmse, avg(abs(predicted_rul - actual_rul)) AS mae,
    if(var_pop(actual_rul) > 0, 1 - mse / var_pop(actual_rul), (mse = 0)::double) AS r2,
    sqrt(avg((ln(1 + greatest(predicted_rul, 0)) - ln(1 + greatest(actual_rul, 0))) ^ 2)) AS rmsle
FROM {VALID_FORECASTS} GROUP BY model_id"""

CLASSIFICATION_METRICS = f"""
SELECT model_id, count(*) FILTER (p >= 0.5 AND positive) AS tp,
    count(*) FILTER (p >= 0.5 AND NOT positive) AS fp,
    count(*) FILTER (p < 0.5 AND positive) AS fn, count(*) FILTER (p < 0.5 AND NOT positive) AS tn,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (fn / nullif(tp + fn, 0) + fp / nullif(fp + tn, 0)) / 2 AS mean_per_class_error,
    avg(-ln(greatest(1e-15, if(positive, p, 1 - p)))) AS log_loss
FROM {_PROBABILITIES} GROUP BY model_id"""

ROC_AUC = f"""
SELECT model_id, count(*) FILTER (positive) AS positives,
    count(*) FILTER (NOT positive) AS negatives,
    (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc_roc
FROM (SELECT *, rank() OVER (PARTITION BY model_id ORDER BY p)
          + (count(*) OVER (PARTITION BY model_id, p) - 1) / 2 AS mid_rank FROM {_PROBABILITIES})
GROUP BY model_id"""

PR_AUC = f"""
SELECT model_id, count(*) FILTER (positive) AS positives, count(DISTINCT p) AS cut_count,
    avg(precision_at_cut) FILTER (positive) AS auc_pr
FROM (SELECT *, avg(positive::int) OVER (PARTITION BY model_id ORDER BY p DESC) AS precision_at_cut
      FROM {_PROBABILITIES})
GROUP BY model_id"""

_SCORECARDS = f"""(SELECT * FROM (
        SELECT 'forecast' AS task, 'rmse' AS metric, model_id,
            sqrt(avg((predicted_rul - actual_rul) ^ 2)) AS value, round(value, 6) AS shortfall,
            avg(abs(predicted_rul - actual_rul)) AS mae,
            1 - value ^ 2 / nullif(var_pop(actual_rul), 0) AS r2
        FROM {VALID_FORECASTS} GROUP BY model_id
        UNION ALL
        SELECT 'failure', 'auc_roc', model_id, auc_roc, -round(auc_roc, 6), NULL, NULL
        FROM ({ROC_AUC}) WHERE auc_roc IS NOT NULL
    ) LEFT JOIN model_registry USING (model_id))"""

LEADERBOARDS = f"""
SELECT task, row_number() OVER (PARTITION BY task ORDER BY shortfall, model_id) AS place,
    model_id, model_name, metric, value
FROM {_SCORECARDS} QUALIFY place <= 10"""

BASELINE_VS_CHALLENGER = f"""
WITH picks AS (
    SELECT * FROM {_SCORECARDS}
    QUALIFY row_number() OVER (PARTITION BY task, model_role ORDER BY shortfall, model_id) = 1
), figures AS (
    SELECT task, model_role, model_id, unnest([metric, 'mae', 'r2', 'training_seconds']) AS name,
        unnest([value, mae, r2, training_seconds]) AS figure
    FROM picks
)
SELECT m.task, m.metric, b.model_id AS baseline_id, c.model_id AS challenger_id,
    b.figure AS baseline_value, c.figure AS challenger_value,
    CASE WHEN isfinite(b.figure) AND isfinite(c.figure) THEN if(CASE m.metric
        WHEN 'training_seconds' THEN round(c.figure, 6) <= round(b.figure, 6)
        WHEN 'r2' THEN round(c.figure, 6) > round(b.figure, 6)
        WHEN 'auc_roc' THEN round(c.figure, 6) > round(b.figure, 6)
        ELSE round(c.figure, 6) < round(b.figure, 6) END, 'challenger', 'baseline') END AS winner
FROM (VALUES ('forecast', 'rmse'), ('forecast', 'mae'), ('forecast', 'r2'),
        ('forecast', 'training_seconds'), ('failure', 'auc_roc'), ('failure', 'training_seconds')
    ) m(task, metric)
LEFT JOIN figures b ON b.task = m.task AND b.name = m.metric AND b.model_role = 'baseline'
LEFT JOIN figures c ON c.task = m.task AND c.name = m.metric AND c.model_role = 'challenger'"""
