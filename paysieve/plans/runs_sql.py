"""DuckDB reference SQL used to test the queries in :mod:`paysieve.plans.runs`."""

_VALID_SCORES = "(FROM run_scores WHERE tx_class IN (0, 1) AND isfinite(score))"

_PREDICTIONS = f"""(
    SELECT *, score > 0.5 OR (model_kind = 'network' AND score = 0.5) AS flagged,
        CASE WHEN model_kind = 'boosted_large' THEN 1 / (1 + exp(-score)) ELSE score END AS p
    FROM {_VALID_SCORES} JOIN training_runs USING (run_id)
)"""

CONFUSION_COUNTS = """
    count(*) FILTER (tx_class = 0 AND NOT flagged) AS true_negatives,
    count(*) FILTER (tx_class = 0 AND flagged) AS false_positives,
    count(*) FILTER (tx_class = 1 AND NOT flagged) AS false_negatives,
    count(*) FILTER (tx_class = 1 AND flagged) AS true_positives"""

CONFUSION_COUNTS_AND_RATES = f"""{CONFUSION_COUNTS},
    true_positives / (true_positives + false_negatives + 1e-9) AS recall,
    true_positives / (true_positives + false_positives + 1e-9) AS "precision",
    5 * "precision" * recall / (4 * "precision" + recall + 1e-9) AS fbeta_score,
    false_positives / (false_positives + true_negatives + 1e-9) AS false_positive_rate,
    false_negatives / (false_negatives + true_positives + 1e-9) AS false_negative_rate"""


def ranking_metrics_sql(relation: str, group_col: str) -> str:
    """Build SQL for ROC AUC (rank-sum formula) and average precision (mean of the precision at each fraud row)."""
    return f"""
    SELECT {group_col}, count(*) FILTER (tx_class = 1) AS n_fraud, count(*) FILTER (tx_class = 0) AS n_normal,
        (sum(mid_rank) FILTER (tx_class = 1) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_normal, 0) AS roc_auc,
        avg(precision_here) FILTER (tx_class = 1) AS pr_auc
    FROM (
        SELECT {group_col}, tx_class,
            (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
            avg(tx_class) OVER (PARTITION BY {group_col} ORDER BY score DESC) AS precision_here
        FROM {relation} WINDOW rising AS (PARTITION BY {group_col} ORDER BY score)
    ) GROUP BY {group_col}
    """


RANKING_METRICS = ranking_metrics_sql(_VALID_SCORES, "run_id")

METRICS_REPORT = f"""
WITH wide AS (
    SELECT run_id, COLUMNS(* EXCLUDE (run_id, n_fraud, n_normal))::DOUBLE
    FROM (SELECT run_id, {CONFUSION_COUNTS_AND_RATES} FROM {_PREDICTIONS} GROUP BY run_id) JOIN ({RANKING_METRICS}) USING (run_id)
)
SELECT run_id, run_name, CASE WHEN log_prefix != '' THEN log_prefix || '_' || name ELSE name END AS metric,
    metric_value, CASE WHEN log_prefix != '' THEN log_prefix ELSE 'final' END AS metrics_logged
FROM (FROM wide UNPIVOT INCLUDE NULLS (metric_value FOR name IN (COLUMNS(* EXCLUDE (run_id)))))
JOIN training_runs USING (run_id)
"""

RULE_COMPARISON = f"""
SELECT run_id, rule_name, {CONFUSION_COUNTS_AND_RATES}
FROM (
    SELECT run_id, rule_name, tx_class,
        CASE WHEN model_kind = 'boosted_large' THEN on_margin ELSE on_probability END AS bound,
        score > bound OR (rule_name = 'from_half' AND score = bound) AS flagged
    FROM {_PREDICTIONS}, (VALUES
        ('serving', 0.7, ln(7 / 3)), ('above_half', 0.5, 0), ('from_half', 0.5, 0),
        ('margin_half', 1 / (1 + exp(-0.5)), 0.5)
    ) AS rules(rule_name, on_probability, on_margin)
) GROUP BY run_id, rule_name
"""

CROSS_ENTROPY = f"""
SELECT run_id, count(*) AS n_rows, avg(loss) AS log_loss, count(*) FILTER (loss = 100) AS n_clamped
FROM (
    SELECT run_id,
        CASE WHEN tx_class = 1 THEN p WHEN model_kind = 'boosted_large' THEN 1 / (1 + exp(score)) ELSE 1 - p END AS hit,
        CASE WHEN hit <= exp(-100) THEN 100 ELSE -ln(hit) END AS loss
    FROM {_PREDICTIONS} WHERE p BETWEEN 0 AND 1
) GROUP BY run_id
"""

EPOCH_LOSSES = """
SELECT run_id, epoch_no, CASE WHEN model_kind = 'autoencoder' THEN 'train_mse' ELSE 'train_loss' END AS metric,
    count(*) AS n_batches, sum(batch_rows)::BIGINT AS n_rows,
    CASE WHEN bool_and(coalesce(isfinite(loss), false)) THEN avg(loss) END AS mean_loss
FROM (SELECT DISTINCT * FROM batch_losses) LEFT JOIN training_runs USING (run_id) GROUP BY ALL
"""

PRECISION_RECALL_CURVE = f"""
SELECT DISTINCT run_id, score + 0 AS threshold,
    sum(tx_class) OVER falling::BIGINT AS true_positives, sum(1 - tx_class) OVER falling::BIGINT AS false_positives,
    true_positives / count(*) OVER falling AS "precision",
    true_positives / nullif(sum(tx_class) OVER run, 0) AS recall,
    false_positives / nullif(sum(1 - tx_class) OVER run, 0) AS false_positive_rate
FROM {_VALID_SCORES} WINDOW run AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY score DESC)
"""

BEST_F2_THRESHOLD = f"""
SELECT run_id, threshold, true_positives, false_positives, n_fraud - true_positives AS false_negatives,
    "precision", recall,
    5 * true_positives / (5 * true_positives + 4 * false_negatives + false_positives) AS fbeta_score
FROM ({PRECISION_RECALL_CURVE}) JOIN ({RANKING_METRICS}) USING (run_id) WHERE n_fraud > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fbeta_score DESC, threshold DESC) = 1
"""

LEADERBOARD = f"""
SELECT run_id, run_name, model_kind, coalesce(n_fraud + n_normal, 0) AS n_scored, roc_auc, pr_auc,
    epoch_no AS last_epoch, mean_loss AS last_loss,
    CASE WHEN roc_auc IS NOT NULL
         THEN row_number() OVER (ORDER BY roc_auc IS NULL, round(pr_auc, 6) DESC, run_id) END::INT AS run_rank
FROM training_runs LEFT JOIN ({RANKING_METRICS}) USING (run_id)
LEFT JOIN (FROM ({EPOCH_LOSSES}) QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY run_id)) USING (run_id)
"""

ERRORS_BY_HOUR = f"""
SELECT run_id, CASE WHEN isfinite(tx_time) THEN (floor(tx_time / 3600) % 24 + 24) % 24 ELSE -1 END::INT AS hour,
    {CONFUSION_COUNTS},
    coalesce(sum(amount) FILTER (isfinite(amount) AND tx_class = 1 AND flagged), 0) AS caught_amount,
    coalesce(sum(amount) FILTER (isfinite(amount) AND tx_class = 1 AND NOT flagged), 0) AS missed_amount,
    coalesce(sum(amount) FILTER (isfinite(amount) AND tx_class = 0 AND flagged), 0) AS blocked_amount
FROM {_PREDICTIONS} LEFT JOIN (SELECT tx_id, tx_time, amount FROM card_transactions) USING (tx_id) GROUP BY ALL
"""

RELIABILITY_BANDS = f"""
SELECT run_id, least(floor(10 * p), 9)::INT AS band_no, count(*) AS n_rows, sum(tx_class)::BIGINT AS n_fraud,
    avg(p) AS mean_probability, n_fraud / n_rows AS fraud_rate
FROM {_PREDICTIONS} WHERE p BETWEEN 0 AND 1 GROUP BY run_id, band_no
"""
