"""DuckDB reference SQL used to test the queries in :mod:`paysieve.plans.diagnostics`."""

from paysieve.plans.features_sql import HISTORY_FEATURES, with_features
from paysieve.plans.ingest_sql import ACCEPTED_MESSAGES, FIELD_LIST, PRESENT_FIELDS
from paysieve.plans.runs_sql import CONFUSION_COUNTS_AND_RATES, ranking_metrics_sql
from paysieve.plans.scoring_sql import (
    HISTORY_CLASSIFIER_OUTPUTS,
    HISTORY_ERRORS,
    HISTORY_TREE_SCORES,
    tree_paths,
    with_tree_scores,
)
from paysieve.schema import DERIVED, FIELDS

_SERVING_MODE_FEATURES = with_features("card_transactions", "PARTITION BY tx_id")
_LABELLED_ERRORS = (
    f"FROM ({HISTORY_ERRORS}) WHERE tx_class IN (0, 1) AND score IS NOT NULL"
)

CLASSIFIER_COMPARISON = f"""
WITH network AS MATERIALIZED (
    FROM ({HISTORY_CLASSIFIER_OUTPUTS}) JOIN card_transactions USING (tx_id) WHERE tx_class IN (0, 1)
), scored AS MATERIALIZED (
    SELECT 'classifier' AS model_name, tx_class, sums[1] AS score, signal[1] >= 0.5 AS flagged FROM network
    UNION ALL
    SELECT model_name, tx_class, margin, CASE WHEN model_name = 'served' THEN margin ELSE probability END > 0.5
    FROM ({HISTORY_TREE_SCORES}) WHERE tx_id IN (SELECT tx_id FROM network)
)
SELECT * EXCLUDE (n_fraud, n_normal)
FROM (
    SELECT model_name, {CONFUSION_COUNTS_AND_RATES}
    FROM unnest(['served', 'challenger', 'classifier']) AS models(model_name) LEFT JOIN scored USING (model_name)
    GROUP BY model_name
) LEFT JOIN ({ranking_metrics_sql("scored", "model_name")}) USING (model_name)
"""


def _unpivot_derived_features(features_sql: str, value_col: str) -> str:
    return f"""(
        SELECT tx_id, unnest({list(DERIVED)}) AS feature_name, unnest([{", ".join(DERIVED)}]) AS {value_col}
        FROM ({features_sql})
    )"""


FEATURE_SKEW = f"""
SELECT feature_name, count(training) AS n_compared, count(*) FILTER (abs(training - serving) > 1e-6) AS n_different,
    avg(training) AS training_mean, avg(serving) AS serving_mean, avg(abs(training - serving)) AS mean_abs_diff
FROM unnest({list(DERIVED)}) AS features(feature_name) LEFT JOIN (
    FROM {_unpivot_derived_features(HISTORY_FEATURES, "training")} JOIN {_unpivot_derived_features(_SERVING_MODE_FEATURES, "serving")}
    USING (tx_id, feature_name) WHERE training IS NOT NULL AND serving IS NOT NULL
) USING (feature_name) GROUP BY feature_name
"""

LABEL_SKEW = f"""
SELECT alone.tx_class, in_order.fraud_label AS history_label, alone.fraud_label AS serving_label, count(*) AS n_rows,
    avg(in_order.probability) AS mean_history_score, avg(alone.probability) AS mean_serving_score,
    coalesce(sum(alone.amount), 0) AS amount_sum
FROM ({with_tree_scores(HISTORY_FEATURES, "tx_id")}) AS in_order
JOIN ({with_tree_scores(_SERVING_MODE_FEATURES, "tx_id")}) AS alone USING (tx_id)
WHERE alone.tx_class IN (0, 1) GROUP BY ALL
"""

LOSS_BY_TREE = f"""
{tree_paths(f"FROM ({HISTORY_FEATURES}) WHERE tx_class IN (0, 1)", "tx_id", "true")}
SELECT model_name, tree_no, avg(ln(1 + exp(margin)) - tx_class * margin) AS log_loss,
    count(*) FILTER (tx_class = 1 AND margin > 0.5) AS true_positives,
    count(*) FILTER (tx_class = 0 AND margin > 0.5) AS false_positives
FROM (SELECT DISTINCT model_name, tree_no FROM nodes) LEFT JOIN (
    SELECT model_name, tree_no, tx_class,
        sum(node_value) OVER (PARTITION BY item, model_name ORDER BY tree_no) AS margin
    FROM path JOIN nodes USING (node_id) JOIN numbered USING (item) WHERE is_leaf
) USING (model_name, tree_no) GROUP BY ALL
"""

TOP_ANOMALIES = f"""
SELECT tx_id, tx_class, score AS anomaly_score, feature_name AS worst_feature,
    list_max(errors) / nullif(list_sum(errors), 0) AS worst_share
FROM ({HISTORY_ERRORS}) JOIN model_inputs ON input_no = list_position(errors, list_max(errors))
WHERE row_no > 299 ORDER BY score DESC, tx_id LIMIT 100
"""

ANOMALY_SEPARATION = f"""
WITH scored AS MATERIALIZED (SELECT 1 AS everything, tx_class, score {_LABELLED_ERRORS})
SELECT by_class.*, roc_auc, pr_auc
FROM (
    SELECT count(*) FILTER (tx_class = 0) AS n_normal, count(*) FILTER (tx_class = 1) AS n_fraud,
        avg(score) FILTER (tx_class = 0) AS normal_mean, avg(score) FILTER (tx_class = 1) AS fraud_mean,
        median(score) FILTER (tx_class = 0) AS normal_median, median(score) FILTER (tx_class = 1) AS fraud_median
    FROM scored
) AS by_class LEFT JOIN ({ranking_metrics_sql("scored", "everything")}) ON true
"""

ERROR_BY_INPUT = f"""
SELECT tx_class, feature_name, count(*) AS n_rows, avg(errors[input_no]) AS mean_squared_error,
    mean_squared_error / nullif(sum(mean_squared_error) OVER (PARTITION BY tx_class), 0) AS error_share
FROM ({_LABELLED_ERRORS}), model_inputs GROUP BY tx_class, feature_name
"""


def _unpivot_fields(relation: str) -> str:
    return f"SELECT unnest({list(FIELDS)}) AS field_name, unnest([{FIELD_LIST}]) AS value FROM {relation}"


FIELD_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, field_name, count(found.field_name) - count(value) AS n_null,
        count(*) FILTER (isnan(value)) AS n_nan, count(*) FILTER (isinf(value)) AS n_infinite,
        count(*) FILTER (isfinite(value)) AS n_present,
        min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value,
        avg(value) FILTER (isfinite(value)) AS mean_value, stddev_pop(value) FILTER (isfinite(value)) AS std_value
    FROM unnest({list(FIELDS)}) AS fields(field_name) LEFT JOIN ({_unpivot_fields(table)}) AS found USING (field_name)
    GROUP BY field_name
    """ for table in ("card_transactions", "online_tx"))

HOURLY_FRAUD_PROFILE = f"""
SELECT coalesce((floor(tx_time / 3600) % 24 + 24) % 24, -1)::INT AS hour, (hour BETWEEN 0 AND 5)::BIGINT AS is_night,
    count(*) AS n_rows, count(*) FILTER (tx_class IN (0, 1)) AS n_labelled, count(*) FILTER (tx_class = 1) AS n_fraud,
    n_fraud / nullif(n_labelled, 0) AS fraud_rate, coalesce(sum(amount), 0) AS amount_sum,
    coalesce(sum(amount) FILTER (tx_class = 1), 0) AS fraud_amount, median(amount) AS median_amount
FROM (SELECT tx_class, {PRESENT_FIELDS} FROM card_transactions) GROUP BY hour
"""

FIELD_DRIFT = f"""
WITH sides AS (
    SELECT *, 0 AS live FROM ({_unpivot_fields("card_transactions")}) WHERE isfinite(value)
    UNION ALL
    SELECT *, 1 FROM ({_unpivot_fields(f"({ACCEPTED_MESSAGES})")}) WHERE isfinite(value)
), gaps AS (
    SELECT *, sum(1 - live) OVER rising / nullif(sum(1 - live) OVER field, 0)
            - sum(live) OVER rising / nullif(sum(live) OVER field, 0) AS gap
    FROM sides WINDOW field AS (PARTITION BY field_name), rising AS (PARTITION BY field_name ORDER BY value)
)
SELECT field_name, count(*) FILTER (live = 0) AS n_history, count(*) FILTER (live = 1) AS n_live,
    avg(value) FILTER (live = 0) AS history_mean, avg(value) FILTER (live = 1) AS live_mean,
    max(abs(gap)) AS ks_distance
FROM unnest({list(FIELDS[1:])}) AS fields(field_name) LEFT JOIN gaps USING (field_name) GROUP BY field_name
"""
