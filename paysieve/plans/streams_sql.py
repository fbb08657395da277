"""Batch DuckDB reference queries used to test the final output of :mod:`paysieve.plans.streams`."""

from paysieve.plans.features_sql import with_features
from paysieve.plans.ingest_sql import ACCEPTED_MESSAGES, FIELD_LIST, VALIDATED_MESSAGES
from paysieve.plans.scoring_sql import with_reconstruction_errors, with_tree_scores
from paysieve.schema import DERIVED

_POSITION = "msg_partition, msg_offset"
_SERVING_FEATURES = with_features(f"({ACCEPTED_MESSAGES})", f"PARTITION BY {_POSITION}")
_PARTITION_HISTORY_FEATURES = with_features(
    f"({ACCEPTED_MESSAGES})", "PARTITION BY msg_partition ORDER BY msg_offset"
)
_SCORES = with_tree_scores(_SERVING_FEATURES, _POSITION)

_DIGEST = "md5('transactions/' || msg_partition || '/' || msg_offset)"
_UID = f"""concat_ws(
    '-', {_DIGEST}[1:8], {_DIGEST}[9:12], '3' || {_DIGEST}[14:16], '8' || {_DIGEST}[18:20], {_DIGEST}[21:]
)"""

STORED_WITH_SCORES = f"""
SELECT {_POSITION}, {_UID} AS tx_uid, {FIELD_LIST}, round(probability, 4) AS fraud_risk_score, fraud_label
FROM ({_SCORES})
"""

DATABASE_ROWS_WITH_LATEST_SCORE = f"""
SELECT {_POSITION}, {_UID} AS tx_uid, {FIELD_LIST},
    CASE WHEN tx_time IS NOT NULL AND row_number() OVER (ORDER BY tx_time DESC NULLS LAST, {_UID}) = 1
         THEN probability END AS latest_score
FROM ({_SCORES})
"""

PUBLISHED_HISTORY_SCORES = f"""
SELECT tx_id, round(probability, 4) AS fraud_risk_score, fraud_label
FROM ({with_tree_scores(with_features("card_transactions", "PARTITION BY tx_id"), "tx_id")})
"""

STORED_OR_QUARANTINED = f"""
SELECT {_POSITION}, status, CASE WHEN status = 'ok' THEN {_UID} END AS tx_uid, tx_time, amount FROM ({VALIDATED_MESSAGES})
"""

SCORES_ACROSS_MODEL_SWITCH = f"""
SELECT {_POSITION}, model_name, round(probability, 4) AS fraud_risk_score, fraud_label
FROM ({with_tree_scores(_SERVING_FEATURES, _POSITION, "true")})
WHERE model_name = CASE
    WHEN floor(epoch(received_at) / 86400) = (SELECT floor(min(epoch(received_at)) / 86400) FROM tx_messages)
    THEN 'served' ELSE 'challenger' END
"""

DEDUPLICATED_TRANSACTIONS = f"""
SELECT {_POSITION}, tx_time, amount FROM ({ACCEPTED_MESSAGES})
QUALIFY row_number() OVER (PARTITION BY {FIELD_LIST} ORDER BY received_at, {_POSITION}) = 1
"""

LATEST_LIVE_SCORE = f"""
SELECT {_POSITION}, tx_time, amount, probability AS fraud_risk_score, fraud_label
FROM ({_SCORES}) WHERE tx_time IS NOT NULL ORDER BY tx_time DESC, {_POSITION} LIMIT 1
"""

HOURLY_ALERTS = f"""
SELECT (3600 * floor(tx_time / 3600))::BIGINT AS hour_start, count(*) AS n_messages,
    sum(fraud_label)::BIGINT AS n_alerts, coalesce(sum(amount), 0) AS amount_sum,
    coalesce(sum(amount) FILTER (fraud_label = 1), 0) AS alert_amount,
    avg(probability) AS mean_score, max(probability) AS max_score
FROM ({_SCORES}) WHERE tx_time IS NOT NULL GROUP BY hour_start
"""

SLIDING_VOLUME = f"""
SELECT (60 * (floor(tx_time / 60) - back))::BIGINT AS window_start, count(*) AS n_messages, count(amount) AS n_amounts,
    coalesce(sum(amount), 0) AS amount_sum, max(amount) AS max_amount
FROM ({ACCEPTED_MESSAGES}), range(5) AS slides(back) WHERE tx_time IS NOT NULL GROUP BY window_start
"""

STREAM_HEALTH = f"""
SELECT msg_partition, hour_start, sum(deliveries)::BIGINT AS n_deliveries, count(*) AS n_messages,
    count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status = 'bad_json') AS n_bad_json,
    count(*) FILTER (status = 'bad_keys') AS n_bad_keys, count(*) FILTER (status = 'bad_value') AS n_bad_value,
    count(*) FILTER (tx_time < hour_start) AS n_late
FROM (SELECT *, (3600 * floor(epoch(received_at) / 3600))::BIGINT AS hour_start FROM ({VALIDATED_MESSAGES}))
JOIN (SELECT {_POSITION}, count(*) AS deliveries FROM tx_messages GROUP BY ALL) USING ({_POSITION})
GROUP BY ALL
"""

SCORES_WITH_PARTITION_HISTORY = f"""
SELECT {_POSITION}, {", ".join(DERIVED)}, probability AS fraud_risk_score, fraud_label
FROM ({with_tree_scores(_PARTITION_HISTORY_FEATURES, _POSITION)})
"""

LIVE_ANOMALY_SCORES = f"""
SELECT {_POSITION}, score::FLOAT AS anomaly_score, row_no > 299 AS warmed_up
FROM ({with_reconstruction_errors(_PARTITION_HISTORY_FEATURES, _POSITION)})
"""
