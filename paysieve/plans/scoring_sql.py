"""DuckDB reference SQL used to test the queries in :mod:`paysieve.plans.scoring`.

Trees are traversed node by node and networks are evaluated unit by unit, directly from the model tables.
"""

from paysieve.plans.features_sql import (
    HISTORY_FEATURES,
    INPUT_LIST,
    ONLINE_SERVING_FEATURES,
    with_features,
)
from paysieve.plans.ingest_sql import DECODED_REQUESTS
from paysieve.schema import INPUTS


def tree_paths(features_sql: str, key_col: str, model_filter: str) -> str:
    """Build CTEs ending in ``path``, which lists the nodes each row visits in models matching ``model_filter``."""
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY {key_col})::INT AS item FROM ({features_sql})
    ), cells AS MATERIALIZED (
        SELECT item, unnest(range(1, {len(INPUTS) + 1}))::INT AS input_no, unnest([{INPUT_LIST}]) AS input FROM numbered
    ), nodes AS MATERIALIZED (
        SELECT *, list_position({list(INPUTS)}, feature_name) AS input_no FROM tree_nodes WHERE {model_filter}
    ), path AS (
        SELECT item, node_id FROM numbered, nodes WHERE node_depth = 0
        UNION ALL
        SELECT item, CASE WHEN coalesce(input <= threshold, missing_left) THEN left_id ELSE right_id END
        FROM (SELECT * FROM path JOIN nodes USING (node_id) WHERE NOT is_leaf) LEFT JOIN cells USING (item, input_no)
    )
    """


def with_tree_scores(
    features_sql: str, key_col: str, model_filter: str = "model_name = 'served'"
) -> str:
    """Build SQL that adds ``model_name``, ``margin``, ``probability`` and ``fraud_label`` per matching model."""
    return f"""
    {tree_paths(features_sql, key_col, model_filter)}
    SELECT * EXCLUDE (item), 1 / (1 + exp(-margin)) AS probability, (probability > 0.7)::INT AS fraud_label
    FROM numbered JOIN (
        SELECT item, model_name, fsum(node_value) AS margin
        FROM path JOIN nodes USING (node_id) WHERE is_leaf GROUP BY ALL
    ) USING (item)
    """


def network_outputs(
    features_sql: str, key_col: str, model_name: str, n_layers: int
) -> str:
    """Build SQL for the network's forward pass over rows with no missing features.

    The query returns the ``scaled`` inputs and the last layer's pre-activations (``sums``) and outputs (``signal``).
    """
    layer_ctes = f"""
    layer0 AS MATERIALIZED (
        SELECT {key_col}, list(([{INPUT_LIST}][input_no] - {model_name}_center) / {model_name}_spread ORDER BY input_no) AS signal
        FROM ({features_sql}), model_inputs GROUP BY ALL HAVING list_count(signal) = {len(INPUTS)}
    )"""
    for layer in range(1, n_layers + 1):
        layer_ctes += f""", layer{layer} AS (
            SELECT {key_col}, list_transform(units, lambda unit: unit[2]) AS sums,
                list_transform(sums, lambda z: CASE activation WHEN 'relu' THEN greatest(z, 0) WHEN 'tanh' THEN tanh(z)
                                               WHEN 'sigmoid' THEN 1 / (1 + exp(-z)) ELSE z END) AS signal
            FROM (
                SELECT {key_col}, activation,
                    list_sort(list((unit_no, bias + list_inner_product(weights, signal)))) AS units
                FROM layer{layer - 1}, (
                    SELECT unit_no, activation, bias::DOUBLE AS bias, weights::DOUBLE[] AS weights
                    FROM network_units WHERE model_name = '{model_name}' AND layer_no = {layer}
                ) GROUP BY ALL
            )
        )"""
    return f"""
    WITH {layer_ctes}
    SELECT last.*, layer0.signal AS scaled FROM layer{n_layers} AS last JOIN layer0 USING ({key_col})
    """


def with_reconstruction_errors(features_sql: str, key_col: str) -> str:
    """Build SQL that adds the autoencoder's squared reconstruction ``errors`` and their mean, ``score``."""
    return f"""
    WITH rows AS MATERIALIZED ({features_sql})
    SELECT rows.*, errors, list_avg(errors) AS score
    FROM rows LEFT JOIN (
        SELECT {key_col}, list_transform(list_zip(scaled, signal), lambda pair: pow(pair[1] - pair[2], 2)) AS errors
        FROM ({network_outputs("FROM rows", key_col, "autoencoder", 8)})
    ) USING ({key_col})
    """


HISTORY_TREE_SCORES = with_tree_scores(HISTORY_FEATURES, "tx_id", "true")

HISTORY_CLASSIFIER_OUTPUTS = network_outputs(HISTORY_FEATURES, "tx_id", "classifier", 3)

HISTORY_ERRORS = with_reconstruction_errors(HISTORY_FEATURES, "tx_id")

_ONLINE_SCORES = with_tree_scores(ONLINE_SERVING_FEATURES, "tx_uid")

_REQUEST_FEATURES = with_features(
    "(FROM requests WHERE status = 'ok')", "PARTITION BY request_id"
)

REQUEST_RESPONSES = f"""
WITH requests AS MATERIALIZED ({DECODED_REQUESTS})
SELECT request_id, requests.status, probability AS fraud_risk_score, fraud_label
FROM requests LEFT JOIN ({with_tree_scores(_REQUEST_FEATURES, "request_id")}) USING (request_id)
"""

LATEST_STORED_SCORE = f"""
SELECT tx_uid, tx_time, amount, probability AS fraud_risk_score, fraud_label
FROM ({_ONLINE_SCORES}) WHERE tx_time IS NOT NULL ORDER BY tx_time DESC, tx_uid LIMIT 1
"""

TREE_SCORES = f"SELECT tx_id, model_name, margin, probability, fraud_label FROM ({HISTORY_TREE_SCORES})"

NETWORK_SCORES = f"""
SELECT tx_id, signal[1] AS probability, (probability >= 0.5)::INT AS predicted
FROM card_transactions LEFT JOIN ({HISTORY_CLASSIFIER_OUTPUTS}) USING (tx_id)
"""

ANOMALY_SCORES = (
    f"SELECT tx_id, tx_class, score::FLOAT AS anomaly_score FROM ({HISTORY_ERRORS})"
)

_ONLINE_HISTORY_SCORES = with_tree_scores(
    with_features("online_tx", "ORDER BY tx_time NULLS LAST, tx_uid"), "tx_uid"
)

ONLINE_SERVING_AND_HISTORY_SCORES = f"""
SELECT tx_uid, alone.probability AS fraud_risk_score, alone.fraud_label,
    in_order.probability AS history_score, in_order.fraud_label AS history_label
FROM ({_ONLINE_SCORES}) AS alone JOIN ({_ONLINE_HISTORY_SCORES}) AS in_order USING (tx_uid)
"""

DAILY_TOP_RISKS = f"""
SELECT floor(tx_time / 86400)::BIGINT AS day_no,
    row_number() OVER (PARTITION BY day_no ORDER BY margin DESC, tx_uid)::INT AS risk_rank,
    tx_uid, amount, probability AS fraud_risk_score, fraud_label
FROM ({_ONLINE_SCORES}) WHERE tx_time IS NOT NULL QUALIFY risk_rank <= 20
"""

ALERT_REASONS = f"""
{tree_paths(f"FROM ({_ONLINE_SCORES}) WHERE fraud_label = 1", "tx_uid", "model_name = 'served'")},
edges AS (
    SELECT unnest([left_id, right_id]) AS node_id, input_no, node_value AS parent_value FROM nodes WHERE NOT is_leaf
), credits AS (
    SELECT item, edges.input_no, sum(node_value - parent_value) AS credit
    FROM path JOIN edges USING (node_id) JOIN nodes USING (node_id) GROUP BY ALL
)
SELECT tx_uid, row_number() OVER (PARTITION BY item ORDER BY coalesce(credit, 0) DESC, input_no)::INT AS reason_rank,
    feature_name, input AS feature_value, coalesce(credit, 0) AS contribution, probability AS fraud_risk_score
FROM numbered JOIN cells USING (item) JOIN model_inputs USING (input_no) LEFT JOIN credits USING (item, input_no)
QUALIFY reason_rank <= 3
"""
