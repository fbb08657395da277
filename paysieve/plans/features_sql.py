"""What the queries in :mod:`paysieve.plans.features` return, stated in plain DuckDB SQL for the tests.

The windows here are single global ones, so they check the block-wise windows independently.
"""

from collections.abc import Sequence

from paysieve.plans.ingest_sql import (
    FIELD_LIST,
    ONLINE_TABLE_AFTER_INSERTS,
    PRESENT_FIELDS,
    PARSED_LINES,
)
from paysieve.schema import COMPONENTS, DERIVED, INPUTS

INPUT_LIST = ", ".join(INPUTS)


def with_features(rows: str, ordering: str) -> str:
    """``rows`` with the 14 derived features and ``row_no`` under the window clause ``ordering``."""
    spreads = ", ".join(
        f"CASE WHEN count({name}) OVER w5 = 5 THEN stddev_samp({name}) OVER w5 END"
        for name in COMPONENTS
    )
    frames = ", ".join(
        f"w{size} AS ({ordering} ROWS {size - 1} PRECEDING)"
        for size in (5, 30, 60, 300)
    )

    def count(size: int) -> str:
        return f"CASE WHEN count(*) OVER w{size} = {size} THEN count(amount) OVER w{size} ELSE 0 END::DOUBLE"

    def total(size: int) -> str:
        return f"CASE WHEN count(amount) OVER w{size} = {size} THEN sum(amount) OVER w{size} ELSE 0 END"

    return f"""
    SELECT *, amount - amt_mean_5 AS amt_dev, (amount - amt_mean_5) / (amt_std_5 + 1e-6) AS amt_zscore,
        coalesce(hour <= 5, false)::BIGINT AS is_night
    FROM (
        SELECT *, row_number() OVER ({ordering}) AS row_no,
            (floor(tx_time / 3600) % 24 + 24) % 24 AS hour,
            ln(1 + CASE WHEN amount < 0 THEN 0 ELSE amount END) AS amount_log,
            coalesce(tx_time - lag(tx_time) OVER ({ordering}), 0) AS delta_t,
            {count(30)} AS tx_count_30s, {count(60)} AS tx_count_1min, {count(300)} AS tx_count_5min,
            {total(60)} AS amt_sum_1min, {total(300)} AS amt_sum_5min,
            CASE WHEN count(amount) OVER w5 = 5 AND min(amount) OVER w5 < max(amount) OVER w5
                 THEN avg(amount) OVER w5 ELSE amount END AS amt_mean_5,
            CASE WHEN count(amount) OVER w5 = 5 THEN stddev_samp(amount) OVER w5 ELSE 0 END AS amt_std_5,
            coalesce(list_avg([{spreads}]), 0) AS v_std_5
        FROM (SELECT * REPLACE ({PRESENT_FIELDS}) FROM {rows})
        WINDOW {frames}
    )
    """


HISTORY_FEATURES = with_features(
    "card_transactions", "ORDER BY tx_time NULLS LAST, tx_id"
)

ONLINE_SERVING_FEATURES = with_features("online_tx", "PARTITION BY tx_uid")

FEATURE_TABLE = f"SELECT tx_id, tx_class, {INPUT_LIST} FROM ({HISTORY_FEATURES})"

_VALID_EXPORT_ROWS = f"(SELECT line_id AS tx_id, tx_class, {FIELD_LIST} FROM ({PARSED_LINES}) WHERE status = 'ok')"

EXPORT_FEATURE_TABLE = f"""
SELECT tx_id, tx_class, {INPUT_LIST} FROM ({with_features(_VALID_EXPORT_ROWS, "ORDER BY tx_time NULLS LAST, tx_id")})
"""

SERVING_FEATURES = f"SELECT tx_uid, {INPUT_LIST} FROM ({ONLINE_SERVING_FEATURES})"

TIME_ORDER = f"SELECT tx_id, tx_time, row_no FROM ({HISTORY_FEATURES})"

TIME_RANGE_WINDOWS = f"""
WITH cleaned AS (SELECT tx_id, {PRESENT_FIELDS} FROM card_transactions),
spans AS (
    SELECT moment AS tx_time,
        count(amount) FILTER (cleaned.tx_time > moment - 30) AS count_30s,
        count(amount) FILTER (cleaned.tx_time > moment - 60) AS count_60s,
        count(amount) AS count_300s,
        coalesce(sum(amount) FILTER (cleaned.tx_time > moment - 60), 0) AS sum_60s,
        coalesce(sum(amount), 0) AS sum_300s
    FROM (SELECT DISTINCT tx_time AS moment FROM cleaned)
    JOIN cleaned ON cleaned.tx_time > moment - 300 AND cleaned.tx_time <= moment
    GROUP BY moment
)
SELECT tx_id, spans.* EXCLUDE (tx_time) FROM cleaned LEFT JOIN spans USING (tx_time)
"""

MERGED_ONLINE_FEATURES = f"""
SELECT tx_uid,
    CASE WHEN insert_seq IS NOT NULL THEN 'inserted'
         WHEN count(insert_seq) OVER (ORDER BY row_no ROWS 299 PRECEDING) > 0 THEN 'updated'
         ELSE 'kept' END AS merge_action,
    {INPUT_LIST}
FROM ({with_features(f"({ONLINE_TABLE_AFTER_INSERTS})", "ORDER BY tx_time NULLS LAST, tx_uid")})
"""


def _standardize_features(scaled: Sequence[str], learns: str) -> str:
    def column(name: str) -> str:
        if name not in scaled:
            return name
        mean, deviation, least, greatest = (
            f"{aggregate}({name}::DOUBLE) FILTER ({learns}) OVER ()"
            for aggregate in ("avg", "stddev_pop", "min", "max")
        )
        return f"({name} - {mean}) / CASE WHEN {least} = {greatest} THEN 1 ELSE {deviation} END AS {name}"

    return f"SELECT tx_id, tx_class, {', '.join(map(column, INPUTS))} FROM ({FEATURE_TABLE})"


STANDARDIZED_FEATURES = _standardize_features(INPUTS, "true")

FEATURES_STANDARDIZED_ON_NORMAL = _standardize_features(DERIVED[2:], "tx_class = 0")
