"""DuckDB reference SQL used to test the queries in :mod:`paysieve.plans.ingest`."""

from paysieve.schema import FIELDS, WIRE_NAMES

FIELD_LIST = ", ".join(FIELDS)
PRESENT_FIELDS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in FIELDS
)

_NUMBER = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_FIELDS_FROM_NUMBERS = ", ".join(
    f"CASE WHEN status = 'ok' AND isfinite(numbers[{index}]) THEN numbers[{index}] END AS {name}"
    for index, name in enumerate(FIELDS, 1)
)

PARSED_LINES = f"""
WITH cut AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,])*),', 1),
        lambda cell: trim(regexp_replace(cell, '^"(.*)"$', '\\1'), ' ')) AS cells
    FROM export_lines
), judged AS (
    SELECT *, list_transform(cells, lambda cell: try_cast(cell AS DOUBLE)) AS numbers,
        CASE WHEN line_no = 1 OR coalesce(trim(line_text, ' '), '') = '' THEN 'skipped'
             WHEN len(cells) = 31
                  AND len(list_filter(cells, lambda cell: regexp_full_match(cell, '{_NUMBER}|NA|NaN|'))) = 31
                  AND (cells[31] IN ('', 'NA', 'NaN') OR try_cast(cells[31] AS DOUBLE) IN (0, 1)) THEN 'ok'
             ELSE 'bad' END AS status
    FROM cut
)
SELECT line_id, file_name, line_no, status, {_FIELDS_FROM_NUMBERS},
    CASE WHEN status = 'ok' AND isfinite(numbers[31]) THEN numbers[31]::BIGINT END AS tx_class
FROM judged
"""


def _parse_json_bodies(relation: str, key_cols: str, body_col: str) -> str:
    """Build SQL returning each JSON body with its distinct key count, 30 values, and missing and invalid fields."""
    return f"""
    WITH bodies AS (
        SELECT *, CASE WHEN json_valid({body_col}) THEN CASE WHEN json_type({body_col}) = 'OBJECT' THEN {body_col} END END AS object
        FROM {relation}
    ), members AS (
        SELECT {key_cols}, member.key AS name, arg_max_null(member.value ->> '$', member.id) AS text
        FROM bodies, json_each(object) AS member GROUP BY ALL
    ), checked AS (
        SELECT {key_cols}, required.name, required.place, members.name IS NULL AS is_absent,
            CASE WHEN regexp_full_match(text, ' *({_NUMBER}|NaN|-?Infinity) *')
                 THEN coalesce(try_cast(text AS DOUBLE), 'NaN') END AS number
        FROM bodies CROSS JOIN unnest({list(WIRE_NAMES)}) WITH ORDINALITY AS required(name, place)
        LEFT JOIN members USING ({key_cols}, name)
    )
    SELECT * FROM bodies
    LEFT JOIN (SELECT {key_cols}, count(*) AS n_keys FROM members GROUP BY ALL) USING ({key_cols})
    JOIN (
        SELECT {key_cols}, list(number ORDER BY place) AS numbers,
            coalesce(string_agg(name, ',' ORDER BY place) FILTER (is_absent), '') AS absent,
            coalesce(string_agg(name, ',' ORDER BY place) FILTER (number IS NULL AND NOT is_absent), '') AS invalid
        FROM checked GROUP BY ALL
    ) USING ({key_cols})
    """


VALIDATED_MESSAGES = f"""
SELECT msg_partition, msg_offset, received_at, status, {_FIELDS_FROM_NUMBERS}
FROM (
    SELECT *, CASE WHEN object IS NULL THEN 'bad_json' WHEN absent != '' OR n_keys != 30 THEN 'bad_keys'
                   WHEN invalid != '' THEN 'bad_value' ELSE 'ok' END AS status
    FROM ({_parse_json_bodies("(SELECT DISTINCT * FROM tx_messages)", "msg_partition, msg_offset", "payload")})
)
"""

DECODED_MESSAGES = f"SELECT * EXCLUDE (received_at) FROM ({VALIDATED_MESSAGES})"

ACCEPTED_MESSAGES = f"SELECT * FROM ({VALIDATED_MESSAGES}) WHERE status = 'ok'"

DECODED_REQUESTS = f"""
SELECT request_id, status, CASE WHEN status != 'bad_json' THEN absent END AS absent_fields,
    CASE WHEN status != 'bad_json' THEN invalid END AS invalid_fields, {_FIELDS_FROM_NUMBERS}
FROM (
    SELECT *, CASE WHEN object IS NULL THEN 'bad_json' WHEN absent || invalid != '' THEN 'bad_fields'
                   ELSE 'ok' END AS status
    FROM ({_parse_json_bodies("score_requests", "request_id", "request_body")})
)
"""

REQUEST_VALIDATION_ERRORS = f"SELECT request_id, status, absent_fields, invalid_fields FROM ({DECODED_REQUESTS})"

ONLINE_TABLE = f"SELECT tx_uid, {PRESENT_FIELDS} FROM online_tx"

ONLINE_TABLE_AFTER_INSERTS = f"""
SELECT tx_uid, insert_seq, {PRESENT_FIELDS}
FROM (
    SELECT tx_uid, NULL::BIGINT AS insert_seq, {FIELD_LIST} FROM online_tx
    UNION ALL
    SELECT lower(tx_uid), insert_seq, {FIELD_LIST} FROM online_inserts
    WHERE regexp_full_match(tx_uid, '[0-9a-fA-F]{{8}}(-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}')
)
QUALIFY row_number() OVER (PARTITION BY tx_uid ORDER BY insert_seq NULLS FIRST) = 1
"""

STORED_DUPLICATES = f"""
SELECT tx_uid, min(tx_uid) OVER same AS first_uid, count(*) OVER same AS n_copies, tx_uid != first_uid AS is_surplus
FROM ({ONLINE_TABLE})
WINDOW same AS (PARTITION BY {FIELD_LIST})
QUALIFY n_copies > 1
"""
