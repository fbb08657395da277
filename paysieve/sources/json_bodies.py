"""Encode and decode transactions as JSON objects with the keys ``Time``, ``V1`` to ``V28`` and ``Amount``.

A body must be exactly one JSON object, in which the unquoted tokens ``NaN``, ``Infinity`` and ``-Infinity`` are
allowed. A value is valid if it is a number, one of those tokens, or a string containing either. For duplicate
keys the last value is used. Stream messages must have exactly the 30 keys; requests may have more.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.values import prevent_inlining
from paysieve.schema import COMPONENTS, FIELDS, WIRE_NAMES
from paysieve.sources.large_json import parse_large_object
from paysieve.sources.numbers import DECIMAL_NUMBER

MESSAGE_STATUSES = ("ok", "bad_json", "bad_keys", "bad_value")

_NAMES = "array({})".format(", ".join(f"'{name}'" for name in WIRE_NAMES))
_TOKEN = "NaN|-?Infinity"

# When parsing into a map of strings, Spark adds quotes to unquoted tokens and strips them from strings.
_VALID_VALUE = f'\\A(?: *+(?:{DECIMAL_NUMBER}|{_TOKEN}) *+|"(?:{_TOKEN})")\\z'

# Fast path: nearly all bodies are "plain", meaning 30 members with simple keys and finite numbers. These can be
# parsed directly into doubles, several times faster than with the general parser.
_SPACE = r"[ \t\r\n]*+"
_PLAIN_MEMBER = f'{_SPACE}"[A-Za-z0-9]++"{_SPACE}:{_SPACE}[-0-9.]{{1,30}}+(?:[eE][+-]?+[0-9]{{1,2}}+)?+{_SPACE}'
_PLAIN_BODY = rf"\A{_SPACE}\{{(?:{_PLAIN_MEMBER},){{{len(WIRE_NAMES) - 1}}}+{_PLAIN_MEMBER}\}}{_SPACE}\z"
_PLAIN_DDL = ", ".join(f"{name} DOUBLE" for name in WIRE_NAMES)


def encode_transaction() -> Column:
    """Serialize the 30 fields as a JSON payload. Missing values become ``"NaN"``, as null would be rejected."""
    wire_name_by_field = dict(zip(FIELDS, WIRE_NAMES))
    struct_args = ", ".join(
        f"'{wire_name_by_field[name]}', if(abs({name}) < double('inf'), {name}, double('nan'))"
        for name in (*COMPONENTS, "tx_time", "amount")
    )
    return F.expr(f"to_json(named_struct({struct_args}))")


def _parse_object(body: Column) -> Column:
    """Parse top-level members into a string map, keeping duplicate keys; null unless ``body`` is a single object."""
    # Spark's parser accepts three extra spellings of infinity, and escaped quotes could make a string look like an
    # unquoted token. None of these occurs in a valid key or value, so replacing them with "?" keeps those invalid.
    needs_sanitizing = body.contains("\\") | body.contains("I")
    sanitized = F.when(
        needs_sanitizing,
        F.regexp_replace(body, r'\\[\\"]|\\u0022|[+-]INF|\+Infinity', "?"),
    ).otherwise(body)

    # The parser also ignores anything after the first value. Append a hash-based sentinel that the body cannot
    # forge to verify that the entire body was consumed.
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(
        F.lit("["), sanitized, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped, "array<map<string,string>>", {"allowSingleQuotes": "false"}
    )
    return F.transform(
        F.array(parsed),
        lambda items: F.when(F.get(items, 1)["seal"] == sentinel, F.get(items, 0)),
    )[0]


def _parse_bodies(df: DataFrame, column: str) -> DataFrame:
    """Add ``_plain``, the 30 values of a valid fast-path body. For any other JSON object, add its ``_keys``
    and ``_numbers``, which holds the value of each required field (null if missing or invalid).
    """
    body = F.col(column)
    typed_cols = [f"_typed.{name}" for name in WIRE_NAMES]
    fast_path_expr = f"if({' + '.join(typed_cols)} IS NULL, NULL, array({', '.join(typed_cols)})) AS _plain"
    cast_expr = f"if(text RLIKE r'{_VALID_VALUE}', coalesce(try_cast(text AS DOUBLE), double('nan')), NULL)"
    values_expr = f"transform({_NAMES}, name -> get(_values, int(array_position(_keys, name)) - 1))"
    unparsed_body = F.when(F.col("_plain").isNull() & F.col("_parsed").isNull(), body)
    return (
        df.withColumn(
            "_typed",
            prevent_inlining(
                F.when(body.rlike(_PLAIN_BODY), F.from_json(body, _PLAIN_DDL))
            ),
        )
        .selectExpr("*", fast_path_expr)
        .withColumn(
            "_parsed",
            prevent_inlining(F.when(F.col("_plain").isNull(), _parse_object(body))),
        )
        .withColumn(
            "_members",
            F.coalesce(F.map_entries("_parsed"), parse_large_object(unparsed_body)),
        )
        .selectExpr(
            "*", "reverse(_members.key) AS _keys", "reverse(_members.value) AS _values"
        )
        .withColumn(
            "_numbers",
            prevent_inlining(
                F.expr(
                    f"if(_keys IS NULL, NULL, transform({values_expr}, text -> {cast_expr}))"
                )
            ),
        )
    )


def _with_fields(validated_df: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Select ``passthrough_cols`` and the 30 fields, which are null if missing or if the status is not ``ok``."""
    finite_expr = "transform(if(status = 'ok', _numbers, NULL), number -> if(abs(number) < double('inf'), number, NULL))"
    return validated_df.selectExpr(
        *passthrough_cols, f"coalesce(_plain, {finite_expr}) AS _finite"
    ).selectExpr(
        *passthrough_cols,
        *(f"get(_finite, {i}) AS {name}" for i, name in enumerate(FIELDS)),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``status``, one of :data:`MESSAGE_STATUSES`, and the 30 fields decoded from ``payload``."""
    status_expr = f"""
        CASE WHEN _plain IS NOT NULL THEN 'ok'
             WHEN _keys IS NULL THEN 'bad_json'
             WHEN sort_array(array_distinct(_keys)) != sort_array({_NAMES}) THEN 'bad_keys'
             WHEN exists(_numbers, number -> number IS NULL) THEN 'bad_value'
             ELSE 'ok' END AS status"""
    return _with_fields(
        _parse_bodies(messages, "payload").selectExpr("*", status_expr),
        [*messages.columns, "status"],
    )


def decode_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages with status ``ok``, replacing the payload with its decoded fields."""
    return decode_messages(messages).filter("status = 'ok'").drop("payload", "status")


def decode_requests(requests: DataFrame) -> DataFrame:
    """Add ``status`` (``ok``, ``bad_json`` or ``bad_fields``) and the 30 fields decoded from ``request_body``.

    ``absent_fields`` and ``invalid_fields`` list the fields the sender must fix; both are null for ``bad_json``.
    """

    def build_field_list_expr(condition: str) -> str:
        names_expr = f"array_join(filter({_NAMES}, (name, at) -> {condition}), ',')"
        return f"CASE WHEN _plain IS NOT NULL THEN '' WHEN _keys IS NOT NULL THEN {names_expr} END"

    validated_df = _parse_bodies(requests, "request_body").selectExpr(
        "*",
        """CASE WHEN _plain IS NOT NULL THEN 'ok'
                WHEN _keys IS NULL THEN 'bad_json'
                WHEN exists(_numbers, number -> number IS NULL) THEN 'bad_fields'
                ELSE 'ok' END AS status""",
        f"{build_field_list_expr('_numbers[at] IS NULL AND NOT array_contains(_keys, name)')} AS absent_fields",
        f"{build_field_list_expr('_numbers[at] IS NULL AND array_contains(_keys, name)')} AS invalid_fields",
    )
    return _with_fields(
        validated_df, [*requests.columns, "status", "absent_fields", "invalid_fields"]
    )
