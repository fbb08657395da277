"""Fallback parser for JSON bodies that Spark's parser rejects.

Spark's parser fails on numbers over 1,000 digits, nesting over 1,000 levels and very long keys; Python's also fails
on deep nesting. Such a body may still be a valid payment, so it is parsed token by token, without recursion.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Shorter bodies cannot exceed any of Spark's parser limits.
_MIN_LARGE_BODY_LENGTH = 1000

_TOKEN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
        |(?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null|NaN|-?Infinity)
        |(?P<mark>.))""",
    re.VERBOSE | re.DOTALL,
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


def parse_top_level_members(body: str) -> list[tuple[str, str]] | None:
    """Return the top-level key-value pairs of ``body``, or None if it is not exactly one JSON object.

    Nested values are represented by their opening bracket. Embedded quotes and non-ASCII characters, which never
    occur in a valid key or value, are replaced with "?".
    """
    members = []
    bracket_stack = []
    expected = "object"
    prev_token = ""
    key = ""
    for match in _TOKEN.finditer(body.rstrip(" \t\r\n")):
        kind = match.lastgroup
        token = match[match.lastgroup]
        if (
            bracket_stack
            and token == _CLOSING_BRACKETS[bracket_stack[-1]]
            and (expected == "," or prev_token in _CLOSING_BRACKETS)
        ):
            bracket_stack.pop()
            expected = "," if bracket_stack else "end"
        elif expected == "key" and kind == "string":
            key, expected = token, ":"
        elif token == expected:
            expected = "key" if token == "," and bracket_stack[-1] == "{" else "value"
        elif (
            (expected, token) == ("object", "{")
            or expected == "value"
            and (kind != "mark" or token in _CLOSING_BRACKETS)
        ):
            if len(bracket_stack) == 1:
                members.append(
                    (
                        _decode_json_string(key),
                        _decode_json_string(token) if kind == "string" else token,
                    )
                )
            if token in _CLOSING_BRACKETS:
                bracket_stack.append(token)
            expected = {"{": "key", "[": "value"}.get(token, ",")
        else:
            return None
        prev_token = token
    return members if expected == "end" else None


def _decode_json_string(token: str) -> str:
    return json.loads(token).replace('"', "?").encode("ascii", "replace").decode()


def parse_large_object(body: Column) -> Column:
    """Apply :func:`parse_top_level_members` in an Arrow UDF, returning an array of ``key``/``value`` structs.

    Null and short bodies yield null, and their contents are not sent to Python workers.
    """
    member_type = pa.struct([("key", pa.string()), ("value", pa.string())])

    def parse_batch(bodies: pa.Array) -> pa.Array:
        parsed = [
            raw and parse_top_level_members(raw.decode(errors="replace"))
            for raw in bodies.to_numpy(False)
        ]
        return pa.array(parsed, pa.list_(member_type))

    large_body = F.when(
        F.octet_length(body) > _MIN_LARGE_BODY_LENGTH, body.cast("binary")
    )
    return F.arrow_udf(parse_batch, "ARRAY<STRUCT<key: STRING, value: STRING>>")(
        large_body
    )
