"""Strict parsing of JSON arrays of objects.

``from_json`` alone is too permissive for an audit trail: it reformats numbers (``40.70`` becomes
``40.7``), accepts a single object as an array and ignores content after the closing bracket.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from requestlake.functions import ColumnOrName, evaluate_once
from requestlake.schemas import RECORD_SCHEMA

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_SPACE = r"[ \t\r\n]*+"

# Each match is anchored to the end of the previous one and skips whole string literals, so digits
# inside a string never match as a number. Group 1 is the skipped prefix, group 2 the number.
_NEXT_NUMBER_VALUE = (
    rf'\G((?:{_STRING}|[^":]++|:(?!{_SPACE}[-\d]))*+:{_SPACE})({_NUMBER})'
)


def quote_numbers(json_text: ColumnOrName) -> Column:
    """Quote every numeric field value, preserving its original formatting."""
    return F.regexp_replace(json_text, _NEXT_NUMBER_VALUE, '$1"$2"')


def nullify_numbers(json_text: ColumnOrName) -> Column:
    """Replace every numeric field value with ``null``."""
    return F.regexp_replace(json_text, _NEXT_NUMBER_VALUE, "$1 null ")


def parse_object_array(
    json_text: ColumnOrName, element_type: str, sentinel_field: str = "end"
) -> Column:
    """Parse exactly one complete JSON array of objects, returning null for any other input.

    The input is parsed as the first element of a two-element array. The second element holds a
    random sentinel in ``sentinel_field``, which the input cannot forge. The parser only reaches the
    sentinel if the input array is complete and has no trailing content.
    """
    sentinel = uuid.uuid4().hex
    parsed_pair = F.from_json(
        F.concat(
            F.lit("["), json_text, F.lit(f',[{{"{sentinel_field}":"{sentinel}"}}]]')
        ),
        f"array<array<{element_type}>>",
        STRICT_JSON,
    )

    def extract_objects(parsed: Column) -> Column:
        objects = F.get(parsed, 0)
        is_complete = F.get(F.get(parsed, 1), 0)[sentinel_field] == sentinel
        return F.when(is_complete & ~F.exists(objects, F.isnull), objects)

    return evaluate_once(parsed_pair, extract_objects)


def parse_request_array(json_text: ColumnOrName) -> Column:
    """Parse a JSON array of requests into twelve-field structs, preserving number formatting."""
    return parse_object_array(
        quote_numbers(json_text), f"struct<{RECORD_SCHEMA}>", "unique_key"
    )
