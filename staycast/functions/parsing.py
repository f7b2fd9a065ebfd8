"""Strict parsing of exported strings into typed values.

Spark's casts are too lenient for validation: they accept ``yes`` as true, ``1d`` as 1.0 and
``2025`` as a timestamp. These parsers validate the format first and return null on a mismatch,
so callers can distinguish malformed values from missing ones.

Each function takes a SQL expression for the input string, such as a column name, and returns SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from staycast.functions.names import literal

# Null markers written by spreadsheets, databases and pandas.
NULL_TEXTS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A parse format defines a value's accepted syntax. It is a Spark type name or one of these.
NUMBER_OR_FLAG = "number_or_flag"
ANY_DATE = "any_date"
DATE_PATTERN = "date_pattern:"
# Column metadata key that records the format used to parse the column.
PARSE_FORMAT_KEY = "spelling"

# Contents of a quoted CSV field. Possessive quantifiers keep matching linear on long notes.
QUOTED_TEXT = r'(?:[^"]++|"")*+'

_INTEGER = r"[+-]?[0-9]+"
_YEAR = r"(?!0000)\d{4}"
_FORMAT_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?",
    "boolean": r"(?i)true|false|1|0",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?",
    ANY_DATE: rf"(?:{_YEAR}-\d\d-\d\d|{_YEAR}/\d\d/\d\d|\d\d/\d\d/{_YEAR})"
    r"(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?",
}


def split_fields(record: str) -> str:
    """Split a CSV record into fields, preserving quotes. An unclosed quote runs to the end."""
    field = rf',((?:"{QUOTED_TEXT}"?)?+[^,]*+)'
    fields = f"regexp_extract_all(concat(',', {record}), r'{field}')"
    return f"""if(contains({record}, '"'), {fields}, split({record}, ','))"""


def unquote(field: str) -> str:
    pattern = rf'(?s)\A"({QUOTED_TEXT})"?(.*)'
    quoted_text, trailing_text = (
        f"regexp_extract({field}, r'{pattern}', {group})" for group in (1, 2)
    )
    unquoted = f"""concat(replace({quoted_text}, '""', '"'), {trailing_text})"""
    return f"""if(startswith({field}, '"'), {unquoted}, {field})"""


def null_if_missing(text: str, null_texts: Sequence[str] = NULL_TEXTS) -> str:
    """Replace null markers with null, leaving other strings unchanged."""
    null_literals = ", ".join(map(literal, null_texts))
    return f"if({text} IN ({null_literals}), NULL, {text})" if null_literals else text


def parse_text(text: str, parse_format: str) -> str:
    """Parse text as ``parse_format``, ignoring surrounding spaces. Return null on a mismatch."""
    if parse_format == "string":
        return text
    if parse_format == NUMBER_OR_FLAG:
        return f"coalesce({parse_text(text, 'double')}, double({parse_text(text, 'boolean')}))"
    if parse_format.startswith(DATE_PATTERN):
        options = f"map('timestampNTZFormat', {literal(parse_format.removeprefix(DATE_PATTERN))})"
        # Only Spark's JSON parser applies a pattern without a time zone or an error on bad input.
        return f"from_json(to_json(struct({text} AS day)), 'day timestamp_ntz', {options}).day"
    is_valid = rf"{text} RLIKE r'\A *(?:{_FORMAT_PATTERNS[parse_format]}) *\z'"
    value = f"try_cast(trim({text}) AS {parse_format})"
    if parse_format == "double":
        is_valid += f" AND abs({value}) < double('inf')"
    if parse_format == ANY_DATE:
        year_first = (
            rf"regexp_replace(trim({text}), r'\A(\d\d/\d\d)/(\d{{4}})', '$2/$1')"
        )
        value = f"try_cast(replace({year_first}, '/', '-') AS timestamp_ntz)"
    return f"if({is_valid}, {value}, NULL)"


def infer_type(text: str) -> str:
    """Build an aggregate expression that infers a string column's data type.

    The result is the first of bigint, double, boolean and string that fits every non-null value.
    Only true and false count as boolean; 1 and 0 are numeric. An empty or all-null column is
    inferred as double.
    """
    # Use one bit per type so that a single bit_or aggregate captures all observed types.
    integer_bit = 1
    double_bit = 2
    boolean_bit = 4
    string_bit = 8
    type_bit = f"""CASE
        WHEN {text} IS NULL THEN NULL
        WHEN {parse_text(text, "bigint")} IS NOT NULL THEN {integer_bit}
        WHEN {parse_text(text, "double")} IS NOT NULL THEN {double_bit}
        WHEN {parse_text(text, "boolean")} IS NOT NULL THEN {boolean_bit}
        ELSE {string_bit} END"""
    return f"""CASE coalesce(bit_or({type_bit}), {double_bit})
        WHEN {integer_bit} THEN 'bigint'
        WHEN {double_bit} THEN 'double'
        WHEN {integer_bit | double_bit} THEN 'double'
        WHEN {boolean_bit} THEN 'boolean'
        ELSE 'string' END"""
