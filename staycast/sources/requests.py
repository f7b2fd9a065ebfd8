"""Decode JSON scoring requests and encode JSON responses.

A payload is ``{"crm": <table>, "tickets": <table>}``, where a table is a list of records or an
object of equal-length column lists. Payloads are parsed once as VARIANT, which, unlike a typed
``from_json``, distinguishes ``"1"`` from ``1`` and a missing key from a null. An invalid payload
never raises an exception, so one request cannot affect another.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.names import literal, quote_identifier
from staycast.functions.parsing import (
    ANY_DATE,
    DATE_PATTERN,
    NUMBER_OR_FLAG,
    parse_text,
)
from staycast.session import JSON_SETTINGS

# Error codes, in validation order, and the messages returned to the caller.
ERROR_MESSAGES = {
    "bad_json": "the payload is not a single JSON object",
    "bad_table": "crm and tickets must each be a list of records or an object of equally long "
    "lists, and crm must have a row",
    "missing_column": "a required column is missing from crm or tickets",
    "bad_value": "a value is of the wrong kind, or Has_Bundled_Services is not given",
}

# Payload keys of the optional numeric customer columns.
STANDARD_MEASURES = (
    "Tenure_Months",
    "Monthly_Charge",
    "Data_Usage_GB",
    "Account_Balance",
)

# JSON-only formats: an ID given as a string or integer, and a flag given as a boolean or 0/1.
_TEXT_ID, _FLAG = "text_id", "flag"
_CAST_TYPES = {
    "bigint": "bigint",
    "double": "double",
    NUMBER_OR_FLAG: "double",
    _FLAG: "int",
}
_FIXED_CUSTOMER_KEYS = (
    "customerid",
    "contract_type",
    "recent_plan_change",
    "has_bundled_services",
)


class _PayloadKey(NamedTuple):
    """A payload key and the parse format (``spelling``) of its values."""

    name: str
    spelling: str
    required: bool = True
    nullable: bool = True

    @property
    def field(self) -> str:
        return quote_identifier(self.name)

    @property
    def column(self) -> str:
        return quote_identifier(self.name.lower())


def _is_date_format(parse_format: str) -> bool:
    return parse_format.startswith(("timestamp_ntz", ANY_DATE, DATE_PATTERN))


def _build_payload_keys(
    measures: Sequence[str], parse_formats: Mapping[str, str]
) -> dict[str, tuple[_PayloadKey, ...]]:
    """Build the keys of both tables. Each accepts its standard format and its training format."""

    def build_id_key(name: str) -> _PayloadKey:
        return _PayloadKey(
            name, _TEXT_ID if parse_formats.get(name.lower()) == "string" else "bigint"
        )

    def build_measure_key(name: str) -> _PayloadKey:
        accepts_flags = parse_formats.get(name.lower()) in ("boolean", NUMBER_OR_FLAG)
        return _PayloadKey(
            name, NUMBER_OR_FLAG if accepts_flags else "double", required=False
        )

    bundle_format = (
        NUMBER_OR_FLAG
        if parse_formats.get("has_bundled_services") == NUMBER_OR_FLAG
        else _FLAG
    )
    date_format = parse_formats.get("date_created", "")
    return {
        "crm": (
            build_id_key("CustomerID"),
            _PayloadKey("Contract_Type", "string"),
            _PayloadKey("Recent_Plan_Change", "string"),
            _PayloadKey("Has_Bundled_Services", bundle_format, nullable=False),
            *map(build_measure_key, measures),
        ),
        "tickets": (
            build_id_key("TicketID"),
            build_id_key("CustomerID"),
            _PayloadKey(
                "Date_Created",
                date_format if _is_date_format(date_format) else "timestamp_ntz",
            ),
            _PayloadKey("Ticket_Category", "string"),
            _PayloadKey("Resolution_Time_Hours", "double"),
            _PayloadKey("Was_Reopened", _FLAG),
        ),
    }


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Redeliveries are exact copies, so any row can be kept."""
    return requests.dropDuplicates(["request_id"])


def get_measure_keys(attributes: Sequence[str]) -> list[str]:
    """Return the distinct payload keys for the given numeric customer columns."""
    keys_by_name = {key.lower(): key for key in (*attributes, *STANDARD_MEASURES)}
    measure_names = {name.lower() for name in attributes} - set(_FIXED_CUSTOMER_KEYS)
    return [key for name, key in keys_by_name.items() if name in measure_names]


def decode_requests(
    requests: DataFrame,
    measures: Sequence[str] = STANDARD_MEASURES,
    parse_formats: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate and unpack the ``payload`` column, row by row and without a shuffle.

    Adds ``error``, a key of :data:`ERROR_MESSAGES` or null. Valid requests also get ``crm`` and
    ``tickets``, arrays of typed records in payload order. The other columns are kept.
    ``parse_formats`` come from a feature schema. ``JSON_SETTINGS`` must remain set on the session
    until the result has been computed.
    """
    for name, value in JSON_SETTINGS.items():
        if requests.sparkSession.conf.get(name) != value:
            raise ValueError(
                f"Decoding requests needs the session setting {name}={value}."
            )
    table_keys = _build_payload_keys(measures, parse_formats or {})
    # Each step is a separate projection, so that its result is computed once per request.
    decoded = _parse_payload(requests)
    for step in (_parse_records_and_lists, _to_records):
        decoded = decoded.withColumns(
            {name: F.expr(step(name, table_keys[name])) for name in table_keys}
        )

    def any_table_matches(
        predicate: Callable[[str, Sequence[_PayloadKey]], str],
    ) -> str:
        return " OR ".join(predicate(name, keys) for name, keys in table_keys.items())

    error_expr = f"""CASE
        WHEN NOT _is_object THEN 'bad_json'
        WHEN crm.length IS NULL OR tickets.length IS NULL OR crm.length = 0 THEN 'bad_table'
        WHEN {any_table_matches(_lacks_required_key)} THEN 'missing_column'
        WHEN {any_table_matches(_has_bad_value)} THEN 'bad_value' END"""
    # Use a generator to block predicate pushdown. Filters pushed through the projections would
    # parse the payload again for every value they check.
    error_column = F.expr(f"explode(array({error_expr}))").alias("error")
    typed_columns = [
        F.expr(_cast_if_valid(name, keys)).alias(name)
        for name, keys in table_keys.items()
    ]
    return decoded.select("*", error_column).select(
        *requests.columns, "error", *typed_columns
    )


def explode_request_rows(decoded: DataFrame, table: str) -> DataFrame:
    """Explode the ``crm`` or ``tickets`` of valid requests, with ``request_id`` and ``pos``."""
    # A non-outer explode would add a filter on the array's size, evaluating the cast twice.
    exploded = decoded.select(
        "request_id", F.posexplode_outer(table).alias("pos", "record")
    )
    return exploded.filter(F.isnotnull("pos")).select("request_id", "pos", "record.*")


def encode_responses(scores: DataFrame) -> DataFrame:
    """Build one response per ``request_id`` with its scores in ``pos`` order, or its ``error``.

    The collected lists are bounded by the request's ``crm`` table, which already fit in one
    payload. Redeliveries have identical scores and are deduplicated, map-side before the shuffle.
    """
    sorted_scores = F.sort_array(
        F.collect_set(F.struct("pos", "prediction", "probability"))
    )
    messages = F.map_from_arrays(
        F.lit(list(ERROR_MESSAGES)), F.lit(list(ERROR_MESSAGES.values()))
    )
    message = F.concat_ws(": ", "error", messages[F.col("error")]).alias("error")
    success_body = F.struct("predictions", "probabilities")
    error_body = F.struct(message)
    is_valid = F.isnull("error")
    return (
        scores.groupBy("request_id", "error")
        .agg(F.when(is_valid, sorted_scores).alias("scores"))
        .select(
            "request_id",
            "error",
            F.array_size("scores").alias("customers"),
            F.col("scores.prediction").alias("predictions"),
            F.col("scores.probability").alias("probabilities"),
        )
        .withColumn(
            "response",
            F.when(is_valid, F.to_json(success_body)).otherwise(F.to_json(error_body)),
        )
    )


def _parse_payload(requests: DataFrame) -> DataFrame:
    """Add ``_is_object`` and the payload's ``crm`` and ``tickets`` members."""
    # Spark stops reading after the first JSON value. Parse ``[<payload>,<its hash>]`` to detect
    # trailing text: the hash is the second element only if the payload is exactly one value.
    wrapped_expr = (
        "try_parse_json(concat('[', payload, ',', string(xxhash64(payload)), ']'))"
    )
    body_expr = """if(
        try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64(payload),
        try_variant_get(_sealed, '$[0]', 'struct<crm: variant, tickets: variant>'),
        NULL)"""
    return (
        requests.withColumn("_sealed", F.expr(wrapped_expr))
        .withColumn("_body", F.expr(body_expr))
        .select(*requests.columns, F.expr("_body IS NOT NULL AS _is_object"), "_body.*")
    )


def _records_type(keys: Sequence[_PayloadKey]) -> str:
    fields = ", ".join(f"{key.field}: variant" for key in keys)
    return f"array<struct<{fields}>>"


def _parse_records_and_lists(table: str, keys: Sequence[_PayloadKey]) -> str:
    """Build SQL that casts the table to both records and column lists; a failed cast is null."""
    return f"""struct(
        try_cast({table} AS {_records_type(keys)}) AS records,
        try_cast({table} AS map<string, array<variant>>) AS lists)"""


def _to_records(table: str, keys: Sequence[_PayloadKey]) -> str:
    """Build SQL that converts either table form to untyped ``records`` and their ``length``.

    ``length`` is null for a malformed table.
    """
    lengths = f"array_distinct(transform(map_values({table}.lists), list -> array_size(list)))"
    lists = ", ".join(
        f"coalesce({table}.lists[{literal(key.name)}], array())" for key in keys
    )
    return f"""struct(
        CASE
            WHEN forall({table}.records, raw -> raw IS NOT NULL) THEN array_size({table}.records)
            WHEN array_size({lengths}) = 0 THEN 0
            WHEN array_size({lengths}) = 1 THEN get({lengths}, 0)
        END AS length,
        coalesce({table}.records, cast(arrays_zip({lists}) AS {_records_type(keys)})) AS records)"""


def _cast_if_valid(table: str, keys: Sequence[_PayloadKey]) -> str:
    """Build SQL that casts a valid request's records to their target types.

    This is the most expensive step, and column pruning skips it for an unused table.
    """
    needs_date_parsing = {
        key: key.spelling != "timestamp_ntz" and _is_date_format(key.spelling)
        for key in keys
    }
    cast_types = _CAST_TYPES | {"timestamp_ntz": "timestamp_ntz"}
    struct_fields = ", ".join(
        f"{key.column}: {cast_types.get(key.spelling, 'string')}" for key in keys
    )
    records_expr = f"try_cast({table}.records AS array<struct<{struct_fields}>>)"
    if any(needs_date_parsing.values()):
        field_exprs = [
            (
                f"{_parse_date(f'record.{key.column}', key.spelling)} AS {key.column}"
                if needs_date_parsing[key]
                else f"record.{key.column} AS {key.column}"
            )
            for key in keys
        ]
        records_expr = (
            f"transform({records_expr}, record -> struct({', '.join(field_exprs)}))"
        )
    return f"if(error IS NULL, {records_expr}, NULL)"


def _parse_date(text: str, parse_format: str) -> str:
    parse_exprs = [
        parse_text(text, fmt) for fmt in dict.fromkeys([parse_format, "timestamp_ntz"])
    ]
    return f"coalesce({', '.join(parse_exprs)})"


def _lacks_required_key(table: str, keys: Sequence[_PayloadKey]) -> str:
    # A missing key is a SQL null here, whereas a JSON null is a VARIANT value.
    any_key_missing = " OR ".join(
        f"forall({table}.records, raw -> raw.{key.field} IS NULL)"
        for key in keys
        if key.required
    )
    return f"({table}.length > 0 AND ({any_key_missing}))"


def _has_bad_value(table: str, keys: Sequence[_PayloadKey]) -> str:
    def is_invalid(key: _PayloadKey) -> str:
        value = f"raw.{key.field}"
        should_validate = (
            f"{value} IS NOT NULL AND NOT is_variant_null({value})"
            if key.nullable
            else "true"
        )
        return f"(({_matches_format(value, key.spelling)}) IS NOT TRUE AND {should_validate})"

    return f"exists({table}.records, raw -> {' OR '.join(map(is_invalid, keys))})"


def _matches_format(value: str, parse_format: str) -> str:
    """Build a SQL predicate that checks whether a JSON value is valid for the parse format."""
    if _is_date_format(parse_format):
        is_parseable = f"text -> {_parse_date('text', parse_format)} IS NOT NULL"
        return f"exists(array(try_cast({value} AS STRING)), {is_parseable})"
    value_type = f"schema_of_variant({value})"
    base_type = f"substring_index({value_type}, '(', 1)"
    return {
        "bigint": f"{value_type} = 'BIGINT'",
        "double": f"{base_type} IN ('DECIMAL', 'BIGINT', 'DOUBLE')",
        "string": f"{value_type} = 'STRING'",
        NUMBER_OR_FLAG: f"{base_type} IN ('DECIMAL', 'BIGINT', 'DOUBLE', 'BOOLEAN')",
        _FLAG: f"{value_type} = 'BOOLEAN' OR ({value_type} = 'BIGINT' AND try_cast({value} AS INT) IN (0, 1))",
        _TEXT_ID: f"{value_type} IN ('STRING', 'BIGINT')",
    }[parse_format]
