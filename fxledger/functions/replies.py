"""Decoding of rate provider replies.

A usable reply body is a JSON object whose ``rates`` object maps currency codes
to units per one USD.  Error replies carry ``error``, ``status``, ``message`` and
``description``; some replies are HTML or empty.  A reply's *route* names what
it is good for, judged by the body and not by the HTTP code (first rule that
holds):

``fetch_error``     the transport failed (no HTTP status);
``ok``              ``rates`` holds only numbers and a non-zero pivot rate;
``provider_error``  the body has an ``error`` field;
``malformed_body``  the body is not a JSON object, lacks a ``rates`` object, or
                    a rate is neither a number nor null;
``bad_pivot``       the pivot currency is absent or zero;
``null_rate``       anything else (a rate is null).

A code given twice keeps its last value, as a JSON object read into a
dictionary does.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxledger.config import PIVOT_CURRENCY

ROUTES = ("fetch_error", "ok", "provider_error", "malformed_body", "bad_pivot", "null_rate")

# Top-level fields read from a reply body.
BODY_SCHEMA = "struct<rates:map<string,double>, error:boolean, status:bigint, message:string, description:string>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_keys(body, decoded) -> Column:
    """Top-level keys of the body, NULL when it did not decode."""
    return F.when(_col(decoded).isNotNull(), F.json_object_keys(_col(body)))


def decode_body(body) -> Column:
    """The body's typed top-level fields; a field of another type reads as NULL, and
    so does ``rates`` with a value that is neither a number nor null.  NULL when the
    body is not one JSON object and nothing else: it is read as the only element of
    an array, which text after the closing brace would break.  Text that closes that
    array itself would not, so a body that could is also read as a field of an object."""
    body = _col(body)
    strict = {"allowSingleQuotes": "false"}
    only = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{BODY_SCHEMA}>", strict)
    field = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), "body struct<error:boolean>", strict)
    whole = F.when(body.rlike(r"\}\s*\]"), field["body"].isNotNull()).otherwise(F.lit(True))
    return F.when((F.size(only) == 1) & whole, F.get(only, 0))


def entries_of(rates_map) -> Column:
    """``array<struct<key, value>>`` of a parsed rates map, one entry per distinct
    code with the last value given for it; NULL when the map is NULL or holds a
    value that is not a finite number (strings such as ``"NaN"`` that the JSON
    reader would accept as a number count as non-numbers)."""
    parsed = _col(rates_map)
    entries = F.map_entries(parsed)
    non_number = F.exists(
        entries,
        lambda e: F.coalesce(F.isnan(e["value"]) | (F.abs(e["value"]) == F.lit(float("inf"))), F.lit(False)),
    )
    keys = F.map_keys(parsed)
    distinct_keys = F.array_distinct(keys)
    # Only a reply that repeats a code pays for the per-code scan.
    last_per_code = F.when(F.size(distinct_keys) == F.size(keys), entries).otherwise(
        F.transform(
            distinct_keys,
            lambda k: F.struct(
                k.alias("key"),
                F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"].alias("value"),
            ),
        )
    )
    return F.when(parsed.isNotNull() & ~non_number, last_per_code)


def pivot_present(entries, pivot: str = PIVOT_CURRENCY) -> Column:
    return F.coalesce(F.exists(_col(entries), lambda e: e["key"] == F.lit(pivot)), F.lit(False))


def pivot_value(entries, pivot: str = PIVOT_CURRENCY) -> Column:
    """The pivot currency's (last) value, NULL when absent."""
    return F.element_at(F.filter(_col(entries), lambda e: e["key"] == F.lit(pivot)), 1)["value"]


def route(http_status, body, pivot: str = PIVOT_CURRENCY) -> Column:
    """The route of a reply (see the module docstring)."""
    http_status, body = _col(http_status), _col(body)
    decoded = decode_body(body)
    return route_from_parts(http_status, body_keys(body, decoded), entries_of(decoded["rates"]), pivot)


def route_from_parts(http_status, keys, entries, pivot: str = PIVOT_CURRENCY) -> Column:
    """Route from already decoded parts: the HTTP status, the body's top-level keys
    and the deduplicated rate entries (NULL when ``rates`` is unusable)."""
    http_status, keys, entries = _col(http_status), _col(keys), _col(entries)
    has_pivot = pivot_present(entries, pivot)
    pivot_rate = pivot_value(entries, pivot)
    all_numbers = F.coalesce(F.forall(entries, lambda e: e["value"].isNotNull()), F.lit(False))
    has_error = F.coalesce(F.array_contains(keys, F.lit("error")), F.lit(False))
    return (
        F.when(http_status.isNull(), F.lit("fetch_error"))
        .when(entries.isNotNull() & all_numbers & has_pivot & (pivot_rate != 0), F.lit("ok"))
        .when(has_error, F.lit("provider_error"))
        .when(entries.isNull(), F.lit("malformed_body"))
        .when(~has_pivot | (pivot_rate == 0), F.lit("bad_pivot"))
        .otherwise(F.lit("null_rate"))
    )


# JSON types (as the VARIANT type names them) that each error field must have.
ERROR_FIELD_TYPES = {
    "error": ("BOOLEAN",),
    "status": ("TINYINT", "SMALLINT", "INT", "BIGINT"),
    "message": ("STRING",),
    "description": ("STRING",),
}


def error_fields(body, decoded) -> list[Column]:
    """``error, status, message, description`` of a reply body: a field's value
    when it has the column's JSON type (boolean, integer, text, text), else NULL.
    The types come from the body read as a VARIANT; a body that does not read as
    one (it repeats a key) falls back to the typed JSON reader, which turns a
    number or boolean in a text field into its text."""
    body, decoded = _col(body), _col(decoded)
    variant = F.try_parse_json(body)
    out = []
    for name, types in ERROR_FIELD_TYPES.items():
        kind = F.schema_of_variant(F.try_variant_get(variant, f"$.{name}", "variant"))
        typed = F.when(variant.isNull() | kind.isin(*types), decoded[name])
        out.append(typed.alias(name))
    return out


def pivot_rates(entries, pivot: str = PIVOT_CURRENCY) -> Column:
    """An ok reply's rates as a map from code to units per one unit of the pivot."""
    per_usd = pivot_value(entries, pivot)
    return F.map_from_entries(
        F.transform(_col(entries), lambda e: F.struct(e["key"], F.try_divide(e["value"], per_usd)))
    )
