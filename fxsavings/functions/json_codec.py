"""Strict JSON decoding and encoding of record payloads with fixed schemas.

Decoding parses each value once into a VARIANT (``try_parse_json``) and
checks it against a fixed field list: missing or JSON-null fields are null,
quoted numbers are accepted for numeric fields, and anything else that does
not fit is classified with a reason instead of failing the whole job.  The
checks are built-in expressions, so a topic of billions of records decodes in
the JVM without Python.

The decoded fields are produced by a one-row ``inline`` generator.  A generator's
output is computed once per row and filters on it cannot be pushed beneath it, so
the optimizer never copies the parse into later filters (which would parse every
value several times).

Most values are written alike: all fields in order, no spaces, plain ASCII text and
short positive numbers.  A pattern tells them from the rest.  They can't hold
anything to classify, so ``from_json`` reads their fields, which takes much less time.
The steps of the classification are functions of the value before them, and run
for no other rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a payload cannot be decoded, in the order they are checked.
EMPTY_VALUE = "empty_value"
MALFORMED_JSON = "malformed_json"
UNKNOWN_FIELD = "unknown_field"
BAD_TYPE = "bad_type"
MISSING_FIELD = "missing_field"

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_FLOAT_TYPES = ["DOUBLE", "FLOAT"]
_SPARK_TYPES = {"long": "bigint", "double": "double", "decimal": "decimal(38,2)", "string": "string"}

# Values that read the same either way, by kind.
_PLAIN = {
    "long": r"(?:0|[1-9][0-9]{0,17})",
    "double": r"(?:0|[1-9][0-9]{0,8})(?:\.[0-9]{1,6})?",
    "decimal": r"-?(?:0|[1-9][0-9]{0,8})\.[0-9]{2}",
    "string": r'"[ !#-\[\]-~]*+"',
}


def _then(value: Column, step: Callable[[Column], Column]) -> Column:
    """``step`` applied to ``value``, which is computed once however often the step uses it."""
    return F.element_at(F.transform(F.array(value), step), 1)


def _plain_pattern(fields: Mapping[str, str]) -> str:
    return r"\A\{" + ",".join(f'"{name}":{_PLAIN[kind]}' for name, kind in fields.items()) + r"\}\z"


def _type_ok(t: Column, value: Column, kind: str) -> Column:
    absent = t.isNull() | (t == F.lit("VOID"))
    if kind == "string":
        return absent | (t == F.lit("STRING"))
    quoted_number = (t == F.lit("STRING")) & value.isNotNull()
    if kind == "long":
        return absent | t.isin(_INTEGER_TYPES) | quoted_number
    return absent | t.isin(_INTEGER_TYPES + _FLOAT_TYPES) | t.startswith("DECIMAL") | quoted_number


def with_json_fields(
    df: DataFrame,
    source: str,
    fields: Mapping[str, str],
    prefix: str,
    required: bool = False,
) -> DataFrame:
    """Decode the binary JSON column ``source`` against a fixed field list.

    Adds one typed column per field (``{prefix}{name}``) and:

    * ``{prefix}is_null`` – the payload was null bytes or the JSON literal
      ``null``; all fields are then null,
    * ``{prefix}error`` – null when the payload decodes, otherwise the first
      reason that applies: ``empty_value``, ``malformed_json`` (not a JSON
      object and not ``null``), ``unknown_field``, ``bad_type`` and, when
      ``required`` is set, ``missing_field`` (a field absent or null).

    Field kinds are ``long``, ``double``, ``decimal`` (two places) and ``string``.
    Strings are kept exactly; numbers may also be given as quoted text.
    """
    raw = F.col(source)
    text = raw.cast("string")
    names = [*fields, "is_null", "error"]
    kinds = ", ".join(f"{name} {_SPARK_TYPES[kind]}" for name, kind in fields.items())
    plain = F.from_json(text, f"{kinds}, is_null boolean, error string")  # the last two are never there
    value = F.when(text.rlike(_plain_pattern(fields)), plain).when(raw.isNotNull(), _classified(text, fields, required))
    out = df.select("*", F.inline(F.array(value)).alias(*[f"{prefix}{name}" for name in names]))
    return out.withColumn(f"{prefix}is_null", raw.isNull() | F.coalesce(f"{prefix}is_null", F.lit(False)))


def _classified(text: Column, fields: Mapping[str, str], required: bool) -> Column:
    """Fields, ``is_null`` and ``error`` of any value that isn't null bytes."""

    def extracted(v: Column) -> Column:
        return F.struct(
            F.is_variant_null(v).alias("null"),
            F.schema_of_variant(v).alias("top"),
            F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")).alias("keys"),
            *[F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant")).alias(f"t_{name}") for name in fields],
            *[F.try_variant_get(v, f"$.{name}", _SPARK_TYPES[kind]).alias(f"v_{name}") for name, kind in fields.items()],
        )

    def judged(x: Column) -> Column:
        is_literal_null = F.coalesce(x["null"] & text.rlike(r"^\s*null\s*$"), F.lit(False))
        is_object = F.coalesce(x["top"].startswith("OBJECT") & text.rlike(r"\}\s*$"), F.lit(False))
        unknown = F.size(F.array_except(x["keys"], F.array(*[F.lit(name) for name in fields]))) > 0
        types_ok = all_present = F.lit(True)
        for name, kind in fields.items():
            types_ok = types_ok & _type_ok(x[f"t_{name}"], x[f"v_{name}"], kind)
            all_present = all_present & x[f"v_{name}"].isNotNull()
        error = (
            F.when(F.octet_length(text) == 0, F.lit(EMPTY_VALUE))
            .when(is_literal_null, F.lit(None).cast("string"))
            .when(~is_object, F.lit(MALFORMED_JSON))
            .when(unknown, F.lit(UNKNOWN_FIELD))
            .when(~types_ok, F.lit(BAD_TYPE))
        )
        if required:
            error = error.when(~all_present, F.lit(MISSING_FIELD))
        values = [F.when(~is_literal_null & is_object, x[f"v_{name}"]).alias(name) for name in fields]
        return F.struct(*values, is_literal_null.alias("is_null"), error.alias("error"))

    return _then(_then(F.try_parse_json(text), extracted), judged)


def encode_json_object(columns: Mapping[str, Column], null_if: Column | None = None) -> Column:
    """Compact UTF-8 JSON of the given fields, in order, writing nulls as ``null``.

    ``null_if`` makes the whole value null (a null record, not an object of
    nulls).  Strings are JSON-escaped with non-ASCII kept as is; decimals keep
    their scale (``6.40``); doubles use their shortest round-trip text.
    """
    body = F.to_json(
        F.struct(*[c.alias(name) for name, c in columns.items()]),
        {"ignoreNullFields": "false"},
    )
    encoded = F.encode(body, "UTF-8")
    if null_if is not None:
        encoded = F.when(~null_if, encoded)
    return encoded
