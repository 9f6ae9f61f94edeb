"""Strict, typed decoding of JSON object payloads into columns.

A payload field keeps its value only when it has the declared JSON type: a
number sent as text, or text sent as a number, becomes NULL and marks the
record as carrying a wrong type. A payload that is not valid UTF-8, not
well-formed JSON, or not a JSON object yields NULL in every field.

VARIANT fields keep the JSON type of each value so it can be checked, but
building and inspecting them costs several times a plain parse, so only
doubtful records take that path (see ``decode_object``). VARIANT cannot hold
the bare ``NaN`` / ``Infinity`` tokens that some producers write for amounts;
records that fail for that reason are parsed once more with the numeric
fields declared as DOUBLE. The extra parses sit in conditional branches, so
only the records that need them pay for them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRING = "string"  # JSON string
DOUBLE = "double"  # any JSON number, NaN and infinities included
LONG = "long"  # a JSON integer
WHOLE = "whole"  # a JSON number whose value is integral

_CORRUPT = "_corrupt_record"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_TYPES = ("FLOAT", "DOUBLE")


@dataclass
class Decoded:
    """Typed field columns of one decoded payload."""

    fields: dict[str, Column]
    is_object: Column
    wrong_type: dict[str, Column]

    def any_wrong_type(self, keys: list[str]) -> Column:
        flags = [self.wrong_type[k] for k in keys]
        out = flags[0]
        for f in flags[1:]:
            out = out | f
        return out


def settle(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """Select ``keep`` plus the decoded ``columns``, computed once per row.

    The decoded columns are emitted through a one-element ``inline``, so later
    filters on them (for example ``event_time IS NOT NULL``) stay above the
    decode instead of being pushed below it, where each would repeat the JSON
    parses inside the filter.
    """
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def payload_text(value: Column) -> Column:
    """Binary payload as text; NULL when it is NULL or not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _renamed(schema: T.StructType, names: dict[str, str]) -> T.StructType:
    return T.StructType(
        [T.StructField(names.get(f.name, f.name), f.dataType) for f in schema.fields]
    )


_STRICT = {"allowSingleQuotes": "false"}


def _alone(text: Column) -> Column:
    """Whether nothing follows the object in ``text``.

    An object with one pair of braces has nothing after its end. Otherwise the
    text must also parse as the only element of an array, which no second
    object and no surplus brace does.
    """
    bare = F.replace(F.replace(text, F.lit("{"), F.lit("")), F.lit("}"), F.lit(""))
    braces = F.octet_length(text) - F.octet_length(bare)
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    return F.when(braces <= 2, F.lit(True)).otherwise(F.coalesce(F.size(wrapped) == 1, F.lit(False)))


def _numeric(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")


# Text that a string-typed parse yields for a non-string JSON value: a number
# literal, true/false, or an object or array written back as JSON.
# A bare NaN or Infinity comes back inside quotes, which no real text has.
_BARE = r"^\"[-+]?(NaN|INF|Infinity)\"$"
_LITERAL = r"(?s)^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|[{\[].*)$"


def _schema(keys: dict[str, str], text_type, number_type) -> T.StructType:
    return T.StructType(
        [
            T.StructField(k, number_type(kind) if kind != STRING else text_type())
            for k, kind in keys.items()
        ]
        + [T.StructField(_CORRUPT, T.StringType())]
    )


def decode_object(
    df: DataFrame, text: Column, keys: dict[str, str], prefix: str = "_json"
) -> tuple[DataFrame, Decoded]:
    """Decode the JSON object in ``text`` into one column per key.

    ``keys`` maps each wire key to its kind (STRING, DOUBLE, LONG or WHOLE).
    Keys are matched exactly, case included. Returns ``df`` with the parsed
    payload in helper columns named after ``prefix`` (drop them once the
    fields are selected) and the field expressions over those columns.

    Every payload is first parsed with plain string and number fields, the
    cheapest form. Only a record that this parse cannot vouch for (a parse
    error, a NaN or infinite number, or text that could be a number, boolean,
    object or array written back as text) is parsed again into VARIANT fields
    to check each value's JSON type. Each parse sits in its own projection so
    it runs once per row, however many fields read it.
    """
    names = {k: f"k{i}" for i, k in enumerate(keys)}
    fast_schema = _schema(
        keys, T.StringType, lambda kind: T.LongType() if kind == LONG else T.DoubleType()
    )
    exact_schema = _schema(keys, T.VariantType, lambda kind: T.VariantType())
    retry_schema = _schema(
        keys, T.VariantType, lambda kind: T.DoubleType() if kind in (DOUBLE, WHOLE) else T.VariantType()
    )
    text_col = f"{prefix}_text"
    fast_col, exact_col, retry_col = f"{prefix}_fast", f"{prefix}_exact", f"{prefix}_retry"
    # Keys that differ only in case (source_entity, Source_entity) would be
    # ambiguous by name, so the parsed structs are renamed to positional names.
    parsed = df.withColumn(text_col, text).withColumn(
        fast_col, F.from_json(F.col(text_col), fast_schema, _STRICT).cast(_renamed(fast_schema, names))
    )
    fast = F.col(fast_col)
    doubt = [fast.getField(_CORRUPT).isNotNull()]
    for key, kind in keys.items():
        v = fast.getField(names[key])
        if kind == STRING:
            doubt.append(F.coalesce(F.regexp_like(v, F.lit(_LITERAL)), F.lit(False)))
        elif kind in (DOUBLE, WHOLE):
            doubt.append(F.coalesce(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(False)))
    suspect = F.lit(False)
    for d in doubt:
        suspect = suspect | d
    parsed = parsed.withColumn(f"{prefix}_suspect", fast.isNotNull() & suspect)
    careful = F.col(f"{prefix}_suspect")
    parsed = parsed.withColumn(
        exact_col,
        F.when(careful, F.from_json(F.col(text_col), exact_schema, _STRICT).cast(_renamed(exact_schema, names))),
    )
    exact = F.col(exact_col)
    exact_failed = careful & exact.getField(_CORRUPT).isNotNull()
    parsed = parsed.withColumn(
        retry_col,
        F.when(
            exact_failed,
            F.from_json(F.col(text_col), retry_schema, _STRICT).cast(_renamed(retry_schema, names)),
        ),
    )
    retry = F.col(retry_col)
    exact_ok = careful & exact.getField(_CORRUPT).isNull()
    retry_ok = exact_failed & retry.getField(_CORRUPT).isNull()
    # from_json ignores text after the closing brace and reads an empty
    # payload as an object with no keys; a JSON object must end with "}".
    # Trimming is slow, so only text that ends otherwise is trimmed.
    ends = F.col(text_col).endswith("}") | F.rtrim(F.col(text_col), F.lit(" \t\n\r")).endswith("}")
    closed = ends & _alone(F.col(text_col))
    # Which parse each field reads: 0 the plain one, 1 the VARIANT one, 2 the
    # retry; NULL when the payload is not a JSON object. Computed once per row.
    mode_col = f"{prefix}_mode"
    mode = (
        F.when(~F.coalesce(closed, F.lit(False)), F.lit(None))
        .when(fast.isNotNull() & ~careful, F.lit(0))
        .when(exact_ok, F.lit(1))
        .when(retry_ok, F.lit(2))
    )
    parsed = parsed.withColumn(mode_col, mode.cast("tinyint"))
    m = F.col(mode_col)
    is_object = m.isNotNull()
    use_fast = m == 0
    use_exact = m == 1
    use_retry = m == 2

    # The VARIANT checks, for doubtful records only, in one conditional column.
    checked: list[Column] = []
    for key, kind in keys.items():
        n = names[key]
        if kind in (STRING, LONG):
            # The exact and retry parses both hold these keys as VARIANT.
            v = F.coalesce(
                F.when(use_exact, exact.getField(n)), F.when(use_retry, retry.getField(n))
            )
            t = F.schema_of_variant(v)
            present = v.isNotNull() & (t != "VOID")
            if kind == STRING:
                ok = t == "STRING"
                value = F.when(ok, F.variant_get(v, "$", "string"))
            else:
                ok = t.isin(*_INTEGER_TYPES)
                value = F.when(ok, F.try_variant_get(v, "$", "bigint"))
            bad = present & ~ok
        else:
            # The retry parse holds numeric keys as DOUBLE: it only runs when
            # a bare NaN or Infinity token defeated the VARIANT parse.
            v = F.when(use_exact, exact.getField(n))
            t = F.schema_of_variant(v)
            ok = _numeric(t)
            d = F.coalesce(
                F.when(ok, F.variant_get(v, "$", "double")), F.when(use_retry, retry.getField(n))
            )
            bad = v.isNotNull() & (t != "VOID") & ~ok
            if kind == DOUBLE:
                value = d
            elif kind == WHOLE:
                exact_int = F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))
                whole = ~F.isnan(d) & (F.abs(d) < F.lit(9.2e18)) & (d == F.floor(d))
                value = F.coalesce(exact_int, F.when(whole, d.cast("bigint")))
            else:
                raise ValueError(f"unknown field kind {kind!r}")
        checked += [value.alias(f"v_{n}"), F.coalesce(bad, F.lit(False)).alias(f"w_{n}")]
    checked_col = f"{prefix}_checked"
    parsed = parsed.withColumn(checked_col, F.when(m > 0, F.struct(*checked)))
    check = F.col(checked_col)

    fields: dict[str, Column] = {}
    wrong: dict[str, Column] = {}
    for key, kind in keys.items():
        n = names[key]
        quick = F.when(use_fast, fast.getField(n))
        bare = F.lit(False)
        if kind == STRING:
            bare = F.coalesce(F.regexp_like(quick, F.lit(_BARE)), F.lit(False))
            quick = F.when(~bare, quick)
        value = F.coalesce(quick, check.getField(f"v_{n}"))
        if kind == WHOLE:
            d = quick
            whole = ~F.isnan(d) & (F.abs(d) < F.lit(9.2e18)) & (d == F.floor(d))
            value = F.coalesce(F.when(whole, d.cast("bigint")), check.getField(f"v_{n}"))
        fields[key] = value
        wrong[key] = bare | F.coalesce(check.getField(f"w_{n}"), F.lit(False))
    return parsed, Decoded(fields=fields, is_object=is_object, wrong_type=wrong)
