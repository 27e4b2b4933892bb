"""Column functions for raw bytes and JSON scalars.

Payloads are parsed into Spark's VARIANT type rather than into typed fields:
a VARIANT keeps decimal digits exactly (``from_json`` into a STRING field
would round ``106.12345678901234567890`` through a double), and it tells a
JSON ``null`` apart from an absent name. Everything here is a built-in
expression, so decoding stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reader options for the lenient object syntax producers sometimes emit:
# single-quoted strings and unquoted names are accepted.
LENIENT_JSON = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true"}

_CORRUPT = "_corrupt_record"


def utf8_text(col: Column | str) -> Column:
    """Bytes as UTF-8 text; each invalid byte becomes U+FFFD, NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def parse_variant(text: Column) -> Column:
    """Parse JSON text into one VARIANT.

    NULL when the text is not exactly one valid JSON value, or when any object in
    it repeats a name, because VARIANT objects cannot hold two equal names. The
    parser stops after the first value, so the text is read as the first of two
    list elements. The second is a hash of the text, so no text can close the list itself.
    """
    seal = F.xxhash64(text)
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")), "variant", LENIENT_JSON)
    elements = F.array(F.try_variant_get(pair, "$", "array<variant>"))
    whole = F.filter(elements, lambda e: (F.size(e) == 2) & (F.try_variant_get(F.get(e, F.lit(1)), "$", "bigint") == seal))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def evaluate_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, computed exactly once per row.

    The optimizer pushes filters below projections by inlining the projected
    expressions, which would repeat an expensive parse in every predicate
    that reads it. A one-element generator is a barrier for that rewrite.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def parse_whole(text: Column, kind: str) -> Column:
    """Parse JSON text as one value of SQL type ``kind``; NULL unless it is exactly that.

    The text is read as a member of an object whose last member, a hash of the text,
    must follow it, so nothing can stand after the value.
    """
    seal = F.xxhash64(text)
    probe = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit(',"end":'), seal.cast("string"), F.lit("}")),
        f"value {kind}, end BIGINT, {_CORRUPT} STRING",
        {**LENIENT_JSON, "columnNameOfCorruptRecord": _CORRUPT},
    )
    whole = F.transform(F.array(probe), lambda p: F.when(p[_CORRUPT].isNull() & (p["end"] == seal), p["value"]))
    return F.get(whole, F.lit(0))


def is_malformed(text: Column) -> Column:
    """True when ``text`` is not a single parseable JSON object.

    Only used on the rare rows whose VARIANT parse failed, to tell malformed
    JSON apart from an object that merely repeats a name.
    """
    return ~starts_object(text) | parse_whole(text, "STRUCT<_any: STRING>").isNull()


# A bare number that is a member of an object or array, after everything before it.
_BEFORE = r"""\G((?:[^"'\w$\-]++|"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|[A-Za-z_$][\w$]*+)*+)"""
_NUMBER = _BEFORE + r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+\-]?\d++)?+)(?=\s*[,}\]])"
# The same without an exponent, the zeros that end its fraction left out of the second group.
_TRIMMED_NUMBER = _BEFORE + r"(-?(?:0|[1-9]\d*+)(?:\.\d*[1-9])?)\.?0*(?=\s*[,}\]])"


def numbers_as_text(text: Column) -> Column:
    """JSON text with its numbers quoted, so that parsing keeps them as written."""
    return F.regexp_replace(text, _NUMBER, '$1"$2"')


def long_numbers_as_text(text: Column) -> Column:
    """JSON text whose numbers are quoted if one is too long for a VARIANT to keep its digits.

    Zeros that end a fraction are left out, as :func:`scalar_text` does for other numbers.
    """
    quoted = F.regexp_replace(text, _TRIMMED_NUMBER, '$1"$2"')
    return F.when(text.rlike(r"[0-9][0-9.]{37}"), quoted).otherwise(text)


def starts_object(text: Column) -> Column:
    """True when the first non-blank character is an opening brace."""
    return text.rlike(r"^\s*\{")


def field(v: Column, name: str) -> Column:
    """Member ``name`` of a VARIANT object, matched exactly, as a VARIANT.

    SQL NULL when the name is absent; a VARIANT null when the JSON says null.
    """
    return F.variant_get(v, f"$['{name}']", "variant")


def variant_kind(v: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(v)


def is_nested(v: Column) -> Column:
    """True when a VARIANT holds an object or an array; False for SQL NULL."""
    kind = variant_kind(v)
    return F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))


def scalar_text(v: Column) -> Column:
    """Text of a JSON scalar.

    A string keeps its exact text (escapes resolved, spaces and case kept);
    an integer or boolean gives its literal; a decimal gives its digits with
    trailing fractional zeros and a bare point removed; JSON null gives NULL.
    """
    return v.cast("string")
