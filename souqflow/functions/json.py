"""Column helpers for loose JSON documents held as text.

Documents are parsed once into Spark's variant type. ``schema_of_variant``
tells an absent key (SQL null) from a JSON null (``VOID``) and names the JSON
kind of a value, which is what the request and lookup rules test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse(text: Column | str) -> Column:
    """Variant of a JSON text, null when the text is null or not JSON."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(c)


def at(v: Column, path: str) -> Column:
    """The variant at a JSON path; SQL null when the path is absent."""
    return F.variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """JSON kind of a variant: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN,
    OBJECT<..>, ARRAY<..>, VOID for JSON null, SQL null when absent."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def is_json_null(v: Column) -> Column:
    return F.coalesce(kind(v) == "VOID", F.lit(False))


def is_number(v: Column) -> Column:
    k = kind(v)
    return F.coalesce(k.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")
                      | k.startswith("DECIMAL"), F.lit(False))


def is_integral_number(v: Column) -> Column:
    """A JSON number written without fraction or exponent."""
    return F.coalesce(kind(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))


def as_string(v: Column) -> Column:
    """The value of a JSON string; null for any other kind."""
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    """The value of a JSON number as a double; null for any other kind."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def truthy(v: Column) -> Column:
    """Python truthiness of a JSON value; an absent key is false.

    False for null, false, 0, "", [] and {}; true for anything else, so the
    string "false" is true.
    """
    k = kind(v)
    text = F.to_json(v)
    return (
        F.when(v.isNull() | (k == "VOID"), F.lit(False))
        .when(k == "BOOLEAN", F.variant_get(v, "$", "boolean"))
        .when(is_number(v), F.coalesce(F.try_variant_get(v, "$", "double") != 0.0, F.lit(True)))
        .when(k == "STRING", F.length(F.variant_get(v, "$", "string")) > 0)
        .when(k.startswith("ARRAY"), text != "[]")
        .when(k.startswith("OBJECT"), text != "{}")
        .otherwise(F.lit(True))
    )


# A decimal number as Python's float() reads it from text: optional sign,
# digits with an optional fraction, optional exponent, surrounding blanks.
PY_FLOAT_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def py_float(v: Column) -> Column:
    """``float(value or 0.0)`` as Python evaluates it, with failures as 0.

    Falsy values give 0; numbers and booleans convert; strings convert when
    they spell a decimal number (so "75" is 75 but "75d" is 0); NaN and
    infinities give 0.
    """
    k = kind(v)
    s = F.variant_get(v, "$", "string")
    raw = (
        F.when(~truthy(v), F.lit(0.0))
        .when(k == "BOOLEAN", F.lit(1.0))
        .when(is_number(v), F.try_variant_get(v, "$", "double"))
        .when((k == "STRING") & s.rlike(PY_FLOAT_TEXT), F.trim(s).try_cast("double"))
        .otherwise(F.lit(0.0))
    )
    return F.when(F.isnan(raw) | (F.abs(raw) == float("inf")) | raw.isNull(), F.lit(0.0)).otherwise(raw)


def evaluate_once(df: DataFrame) -> DataFrame:
    """``df`` with every column computed once per row, whatever filters follow.

    The optimizer moves a filter below the projection that computes its
    columns by substituting their expressions into the filter, so a filter on
    a field decoded from JSON would decode the document again, once per
    referenced field. Columns that come out of a generator cannot be
    substituted, so passing the row through ``inline`` of a one-element
    array keeps the decoding in one place, inside the same code-generated
    stage and without any shuffle or write.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
