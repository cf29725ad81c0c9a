"""Text forms shared by reports and exports: timestamps, numbers and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of a UTC timestamp with a ``+00:00`` offset.

    Like Python's ``datetime.isoformat()``: six fraction digits, or none at
    all when the microseconds are zero. Needs a UTC session.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00")))


def whole_double_text(amount: Column) -> Column:
    """A whole amount as Python prints ``float(amount)``: ``199`` gives ``199.0``.

    Built from the integer text, so large amounts never switch to exponent form.
    """
    return F.concat(amount.cast("long").cast("string"), F.lit(".0"))


def py_float_text(x: Column) -> Column:
    """Python's ``str(float)`` for the usual magnitudes: 75.0, 91.5, 0.25.

    Whole values below 1e16 print with a ``.0`` from their integer text; other
    values use the shortest round-trip text.
    """
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e16))
    return F.when(x.isNull(), F.lit(None).cast("string")) \
        .when(whole, F.concat(x.cast("decimal(20,0)").cast("string"), F.lit(".0"))) \
        .otherwise(x.cast("string"))


def stable_uuid(*parts: Column) -> Column:
    """A repeatable UUID-shaped id (8-4-4-4-12 lower-case hex) from natural keys.

    Jobs derive new ids from the keys of what they create, so a rerun or a
    retried task yields the same ids.
    """
    h = F.md5(F.concat_ws("\u001f", *[p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def canonical_uuid(key: Column) -> Column:
    """The hyphenated lower-case form of a key that parses as a UUID, else null.

    Accepts any case, hyphens or none, braces and a ``urn:uuid:`` prefix.
    """
    k = F.lower(key)
    k = F.regexp_replace(F.regexp_replace(k, "urn:", ""), "uuid:", "")
    k = F.regexp_replace(k, r"^[{}]+|[{}]+$", "")
    k = F.regexp_replace(k, "-", "")
    return F.when(k.rlike(r"^[0-9a-f]{32}\z"),
                  F.concat_ws("-", F.substring(k, 1, 8), F.substring(k, 9, 4), F.substring(k, 13, 4),
                              F.substring(k, 17, 4), F.substring(k, 21, 12)))


def char_length(c: Column) -> Column:
    """Length in Unicode characters (code points), as Python's ``len``."""
    return F.char_length(c)
