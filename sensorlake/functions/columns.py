"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing runs as a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive bounds of a storable reading value.
VALUE_LOW = -200.0
VALUE_HIGH = 1000.0

# Decimal types used for exact sums of measured values, and for their totals.
# They hold every storable value to 15 decimals; larger values must be
# filtered or made NULL before the cast.
EXACT = "decimal(18,15)"
EXACT_TOTAL = "decimal(28,15)"

# The white space characters that Python's str.strip removes.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number as landed text: optional minus, digits, optional dot and digits.
_SIGNED_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(value: str | Column) -> Column:
    """True when value is neither NULL nor NaN."""
    v = col_(value)
    return v.isNotNull() & ~F.isnan(v)


def in_value_domain(value: str | Column) -> Column:
    """True when value is a number strictly between -200 and 1000."""
    v = col_(value)
    return is_number(v) & (v > F.lit(VALUE_LOW)) & (v < F.lit(VALUE_HIGH))


def exact_mean(value: str | Column) -> Column:
    """Mean with an exact decimal sum, so that equal inputs give equal bits.

    The sum is cast to double once and divided by the count, which keeps
    means of two-decimal readings stable against summation order.
    """
    v = col_(value)
    return exact_mean_of(F.sum(v.cast(EXACT)), F.count(v))


def exact_mean_of(total: Column, n: Column) -> Column:
    """Mean from an exact decimal total and a count; NULL for no values."""
    return F.try_divide(total.cast("double"), n.cast("double"))


def strip_ws(text: str | Column) -> Column:
    """Remove white space at both ends, as Python's ``str.strip`` does (no regex)."""
    return F.btrim(col_(text), F.lit(WHITE_SPACE))


def decode_utf8_dropping_invalid(raw: str | Column) -> Column:
    """Decode bytes as UTF-8, removing every sequence that does not decode.

    Validation marks such sequences with U+FFFD. One that stands in the
    text itself is kept: it is written as an escape while marks are removed.
    """
    text = F.replace(col_(raw).cast("string"), F.lit("\ue000"), F.lit("\ue000a"))
    escaped = F.replace(text, F.lit("\ufffd"), F.lit("\ue000b"))
    valid = F.replace(F.make_valid_utf8(escaped), F.lit("\ufffd"), F.lit(""))
    return F.replace(F.replace(valid, F.lit("\ue000b"), F.lit("\ufffd")), F.lit("\ue000a"), F.lit("\ue000"))


def parse_decimal_text(text: str | Column) -> Column:
    """Parse landed number text: trim, decimal comma to dot, strict pattern.

    Anything else (``nan``, ``inf``, ``1.234,5``, empty, NULL) gives NULL,
    so no NaN can enter the output.
    """
    cleaned = F.replace(strip_ws(text), F.lit(","), F.lit("."))
    return F.when(cleaned.rlike(_SIGNED_DECIMAL), cleaned.cast("double"))


def derived_temperature(ph: str | Column, humidity: str | Column, jitter: Column | None = None) -> Column:
    """Synthetic temperature channel of a serial sample.

    25 + (humidity - 50) / 2 + 4 * (ph - 7), plus an optional jitter,
    clamped to [18, 90] and rounded to two decimals. NULL inputs give NULL
    rather than a clamp bound.
    """
    p, h = col_(ph), col_(humidity)
    base = F.lit(25.0) + (h - F.lit(50.0)) / F.lit(2.0) + (p - F.lit(7.0)) * F.lit(4.0)
    if jitter is not None:
        base = base + jitter
    clamped = F.greatest(F.lit(18.0), F.least(F.lit(90.0), base))
    return F.when(p.isNotNull() & h.isNotNull(), F.round(clamped, 2))


def seeded_jitter(seed: int, *keys: str | Column, low: float = -1.0, high: float = 1.5) -> Column:
    """Uniform value in [low, high) drawn from a hash of seed and row keys.

    The draw depends only on the seed and the keys, never on partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[col_(k) for k in keys])
    unit = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return F.lit(low) + unit * F.lit(high - low)


def octet_length_over(text: str | Column, limit: int) -> Column:
    """True when the UTF-8 byte length of text exceeds limit."""
    return F.octet_length(col_(text)) > F.lit(limit)
