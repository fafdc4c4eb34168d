"""Column expressions for market data.

Every function here maps Columns to a Column and stays inside Spark's
code-generated expression engine.  Arithmetic follows IEEE rules even when
the session runs in ANSI mode: a non-zero number divided by zero is an
infinity, while 0/0, NaN and logs of negatives become NULL, so that one bad
bar never fails a whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date text with a UTC offset, e.g. 2003-07-01 00:00:00-04:00.
OFFSET_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
OFFSET_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"

# A plain decimal number such as 1.50, -2.00, .5 or 12.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_nan(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def ratio(a: Column | str, b: Column | str) -> Column:
    """IEEE quotient a / b with NaN results turned into NULL.

    x/0 is +-infinity for x != 0, 0/0 is NULL, a NULL or NaN operand is NULL.
    The CASE keeps the division away from a zero divisor, so ANSI mode never
    raises here.
    """
    a = null_nan(a)
    b = null_nan(b)
    inf = F.lit(float("inf"))
    q = F.when(b != 0, a / b).when(b == 0, F.when(a > 0, inf).when(a < 0, -inf))
    # NULL operands stay NULL; 0/0, inf/inf and NaN operands give NaN, which
    # becomes NULL.
    return null_nan(q)


def log_ratio(a: Column | str, b: Column | str) -> Column:
    """Natural log of the IEEE quotient a / b.

    ln(0) is -infinity, ln(+infinity) is +infinity, the log of a negative
    number or of NULL is NULL.
    """
    r = ratio(a, b)
    # ln is NULL for r <= 0 in Spark; only r = 0 needs its IEEE value.
    return F.when(r == 0, F.lit(float("-inf"))).otherwise(F.ln(r))


def change(current: Column | str, previous: Column | str) -> Column:
    """Relative change current / previous - 1, with the rules of ratio."""
    return ratio(current, previous) - F.lit(1.0)


def from_percent(c: Column | str) -> Column:
    """Percent to fraction: 1.5 becomes 0.015."""
    return _col(c).cast("double") / F.lit(100.0)


def trimmed_decimal(c: Column | str) -> Column:
    """Text cell padded with spaces to a double; empty text and NULL are NULL.

    Text that is not a plain decimal number is NULL as well; callers that need
    to reject such text test it with is_decimal_or_empty.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_decimal_or_empty(c: Column | str) -> Column:
    """True when the trimmed cell is NULL, empty or a plain decimal number."""
    t = F.trim(_col(c))
    return F.coalesce(t.rlike(DECIMAL_PATTERN) | (t == F.lit("")), F.lit(True))


def is_year_month(c: Column | str) -> Column:
    """True when the trimmed text is yyyyMM with a month from 01 to 12."""
    t = F.trim(_col(c))
    month = F.substring(t, 5, 2)
    return F.coalesce(
        t.rlike(r"^[0-9]{6}$") & (month >= F.lit("01")) & (month <= F.lit("12")),
        F.lit(False),
    )


def decoded_path(path: Column) -> Column:
    """Part of a scanned file's path as it is named on disk.

    Scans report paths percent-encoded, where a plus sign stands for itself.
    """
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def year_month(c: Column | str) -> Column:
    """yyyyMM text (spaces trimmed) to the first day of that month.

    Text that is not a valid yyyyMM gives NULL; use is_year_month to reject it.
    """
    t = F.trim(_col(c).cast("string"))
    return F.when(
        is_year_month(t),
        F.make_date(
            F.substring(t, 1, 4).cast("int"),
            F.substring(t, 5, 2).cast("int"),
            F.lit(1),
        ),
    )


def is_offset_timestamp(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike(OFFSET_TIMESTAMP_PATTERN), F.lit(False))


def offset_timestamp(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS+HH:MM' text to the instant it names.

    Any other text, including a bare date, gives NULL.
    """
    c = _col(c)
    return F.when(
        is_offset_timestamp(c),
        F.try_to_timestamp(c, F.lit(OFFSET_TIMESTAMP_FORMAT)),
    )


def utc_offset_minutes(c: Column | str) -> Column:
    """Signed UTC offset in minutes of offset-timestamp text, -300 for -05:00.

    NULL whenever offset_timestamp gives NULL.
    """
    c = _col(c)
    sign = F.when(F.substring(c, 20, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    minutes = F.substring(c, 21, 2).cast("int") * 60 + F.substring(c, 24, 2).cast("int")
    return F.when(offset_timestamp(c).isNotNull(), (sign * minutes).cast("int"))
