"""Column expressions that read the raw text of the source tables.

Every function here returns a Spark ``Column`` built only from built-in
functions, so the expressions stay inside whole-stage code generation and
can be used in ``select``, ``where`` and ``groupBy`` alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
WIDE_MONEY = "decimal(38,2)"

# White space removed around flag text: space, tab, newline, carriage return,
# form feed and vertical tab.
_WHITESPACE = " \t\n\r\f\u000b"

# Money text after '$', ',' and white space are stripped: an optional leading
# minus, digits, and at most two decimals.
_MONEY_PATTERN = r"^-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_lower(c: str | Column) -> Column:
    """Text with surrounding white space removed, lower-cased."""
    return F.lower(F.btrim(_col(c), F.lit(_WHITESPACE)))


def fraud_flag(c: str | Column = "is_fraud") -> Column:
    """Read a label: 'yes' is true, 'no' is false, anything else null.

    Case is ignored and surrounding white space removed.
    """
    t = trimmed_lower(c)
    return F.when(t == "yes", F.lit(True)).when(t == "no", F.lit(False))


def money_text(c: str | Column) -> Column:
    """Money text with '$', ',' and white space removed."""
    return F.regexp_replace(_col(c), r"[$,\s]", "")


def money_value(c: str | Column, dtype: str = MONEY) -> Column:
    """Money text as a decimal; null when null or unreadable.

    ``$-77.00``, ``-$5.10`` and ``$1,234.56`` read as -77.00, -5.10 and
    1234.56; ``n/a``, empty text or ``USD 12.00`` give null.
    """
    t = money_text(c)
    return F.when(t.rlike(_MONEY_PATTERN), t.try_cast(dtype))


def rate_pct(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to 4 places.

    Computed in exact integer arithmetic: floor((2e6*part + whole) / (2*whole))
    is the rounded rate in units of 1e-4 for non-negative counts, so no
    floating-point division decides a rounding tie. Null when whole is 0.
    """
    k = _col(part).cast("decimal(38,0)")
    n = _col(whole).cast("decimal(38,0)")
    num = k * F.lit(2000000) + n
    den = n * F.lit(2)
    units = ((num - num % den) / den).cast("long")
    return F.when(n > 0, units.cast("double") / F.lit(10000.0))


def round_money(c: str | Column) -> Column:
    """Round to cents, half away from zero, and report as a double."""
    return F.round(_col(c).cast(WIDE_MONEY), 2).cast("double")


def repaired_zip(c: str | Column = "zip") -> Column:
    """Five-digit zip from its text: a float suffix ``.0`` goes and lost leading
    zeros come back, so ``9345.0`` is 09345; null for anything else."""
    t = F.regexp_replace(_col(c), r"\.0\z", "")
    return F.when(t.rlike(r"\A[0-9]{1,5}\z"), F.lpad(t, 5, "0"))


def error_kinds(c: str | Column = "errors") -> Column:
    """Comma-separated error kinds as a list of trimmed, non-empty texts,
    in written order; empty when the text is null or blank."""
    parts = F.split(F.coalesce(_col(c), F.lit("")), ",")
    trimmed = F.transform(parts, lambda p: F.btrim(p, F.lit(_WHITESPACE)))
    return F.filter(trimmed, lambda p: p != "")


def month_text_start(c: str | Column) -> Column:
    """First day of the month written as 'MM/YYYY'; null when unreadable."""
    t = F.btrim(_col(c), F.lit(_WHITESPACE))
    return F.when(
        t.rlike(r"^(0?[1-9]|1[0-2])/[0-9]{4}$"),
        F.try_to_date(F.concat(F.lit("1/"), t), "d/M/yyyy"),
    )


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def _half_up_quotient(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero, for whole decimal(38,0) operands
    with den > 0, in exact arithmetic."""
    a = F.abs(num)
    twice = a * F.lit(2) + den
    den2 = den * F.lit(2)
    q = (twice - twice % den2) / den2
    return F.when(num < 0, -q).otherwise(q).cast("decimal(38,0)")


def mean_money(total: str | Column, count: str | Column) -> Column:
    """Mean of money values from their sum and count, rounded half away from
    zero to cents, as a double; null when the count is 0.

    The rounding works on whole cents, so no intermediate decimal scale can
    shift a value across a rounding tie.
    """
    cents = (_col(total) * F.lit(100)).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    return F.when(n > 0, (_half_up_quotient(cents, n) / F.lit(100)).cast("double"))


def wall_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-free timestamp, from
    its calendar fields, so no session time zone shifts them."""
    t = _col(ts).cast("timestamp_ntz")
    days = F.date_diff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = days * 1440 + F.hour(t) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def _whole(amount: Column, unit: int) -> Column:
    """How many whole units an amount holds, truncated toward zero."""
    return F.call_function("div", amount, F.lit(unit).cast("long"))


def wall_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-free timestamp,
    counted in wall time."""
    return _whole(wall_micros(ts), 1_000_000)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from one zone-free timestamp to another."""
    return _whole(wall_micros(end) - wall_micros(start), 1_000_000)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from one zone-free timestamp to another, truncated toward
    zero (negative when end is earlier)."""
    return _whole(wall_micros(end) - wall_micros(start), 86_400_000_000)


def floor_to(ts: str | Column, seconds: int) -> Column:
    """A zone-free timestamp rounded down to a multiple of ``seconds`` since
    midnight 1970-01-01 (hours, ten-minute windows), in wall time."""
    into = wall_seconds(ts) % F.lit(seconds)
    return _col(ts).cast("timestamp_ntz") - F.make_interval(secs=into.cast("decimal(18,6)"))
