"""Reading API text leaves as typed values, and ledger arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(18,5)"
UNITS = "decimal(26,12)"
SUM_AMOUNT = "decimal(28,5)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount(c: Column | str) -> Column:
    """Text such as ``12``, ``12.50000`` or ``-3`` as an exact decimal; bad text is NULL."""
    return _col(c).try_cast(AMOUNT)


def units(c: Column | str) -> Column:
    """Text as a wide exact decimal for quantities and stock units."""
    return _col(c).try_cast(UNITS)


def integer(c: Column | str) -> Column:
    return _col(c).try_cast("int")


def timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text (UTC when no offset) as a timestamp; bad text is NULL."""
    return _col(c).try_cast("timestamp")


def round_half_away(c: Column | str) -> Column:
    """Round a decimal to a whole number, halves away from zero, as a BIGINT."""
    return F.round(_col(c), 0).cast("bigint")


def negate_units(c: Column | str) -> Column:
    """Unary minus kept at the units type (multiplying by -1 would drop scale)."""
    return (-_col(c)).cast(UNITS)


# What a warehouse amount holds: 13 digits before the point.
AMOUNT_LIMIT = 10**13


def is_number(c: Column | str) -> Column:
    """Whether text is a decimal number below ``AMOUNT_LIMIT`` in size."""
    size = F.abs(_col(c).try_cast("decimal(38,18)"))
    plain = _col(c).rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    return plain & F.coalesce(size < F.lit(AMOUNT_LIMIT), F.lit(False))


def is_whole_number(c: Column | str) -> Column:
    """Whether text is digits with or without a sign."""
    return _col(c).rlike(r"^\s*[+-]?[0-9]+\s*$")


def is_time(c: Column | str) -> Column:
    """Whether text names a day of the calendar, with or without a time of day."""
    return _col(c).rlike(r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$") & timestamp(c).isNotNull()
