"""Scalar column expressions for submissions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export's timestamp format: milliseconds and a literal (quoted) Z.
DATE_ADDED_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# Spark's parser is lenient (case-insensitive letters, 1-3 fraction digits),
# so the exact shape is checked first.
DATE_ADDED_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_date(date_added: str | Column, strict: bool = False) -> Column:
    """The calendar date written in ``date_added``.

    The ``Z`` is treated as literal text, so the date is the one written,
    whatever the session time zone.  Text that does not have exactly the
    export's shape, or is not a real date and time, gives NULL; with
    ``strict=True`` it raises instead.  A missing ``date_added`` is NULL in
    both modes.
    """
    c = _col(date_added)
    date = F.when(c.rlike(DATE_ADDED_SHAPE), F.try_to_date(c, DATE_ADDED_FORMAT))
    if strict:
        refused = F.raise_error(F.concat(F.lit("malformed date_added: "), c)).cast("date")
        return F.when(c.isNotNull() & date.isNull(), refused).otherwise(date)
    return date


def play_instant(date_added: str | Column) -> Column:
    """The UTC instant written in ``date_added`` (NULL when malformed).

    Built from the written fields with ``try_make_timestamp(..., 'UTC')``,
    so the result does not depend on the session time zone; a seconds
    field of 60 is rejected rather than rolled into the next minute.
    """
    c = _col(date_added)

    def part(start: int, length: int, kind: str = "int") -> Column:
        return F.substring(c, start, length).cast(kind)

    ok = c.rlike(DATE_ADDED_SHAPE) & (part(18, 2) < 60)
    return F.when(ok, F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2),
                                           part(15, 2), part(18, 6, "decimal(8,3)"),
                                           F.lit("UTC")))


def ex_percent(ex_hundredths: str | Column) -> Column:
    """EX as a percentage: the export stores hundredths of a percent."""
    return _col(ex_hundredths) / F.lit(100)


def exact_mean(total: Column, count: Column, scale: int = 1) -> Column:
    """``total / (count * scale)`` as one correctly rounded division.

    ``total`` is an exact integer sum, so the mean does not depend on the
    order in which a distributed sum met its values.
    """
    return F.when(count > 0, total.cast("double") / (count.cast("double") * scale))


def half_up_mean(total: Column, count: Column, multiplier: int = 1) -> Column:
    """Mean ``total / count`` times ``multiplier``, rounded half away from
    zero to a whole number, then divided by 100, in exact integer arithmetic.

    With EX stored in hundredths, ``multiplier=1`` gives the mean percentage
    to two places; for points, ``multiplier=100`` gives the mean to two places.
    Doing it on integers avoids the double-rounding disagreements that a
    rounded mean of doubles has between engines.
    """
    num = F.abs(total) * F.lit(2 * multiplier) + count
    den = count * F.lit(2)
    whole = (num - F.pmod(num, den)) / den
    return F.when(count > 0, F.signum(total) * whole / F.lit(100.0))


def padded_chart_id(season: str | Column, chart_id: str | Column) -> Column:
    """Composite id: season followed by the chart id padded to at least three
    digits and never truncated (1234 gives ``'20231234'``)."""
    cid = _col(chart_id).cast("string")
    padded = F.when(F.length(cid) < 3, F.lpad(cid, 3, "0")).otherwise(cid)
    return F.concat(_col(season), padded)
