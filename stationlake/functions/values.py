"""Scalar column functions.

Every function returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_PATTERN = "yyyyMMddHH"
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """The value when it is a finite number; null for null, NaN and ±Infinity.

    Missing readings travel on the wire as bare ``NaN`` and a few as ``Infinity``;
    a time-series point never stores them, so no aggregate may see them.
    """
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_hour(c: Column | str) -> Column:
    """Parse a ``yyyyMMddHH`` stamp (UTC hour); invalid stamps become null.

    Only a string of exactly ten digits is accepted, so ``202301015`` (nine digits)
    does not silently parse as a different hour.
    """
    s = _col(c).cast("string")
    return F.when(s.rlike(r"^[0-9]{10}$"), parse_utc(s, HOUR_PATTERN))


def parse_utc(c: Column | str, pattern: str = TIME_PATTERN) -> Column:
    """Parse zoneless text as a UTC time, whatever the session time zone; null if invalid."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit(pattern + "X"))


def utc_date(c: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def format_time(c: Column | str) -> Column:
    """Render a timestamp as UTC ``yyyy-MM-dd HH:mm:ss`` (the wire and label format),
    whatever the session time zone.

    Built from the epoch seconds, so a daylight-saving shift of the session zone
    cannot move the hour.
    """
    secs = F.unix_seconds(_col(c))
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    rest = F.pmod(secs, F.lit(86400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "),
                    two(F.floor(rest / 3600)), F.lit(":"),
                    two(F.floor(F.pmod(rest, F.lit(3600)) / 60)), F.lit(":"),
                    two(F.pmod(rest, F.lit(60))))


def threshold_band(c: Column | str, step: float = 80, below: str = "green",
                   above: str = "red") -> Column:
    """Alert colour of a count: ``below`` under ``step``, ``above`` from it; null stays null."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c < step, below).otherwise(above)


def scale_to_range(c: Column | str, lo: float = -20.0, hi: float = 40.0) -> Column:
    """Position of a value on a fixed colour scale, clamped to [0, 1]; null stays null."""
    c = _col(c)
    pos = (c - F.lit(lo)) / F.lit(hi - lo)
    return F.when(c.isNotNull(), F.least(F.greatest(pos, F.lit(0.0)), F.lit(1.0)))


def display_value(c: Column | str, unit: str = " °C", missing: str = "-") -> Column:
    """A one-decimal label such as ``-3.5 °C``; ``missing`` when there is no value.

    Rounds half away from zero, then prints through a decimal, so there is no
    exponent and no ``-0.0``. Values too large for a decimal are whole numbers.
    """
    c = _col(c)
    text = F.coalesce(F.round(c, 1).try_cast("decimal(38,1)").cast("string"),
                      F.concat(plain_number(c), F.lit(".0")))
    return F.coalesce(F.concat(text, F.lit(unit)), F.lit(missing))


def exact_mean(c: Column | str, scale: int = 6) -> Column:
    """Arithmetic mean that does not depend on the order of rows where that is possible.

    Floating-point sums depend on the order rows reach a task, so a plain ``avg`` may
    change in its last bits from run to run. Values with at most ``scale`` decimals,
    which readings are, are summed as exact decimals instead. If any value of the group
    is finer or larger than that, the mean is the plain one. Nulls are ignored.
    """
    n, exact, fits, total = _mean_parts(_col(c), scale)
    return _mean(n, exact, fits, total)


def mean_parts(c: str, scale: int = 6) -> list[Column]:
    """What :func:`exact_mean` needs of some rows, so that parts can be combined later."""
    return [part.alias(f"{c}__{name}") for name, part in zip(_PARTS, _mean_parts(F.col(c), scale))]


def combined_parts(c: str) -> dict[str, Column]:
    """The aggregates that make one set of :func:`mean_parts` of several, by the names of the parts."""
    n, exact, fits, total = (f"{c}__{name}" for name in _PARTS)
    return {n: F.sum(n), exact: F.try_sum(exact), fits: F.bool_and(fits), total: F.sum(total)}


def mean_of_parts(c: str) -> Column:
    """The mean over all rows behind one set of :func:`mean_parts`."""
    return _mean(*(F.col(f"{c}__{name}") for name in _PARTS))


_PARTS = ("n", "exact", "fits", "total")


def _mean_parts(c: Column, scale: int) -> tuple[Column, ...]:
    exact = c.try_cast(f"decimal(38,{scale})")
    fits = F.when(c.isNotNull(), F.coalesce(exact.cast("double") == c, F.lit(False)))
    return F.count(c), F.try_sum(exact), F.bool_and(fits), F.sum(c)


def _mean(n: Column, exact: Column, fits: Column, total: Column) -> Column:
    return F.when(n > 0, F.when(fits & exact.isNotNull(), exact.cast("double")).otherwise(total) / n)


def plain_number(c: Column | str) -> Column:
    """A double as a plain decimal that reads back to the same double: no exponent,
    no trailing ``.0`` (``12.3``, ``100``, ``0.0001``, ``10000000``).

    Spark prints doubles at or above 1e7 or below 1e-3 with an exponent; there the
    decimal point is moved within the printed digits, so none of them is lost.
    """
    text = _col(c).cast("string")

    def part(i: int) -> Column:
        return F.regexp_extract(text, r"^(-?)(\d)\.(\d*?)0*E(-?\d+)$", i)

    digits, power, places = F.concat(part(2), part(3)), part(4).try_cast("int"), F.length(part(3))
    moved = (F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits))
             .when(places <= power, F.concat(digits, F.repeat(F.lit("0"), power - places)))
             .otherwise(F.concat(F.substring(digits, F.lit(1), power + 1), F.lit("."),
                                 F.substring(digits, power + 2, places))))
    return F.when(text.contains("E"), F.concat(part(1), moved)).otherwise(
        F.regexp_replace(text, r"\.0$", ""))
