"""Column expressions shared by several jobs.

All are built from Spark's own functions so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_id(dow: str | Column, hour: str | Column) -> Column:
    """Key of a weekday-and-hour slot: ``dow * 100 + hour``."""
    return col(dow) * 100 + col(hour)


def day_part(hour: str | Column) -> Column:
    """Part of the day for an hour, ranges inclusive; anything else is night."""
    h = col(hour)
    return (F.when(h.between(5, 11), F.lit("morning"))
            .when(h.between(12, 17), F.lit("afternoon"))
            .when(h.between(18, 22), F.lit("evening"))
            .otherwise(F.lit("night")))


def round_half_up(value: str | Column, places: int) -> Column:
    """Round a decimal half away from zero and return it as a double.

    Spark's ``round`` on a decimal rounds half away from zero exactly, which
    is why means of day gaps are kept decimal until this last step.
    """
    return F.round(col(value), places).cast("double")


def exact_mean(total: str | Column, count: str | Column) -> Column:
    """``total / count`` as a decimal, NULL when the count is 0."""
    return F.try_divide(col(total).cast("decimal(28,6)"), col(count).cast("decimal(20,0)"))


def seeded_uniform(seed: int | str, key: str | Column) -> Column:
    """A number in [0, 1) drawn from ``md5(seed ':' key)``.

    The draw depends only on the seed and the row's key, never on the
    partitioning, so a sample or split is repeatable on any cluster.  The
    first 8 hex digits give a 32-bit integer, divided by 2^32.
    """
    h = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), col(key).cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def utc_day(time: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(time)) / 86400).cast("int"))
