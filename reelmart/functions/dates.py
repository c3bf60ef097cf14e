"""UTC calendar arithmetic on epoch seconds and on month keys (year * 100 + month).

These functions never convert to a timestamp, so the session time zone has no effect.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def epoch_seconds(day: date) -> int:
    """Return midnight UTC at the start of ``day`` in epoch seconds."""
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def month_epoch_bounds(key: int) -> tuple[int, int]:
    """Return a month's inclusive start and exclusive end in epoch seconds."""
    year, month = divmod(key, 100)
    next_month_start = date(year + month // 12, month % 12 + 1, 1)
    return epoch_seconds(date(year, month, 1)), epoch_seconds(next_month_start)


def utc_date(seconds: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.expr(_utc_date_sql(seconds))


def utc_year(seconds: str) -> Column:
    """Extract the UTC year from epoch seconds."""
    return F.expr(f"bigint(year({_utc_date_sql(seconds)}))")


def month_key(seconds: str) -> Column:
    """Convert epoch seconds to a UTC month key."""
    date_sql = _utc_date_sql(seconds)
    return F.expr(f"bigint(year({date_sql}) * 100 + month({date_sql}))")


def month_start(key: str) -> Column:
    """Return the first day of the month for a month key."""
    return F.expr(f"make_date(int(({key}) div 100), int(({key}) % 100), 1)")


def year_of(key: str) -> Column:
    """Extract the year from a month key."""
    return F.expr(f"({key}) div 100")


def month_index(key: str) -> Column:
    """Convert a month key to a sequential index, so subtracting two gives calendar months."""
    return F.expr(f"({key}) div 100 * 12 + ({key}) % 100 - 1")


def month_key_from_index(index: str) -> Column:
    """Convert a :func:`month_index` value back to a month key."""
    return F.expr(f"({index}) div 12 * 100 + ({index}) % 12 + 1")


def decade_of(year: str) -> Column:
    """Round a year down to a multiple of ten."""
    return F.expr(f"try_subtract({year}, pmod({year}, 10))")


def year_of_iso_date(text: str) -> Column:
    """Return the year of a valid date in strict ``yyyy-MM-dd`` format, otherwise null."""
    return F.expr(rf"""if({text} RLIKE r'\A(?!0000)\d\d\d\d-\d\d-\d\d\z',
                bigint(year(try_cast({text} AS date))), NULL)""")


def explode_periods(key: str, grains: tuple[str, ...]) -> Column:
    """Explode a month key into one (``grain``, ``first_month``) row per enclosing period."""
    periods = [
        f"struct('{g}' AS grain, {_first_month_sql(g, key)} AS first_month)"
        for g in grains
    ]
    return F.expr(f"inline(array({', '.join(periods)}))")


def is_same_period(grain: str, key: str, other_key: str) -> Column:
    """Check whether two month keys share a period at ``grain``; false if exactly one is null."""
    return F.expr(
        f"{_first_month_sql(grain, key)} <=> {_first_month_sql(grain, other_key)}"
    )


def period_label(grain: str, first_month: str) -> Column:
    """Format a period as a label such as ``2004-03``, ``2004-Q1``, ``2004`` or ``all``."""
    year = f"({first_month} div 100)"
    month = f"({first_month} % 100)"
    return F.expr(f"""CASE {grain}
            WHEN 'month' THEN concat({year}, '-', lpad({month}, 2, '0'))
            WHEN 'quarter' THEN concat({year}, '-Q', ({month} + 2) div 3)
            WHEN 'all' THEN 'all'
            ELSE string({year})
        END""")


def _utc_date_sql(seconds: str) -> str:
    return f"date_from_unix_date(int(floor(({seconds}) / {SECONDS_PER_DAY})))"


def _first_month_sql(grain: str, key: str) -> str:
    return {
        "month": key,
        "quarter": f"({key} - ({key} % 100 - 1) % 3)",
        "year": f"({key} div 100 * 100 + 1)",
        "decade": f"({key} div 1000 * 1000 + 1)",
        "all": f"nvl2({key}, 0L, NULL)",
    }[grain]
