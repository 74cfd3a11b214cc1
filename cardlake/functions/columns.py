"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Calendar helpers work on epoch microseconds, which makes the
UTC day and month independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Settled statuses counted by the spend reports.
SETTLED_STATUSES = ("POSTED", "REVERSED", "DISPUTED")
# Statuses that consume the daily allowance.
DAILY_SPEND_STATUSES = ("AUTHORIZED", "POSTED")
# Transaction types that are spend and face the limit checks and insert guards.
SPEND_TYPES = ("PURCHASE", "CASH_ADVANCE", "CASH_WITHDRAWAL")
# Types allowed to carry a zero or negative amount.
CREDIT_TYPES = ("REFUND", "REVERSAL")

# How row images write instants.
JSON_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def c(name) -> Column:
    return F.col(name) if isinstance(name, str) else name


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c(ts)) / MICROS_PER_DAY).cast("int"))


def date_start(d) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(c(d)).cast("bigint") * MICROS_PER_DAY)


def utc_month_start(ts) -> Column:
    """First instant of the UTC month containing an instant."""
    return date_start(F.trunc(utc_date(ts), "MM"))


def utc_timestamp(ts: datetime | str) -> Column:
    """Literal instant; naive datetimes and ISO strings without offset are read as UTC."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    delta = ts - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def add_months_utc(ts: datetime | str, months: int) -> datetime:
    """Calendar month arithmetic on a UTC instant, day clamped to the month's end."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    ts = ts.astimezone(timezone.utc)
    total = ts.year * 12 + (ts.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    days_in_month = [31, 29 if (year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)) else 28,
                     31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]
    return ts.replace(year=year, month=month, day=min(ts.day, days_in_month))


def expiry_instant(year, month) -> Column:
    """00:00 UTC on the first day of the expiry month; null when it cannot be formed."""
    return F.try_make_timestamp(c(year).cast("int"), c(month).cast("int"), F.lit(1), F.lit(0), F.lit(0),
                                F.lit(0).cast("decimal(8,6)"), F.lit("UTC"))


def last_four(pan) -> Column:
    """Last four characters of a masked card number."""
    return F.right(c(pan), F.lit(4))


def full_name(first, last) -> Column:
    return F.concat(c(first), F.lit(" "), c(last))


def stable_uuid(*parts) -> Column:
    """A UUID-shaped key hashed from its parts, so a rerun of the same request gets the same key.

    Parts are columns or column names; pass literals as F.lit(...).
    """
    h = F.md5(F.concat_ws(":", *[c(p).cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def truncated_average(total, count, scale: int = 6) -> Column:
    """total / count truncated toward zero at `scale` decimals, computed exactly.

    total (two decimals) times 10^scale is an integer; removing the remainder makes the
    integer division exact, and the final shift by 10^scale adds no rounding.
    """
    n = (c(total) * F.lit(10 ** scale)).cast("decimal(38,0)")
    d = c(count).cast("decimal(20,0)")
    q = ((n - n % d) / d).cast("decimal(38,0)")
    return (q / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")


def json_image(cols: list[str] | None = None, alias: str | None = None) -> Column:
    """JSON object of a row image; null members are left out and timestamps keep microseconds."""
    s = F.struct(*(cols or ["*"]))
    j = F.to_json(s, JSON_TIME)
    return j.alias(alias) if alias else j


def first_failure(checks: list[tuple[Column, object]]) -> Column:
    """Value of the first check whose condition is true, else null."""
    expr = None
    for cond, value in checks:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr
