"""Money as received in request logs, and money in integer cents for stateful replays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions.columns import c

# An optional minus sign, 1 to 13 integer digits, optionally a dot and one or two decimals.
AMOUNT_PATTERN = r"^-?[0-9]{1,13}(\.[0-9]{1,2})?$"


def trimmed(text) -> Column:
    """Text without surrounding white space."""
    return F.regexp_replace(c(text), r"^\s+|\s+$", "")


def amount_is_readable(text) -> Column:
    return trimmed(text).rlike(AMOUNT_PATTERN)


def parse_amount(text) -> Column:
    """decimal(15,2) of an amount text, or null when absent or unreadable."""
    return F.when(amount_is_readable(text), trimmed(text).cast("decimal(15,2)"))


def amount_valid(text) -> Column:
    """False only for a present text that does not convert; a null text is valid here."""
    return c(text).isNull() | amount_is_readable(text)


def to_cents(money) -> Column:
    return (c(money) * 100).cast("bigint")


def from_cents(cents, precision: int = 15) -> Column:
    return (c(cents).cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},2)")
