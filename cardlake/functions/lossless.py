"""Conversions that never change a value: what the target type can't hold exactly becomes null.

A plain cast rounds `12.345` to cents and reads `2025-02` as the first of the month. Here a text converts only
if it is written as a value of the type and the type holds all of it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions.columns import c

DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})"
INSTANT = rf"{DAY}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}}0*)?"
WHOLE = r"[+-]?[0-9]+"
PATTERNS = {
    "tinyint": WHOLE, "smallint": WHOLE, "int": WHOLE, "bigint": WHOLE, "date": DAY, "boolean": "(?i)true|false",
    "float": rf"{WHOLE}(\.[0-9]+)?([eE]{WHOLE})?", "double": rf"{WHOLE}(\.[0-9]+)?([eE]{WHOLE})?",
}


def from_text(text, dtype: str) -> Column:
    """The text as a value of `dtype`, or null if it isn't one; white space around it doesn't count.

    Decimals may have more places than the type only if these are zeros. Instants without an offset are UTC,
    whatever the session's time zone. Texts that name no calendar day, or a number out of range, aren't values.
    """
    plain = F.regexp_replace(c(text), r"^\s+|\s+$", "")
    if dtype == "string":
        return c(text)
    if dtype == "timestamp":
        return F.when(plain.rlike(f"^{INSTANT}{ZONE}$"), plain.try_cast(dtype)).when(plain.rlike(f"^{INSTANT}$"), F.concat(plain, F.lit("Z")).try_cast(dtype))
    places = re.fullmatch(r"decimal\(\d+,(\d+)\)", dtype)
    pattern = rf"{WHOLE}(\.(?=[0-9])[0-9]{{0,{places[1]}}}0*)?" if places else PATTERNS[dtype]
    return F.when(plain.rlike(f"^({pattern})$"), plain.try_cast(dtype))


def converted(value, source: str, dtype: str) -> Column:
    """A column of type `source` as `dtype`, null where that would change the value."""
    if source == dtype:
        return c(value)
    if source == "string":
        return from_text(value, dtype)
    target = c(value).try_cast(dtype)
    return target if dtype == "string" else F.when(target.try_cast(source) == c(value), target)
