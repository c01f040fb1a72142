"""Free-text running times to minutes.

The leftmost match of "hours then optional minutes" or "minutes" is read;
parts that do not take part count 0.  Text with no match gives 0, while a
missing value stays null, so callers can tell "unparsed" from "unknown".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours with optional minutes (groups 1 and 2), or minutes alone (group 3).
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"

# Audit forms (case is ignored): a text that is only "<digits> minutes", and
# a text that starts with digits followed by "m".
STRICT_MINUTES = r"^\d*\s*minutes$"
LOOSE_MINUTES = r"^\d*\s*m"

_PATTERN = "(?U)" + DURATION


def _group(text: Column, idx: int) -> Column:
    return F.coalesce(F.regexp_extract(text, _PATTERN, idx).try_cast("double"), F.lit(0.0))


def parse_minutes(text: Column) -> Column:
    """Running time in minutes; 0 when text has no match, null when text is null."""
    hours, extra, minutes = _group(text, 1), _group(text, 2), _group(text, 3)
    value = F.when(minutes != 0, minutes).otherwise(hours * 60 + extra)
    return F.when(text.isNotNull(), value)


def strict_minutes(text: Column) -> Column:
    return text.rlike("(?iU)" + STRICT_MINUTES)


def loose_minutes(text: Column) -> Column:
    return text.rlike("(?iU)" + LOOSE_MINUTES)
