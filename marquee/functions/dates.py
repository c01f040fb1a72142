"""Free-text release dates to ``DATE``.

The leftmost of four forms wins, the earlier form at the same position:
long (``March 14, 1997``), numeric (``1997-03-14`` with any separator),
month-year (``March 1997``) and a bare year.  Month names are case-sensitive
and the day of the long and numeric forms must start with 1, 2 or 3, so
``March 4, 1997`` falls back to its year.  Parts that a form lacks default to
1, and an impossible date gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, in calendar order.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
_MONTHS = "|".join(MONTH_NAMES)

# The four date forms, tried leftmost first and in this order at one position.
LONG_FORM = rf"(?:{_MONTHS})\s[123]\d,\s\d{{4}}"
NUMERIC_FORM = r"\d{4}.[01]\d.[123]\d"
MONTH_YEAR_FORM = rf"(?:{_MONTHS})\s\d{{4}}"
YEAR_FORM = r"\d{4}"

_FLAGS = "(?dU)"
_ANY_FORM = f"{_FLAGS}({LONG_FORM}|{NUMERIC_FORM}|{MONTH_YEAR_FORM}|{YEAR_FORM})"


def date_token(text: Column) -> Column:
    """Leftmost date-like token, or null."""
    return F.regexp_substr(text, F.lit(_ANY_FORM))


def _month_number(name: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), name)


def _make_date(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", year, month.cast("string"), day.cast("string"))
    parsed = F.try_to_date(text, "yyyy-M-d")
    # Year zero does not exist in the Gregorian calendar.
    return F.when(year.rlike(r"^[0-9]{4}$") & (year != "0000"), parsed)


def token_to_date(token: Column) -> Column:
    """Date of a token matched by :func:`date_token`."""
    name = F.regexp_extract(token, r"^([A-Za-z]+)", 1)
    year_tail = F.substring(token, -4, 4)
    long_day = F.regexp_extract(token, r"(?U)\s([123]\d),", 1)
    return (
        F.when(token.rlike(f"{_FLAGS}^{LONG_FORM}$"), _make_date(year_tail, _month_number(name), long_day))
        .when(
            token.rlike(f"{_FLAGS}^{NUMERIC_FORM}$"),
            _make_date(F.substring(token, 1, 4), F.substring(token, 6, 2), F.substring(token, 9, 2)),
        )
        .when(token.rlike(f"{_FLAGS}^{MONTH_YEAR_FORM}$"), _make_date(year_tail, _month_number(name), F.lit(1)))
        .when(token.rlike(f"{_FLAGS}^{YEAR_FORM}$"), _make_date(token, F.lit(1), F.lit(1)))
    )


def parse_release_date(text: Column) -> Column:
    """Date named by free text, or null."""
    return token_to_date(date_token(text))
