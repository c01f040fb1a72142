"""Free-text money to dollar amounts.

Scraped budgets and box office figures come as prose such as ``$12.5 million``,
``$ 3 Millon``, ``$4,200,300`` or ``$10–12 million``.  The conversion takes the
leftmost dollar amount in one of two forms and scales millions and billions.

Java regular expressions differ from Python's in two ways that matter here:
``\\s`` and ``\\d`` are ASCII-only unless ``(?U)`` is given, and ``.`` stops at
every line terminator unless ``(?d)`` is given.  The patterns below carry those
flags so that a no-break space counts as a space and ``.`` stops only at ``\\n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two money forms (case is ignored).  "scaled" is a number followed by
# million or billion (the second "i" may be missing); "grouped" is a number in
# groups of three digits split by commas or dots, not followed by a scale word.
SCALED = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
GROUPED = r"\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illion)"

# A dollar range: from the first "$" to the last hyphen, em dash or en dash
# that is not followed by a lower-case letter; it is replaced by "$" so only
# the upper figure is left.
RANGE = r"\$.*[-—–](?![a-z])"

# A citation mark such as "[3]" together with the spaces after it.
CITATION = r"\[\d+\]\s*"

# The looser forms used only to audit pattern coverage.
AUDIT_FORM_ONE = r"\$\d+\.?\d*\s*[mb]illion"
AUDIT_FORM_TWO = r"\$\d{1,3}(?:,\d{3})+"

# Factors by the first letter of the scale word; amounts without one count as written.
SCALE_FACTORS = {"": 1.0, "m": 1e6, "b": 1e9}

_UNI = "(?U)"
_UNI_NOCASE = "(?iU)"


def collapse_ranges(text: Column) -> Column:
    """Replace a dollar range by ``$`` so its last figure remains."""
    return F.regexp_replace(text, "(?d)" + RANGE, "\\$")


def strip_citations(text: Column) -> Column:
    """Drop citation marks like ``[12]`` and the spaces after them."""
    return F.regexp_replace(text, _UNI + CITATION, "")


def prepare_money_text(text: Column, citations: bool = False) -> Column:
    """Text ready for matching: ranges collapsed, then citations removed (optional)."""
    collapsed = collapse_ranges(text)
    return strip_citations(collapsed) if citations else collapsed


def money_token(prepared: Column) -> Column:
    """Leftmost scaled or grouped amount in prepared text, null when none."""
    return F.regexp_substr(prepared, F.lit(f"{_UNI_NOCASE}({SCALED}|{GROUPED})"))


def token_to_dollars(token: Column) -> Column:
    """Dollar value of a matched amount: its figure times the factor of its scale word.

    A figure that is not a number, such as ``1.234.567``, gives null.
    """
    figure = F.regexp_extract(token, _UNI + r"\d[\d.,]*", 0)
    scale = F.lower(F.regexp_extract(token, r"(?i)\p{L}", 0))
    factors = F.create_map(*[F.lit(x) for pair in SCALE_FACTORS.items() for x in pair])
    return F.replace(figure, F.lit(","), F.lit("")).try_cast("double") * factors[scale]


def parse_money(text: Column, citations: bool = False) -> Column:
    """Dollar amount in free text, or null when no money form matches."""
    return token_to_dollars(money_token(prepare_money_text(text, citations)))


def matches_money(prepared: Column) -> Column:
    """True when prepared text contains a scaled or grouped amount."""
    return prepared.rlike(f"{_UNI_NOCASE}(?:{SCALED}|{GROUPED})")


def audit_form_one(text: Column) -> Column:
    return text.rlike(_UNI_NOCASE + AUDIT_FORM_ONE)


def audit_form_two(text: Column) -> Column:
    return text.rlike(_UNI_NOCASE + AUDIT_FORM_TWO)
