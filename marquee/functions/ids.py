"""Title identifiers inside links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An IMDb title id: "tt" and seven ASCII digits (a longer run is cut to seven).
IMDB_ID = r"tt[0-9]{7}"


def extract_id(text: Column, pattern: str = IMDB_ID) -> Column:
    """Leftmost match of ``pattern`` in ``text``, null when none."""
    return F.regexp_substr(text, F.lit(pattern))
