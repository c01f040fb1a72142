"""Lists of dictionaries written as Python text, such as ``[{'id': 18, 'name': 'Drama'}]``."""

from __future__ import annotations

import ast
import warnings

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

#: Keys that may hold the code of an entry.
CODE_KEYS = ["id", "iso_3166_1", "iso_639_1"]


def _text(value: object) -> str | None:
    """A value as text; escaped surrogate pairs become the character that they stand for."""
    return None if value is None else str(value).encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def read_entries(text: str | None, single: bool) -> list[dict] | None:
    """Code and name of every dictionary in a list, or of one dictionary if ``single``; None if the text is neither."""
    if text is None:
        return []
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")  # unknown backslash escapes keep their backslash
            value = ast.literal_eval(text)
        entries = [value] if single and isinstance(value, dict) else value
        if not isinstance(entries, list) or not all(isinstance(e, dict) for e in entries) or single and entries and entries is value:
            return None
        return [{"code": _text(next((e[k] for k in CODE_KEYS if k in e), None)), "name": _text(e.get("name"))} for e in entries]
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None


@F.pandas_udf(ArrayType(StructType().add("code", StringType()).add("name", StringType())))
def listed_entries(texts: pd.Series, single: pd.Series) -> pd.Series:
    """Entries of each text (see :func:`read_entries`); null where it cannot be read."""
    return pd.Series([read_entries(t, s) for t, s in zip(texts, single)], dtype=object)
