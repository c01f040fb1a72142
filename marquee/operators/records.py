"""Operators on record tables: ``(src_pos, rec MAP<STRING,VARIANT>)`` frames.

All of them are narrow expressions over the map, except the census and the
wide table, which aggregate keys with a map-side partial aggregate first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import text as T


def has_key(rec: Column, key: str) -> Column:
    return F.map_contains_key(rec, F.lit(key))


def keys_predicate(
    rec: Column,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> Column:
    """Key-presence test; a key holding JSON null counts as present."""
    cond = F.lit(True)
    if any_of:
        any_cond = F.lit(False)
        for k in any_of:
            any_cond = any_cond | has_key(rec, k)
        cond = cond & any_cond
    for k in all_of:
        cond = cond & has_key(rec, k)
    for k in none_of:
        cond = cond & ~has_key(rec, k)
    return F.coalesce(cond, F.lit(False))


def filter_by_keys(
    df: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
    rec: str = "rec",
) -> DataFrame:
    """Keep records that have one of ``any_of``, all of ``all_of`` and none of ``none_of``."""
    return df.filter(keys_predicate(F.col(rec), any_of, all_of, none_of))


def folded_map(rec: Column, keys: Sequence[str]) -> Column:
    """The listed keys present in ``rec`` as ``MAP<STRING,STRING>`` of compact JSON, null if none."""
    wanted = F.array(*[F.lit(k) for k in keys])
    picked = F.map_filter(rec, lambda k, v: F.array_contains(wanted, k))
    as_text = F.transform_values(picked, lambda k, v: F.to_json(v))
    return F.when(F.size(picked) > 0, as_text)


def without_keys(rec: Column, keys: Sequence[str]) -> Column:
    dropped = F.array(*[F.lit(k) for k in keys])
    return F.map_filter(rec, lambda k, v: ~F.array_contains(dropped, k))


def fold_keys(df: DataFrame, keys: Sequence[str], into: str, rec: str = "rec") -> DataFrame:
    """Move ``keys`` out of the record map into column ``into`` (null when none is present)."""
    return df.withColumn(into, folded_map(F.col(rec), keys)).withColumn(rec, without_keys(F.col(rec), keys))


def alias_value(rec: Column, sources: Sequence[str]) -> Column:
    """Value of the first key present in ``sources`` (highest precedence first), even a JSON null."""
    out = None
    for k in sources:
        out = F.when(has_key(rec, k), rec[k]) if out is None else out.when(has_key(rec, k), rec[k])
    return out


def merged_map(rec: Column, rules: Mapping[str, Sequence[str]]) -> Column:
    """The record with each rule's keys replaced by its target holding the winning value."""
    involved = sorted({k for sources in rules.values() for k in sources} | set(rules))
    targets = list(rules)
    values = F.array(*[alias_value(rec, rules[t]) for t in targets])
    merged = F.map_filter(
        F.map_from_arrays(F.array(*[F.lit(t) for t in targets]), values), lambda k, v: v.isNotNull()
    )
    return F.map_concat(without_keys(rec, involved), merged)


def merge_key_aliases(df: DataFrame, rules: Mapping[str, Sequence[str]], rec: str = "rec") -> DataFrame:
    """Resolve alias keys onto their targets by fixed precedence, never combining values."""
    return df.withColumn(rec, merged_map(F.col(rec), rules))


def key_values(df: DataFrame, rec: str = "rec", pos: str = "src_pos") -> DataFrame:
    """One row per record and key: ``src_pos, key, value_json, value_kind``."""
    exploded = df.select(F.col(pos), F.explode(F.col(rec)).alias("key", "value"))
    return exploded.select(
        pos, "key", T.json_text(F.col("value")).alias("value_json"), T.kind(F.col("value")).alias("value_kind")
    )


def key_census(df: DataFrame, rec: str = "rec") -> DataFrame:
    """Every key in use with the number of records holding it (JSON null included)."""
    return (
        df.select(F.explode(F.map_keys(F.col(rec))).alias("key"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def distinct_keys(df: DataFrame, rec: str = "rec") -> list[str]:
    """Sorted distinct keys; the list is bounded by the key vocabulary, not the row count."""
    rows = key_census(df, rec).select("key").collect()
    return sorted(r["key"] for r in rows)


def column_names(keys: Sequence[str], taken: Sequence[str] = ()) -> dict[str, str]:
    """A column name for each key that Spark can tell from the others.

    Keys keep their text.  Spark ignores case in column names, so of keys that
    differ only by case the first in code point order keeps its text and the
    others get ``_2``, ``_3`` and so on; names already ``taken`` count as earlier.
    """
    used = {t.lower() for t in taken} | {k.lower() for k in keys}
    seen, names = {t.lower() for t in taken}, {}
    for k in sorted(keys):
        name, number = k, 1
        while name.lower() in (seen if number == 1 else seen | used):
            number += 1
            name = f"{k}_{number}"
        names[k] = name
        seen.add(name.lower())
    return names


def records_to_table(
    df: DataFrame, keys: Sequence[str] | None = None, rec: str = "rec", keep: Sequence[str] = ("src_pos",)
) -> DataFrame:
    """One column per key holding the value as compact JSON text; absent keys and JSON null give null.

    Columns are named by :func:`column_names`, so that the table can be written.
    """
    if keys is None:
        keys = distinct_keys(df, rec)
    r = F.col(rec)
    cols = [F.col(c) for c in keep]
    for k, name in column_names(keys, keep).items():
        v = r[k]
        cols.append(F.when(~F.is_variant_null(v), F.to_json(v)).alias(name))
    return df.select(*cols)
