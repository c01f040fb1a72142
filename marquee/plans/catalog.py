"""Jobs over the film sources: each takes a Spark session and a source folder
(holding ``wiki_movies``, ``movie_metadata`` and ``user_ratings``) and
returns a lazy DataFrame.  Nothing is computed until the caller acts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import dates, durations, ids, money
from marquee.operators import profile, reconcile
from marquee.operators import records as R
from marquee.operators.tables import (
    col,
    dedup_keep_first,
    filter_below,
    filter_missing,
    sample_rows,
    slice_rows,
)
from marquee.plans import films
from marquee.sources import tables
from marquee.sources.records import non_object_records, parse_record
from marquee.sources.workspace import workspace

log = logging.getLogger(__name__)

# ------------------------------------------------------------ scraped records


def film_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped records that describe films (director and link keys, no episode count)."""
    return films.film_records(tables.read_scraped(spark, folder))


def scraped_imdb_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The IMDb title id in every scraped record's link."""
    return films.scraped_imdb_ids(tables.read_scraped(spark, folder))


def scraped_first_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest film record per IMDb id, missing ids as one id."""
    return films.scraped_first_per_id(tables.read_scraped(spark, folder))


def fold_alt_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The alternate-title keys of each film record gathered into one map."""
    recs = films.film_record_map(tables.read_scraped(spark, folder))
    folded = recs.select("src_pos", R.folded_map(F.col("rec"), films.ALT_TITLE_KEYS).alias("alt_titles"))
    return folded.filter(F.col("alt_titles").isNotNull())


# Alias targets in output order.
ALIAS_ORDER = list(films.ALIAS_RULES)


def merge_alias_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Alias keys of each film record resolved onto ten targets, as compact JSON text."""
    recs = films.film_record_map(tables.read_scraped(spark, folder))
    rec = F.col("rec")
    return recs.select(
        "src_pos",
        *[F.to_json(R.alias_value(rec, films.ALIAS_RULES[t])).alias(films.ALIAS_OUTPUT[t]) for t in ALIAS_ORDER],
    )


def scraped_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """One row per scraped record and key, with the value as JSON text and its kind.

    Records that are not JSON objects give no rows and are reported in the log;
    :func:`non_object_scraped_records` lists them.
    """
    raw = tables.read_scraped(spark, folder)
    bad = non_object_records(raw)
    if count := bad.count():
        log.warning("%d scraped record(s) are not JSON objects; positions %s to %s", count, *bad.agg(F.min("src_pos"), F.max("src_pos")).first())
    return R.key_values(raw.select("src_pos", parse_record(F.col("record")).alias("rec")))


def non_object_scraped_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped rows whose record is not a JSON object."""
    return non_object_records(tables.read_scraped(spark, folder))


def key_census(spark: SparkSession, folder: str) -> DataFrame:
    """Every key used by any scraped record, with the number of records using it."""
    raw = tables.read_scraped(spark, folder)
    return R.key_census(raw.select(parse_record(F.col("record")).alias("rec")))


def scraped_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped records with one column per distinct key (JSON text), absent keys null."""
    raw = tables.read_scraped(spark, folder).select("src_pos", parse_record(F.col("record")).alias("rec"))
    return R.records_to_table(raw)


def sparse_column_report(spark: SparkSession, folder: str) -> DataFrame:
    """Null count per key of the deduplicated film records and whether it survives the 90% cut.

    Records are folded and alias-merged, and each is reduced to its list of
    ``(key, is null)`` pairs before the keep-first aggregate, so the parsed
    map never crosses a shuffle.  The kept flags (one small row per film) are
    checkpointed to the session's shared folder, so the row count and the
    per-key counts read them instead of parsing the scrape twice.
    """
    recs = films.film_record_map(tables.read_scraped(spark, folder))
    recs = R.fold_keys(recs, films.ALT_TITLE_KEYS, films.ALT_TITLES)
    recs = R.merge_key_aliases(recs, films.ALIAS_RULES)
    recs = recs.withColumn("imdb_id", ids.extract_id(films.link_text(F.col("rec"))))
    flags = recs.select(
        "src_pos",
        "imdb_id",
        F.concat(
            F.transform(
                F.map_entries("rec"),
                lambda e: F.struct(e["key"].alias("k"), F.is_variant_null(e["value"]).alias("null")),
            ),
            F.array(
                F.struct(F.lit(films.ALT_TITLES).alias("k"), F.col(films.ALT_TITLES).isNull().alias("null")),
                F.struct(F.lit("imdb_id").alias("k"), F.col("imdb_id").isNull().alias("null")),
            ),
        ).alias("flags"),
    )
    workspace(spark)
    first = dedup_keep_first(flags, ["imdb_id"], "src_pos").checkpoint()
    pairs = first.select(F.explode("flags").alias("p")).select("p.k", "p.null")
    per_key = pairs.groupBy("k").agg(F.count_if(~F.col("null")).alias("filled"))
    total = first.select(F.count(F.lit(1))).scalar()
    out = per_key.select(
        F.col("k").alias("column_name"),
        total.alias("rows"),
        (total - F.col("filled")).alias("null_count"),
    )
    return out.withColumn("kept", F.col("null_count") < F.col("rows") * F.lit(0.9))


def non_string_values(
    spark: SparkSession, folder: str, keys: tuple[str, ...] = ("Box office", "Budget", "Release date", "Running time")
) -> DataFrame:
    """Values of the parsed text keys that are present, not JSON null and not a JSON string."""
    raw = tables.read_scraped(spark, folder).select("src_pos", parse_record(F.col("record")).alias("rec"))
    wanted = F.array(*[F.lit(k) for k in keys])
    picked = raw.select("src_pos", F.explode(F.map_filter("rec", lambda k, v: F.array_contains(wanted, k))))
    kinds = F.schema_of_variant(F.col("value"))
    return picked.filter((kinds != "STRING") & (kinds != "VOID")).select(
        "src_pos", "key", F.to_json("value").alias("value_json")
    )


def slice_records(spark: SparkSession, folder: str, start: int = 3600, n: int = 5) -> DataFrame:
    """Raw scraped records at positions ``start .. start+n-1`` in source order."""
    return slice_rows(tables.read_scraped(spark, folder), "src_pos", start, n)


# ---------------------------------------------------------- parsed text fields


def _fields(spark: SparkSession, folder: str) -> DataFrame:
    return films.scraped_fields(tables.read_scraped(spark, folder))


def box_office_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped box office text converted to dollars."""
    f = _fields(spark, folder)
    return f.select(
        "src_pos", F.col("box_office_text"), money.parse_money(F.col("box_office_text")).alias("box_office")
    )


def budget_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped budget text converted to dollars after citation marks are removed."""
    f = _fields(spark, folder)
    return f.select(
        "src_pos", F.col("budget_text"), money.parse_money(F.col("budget_text"), citations=True).alias("budget")
    )


def release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped release date text converted to dates."""
    f = _fields(spark, folder)
    return f.select("src_pos", "release_text", dates.parse_release_date(F.col("release_text")).alias("release_date"))


def running_times(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped running time text converted to minutes."""
    f = _fields(spark, folder)
    return f.select(
        "src_pos", "running_time_text", durations.parse_minutes(F.col("running_time_text")).alias("running_time")
    )


def money_pattern_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per money field, texts matching each audit form, both, or neither."""
    f = _fields(spark, folder)
    long = f.select(
        F.explode(
            F.array(
                F.struct(F.lit("Box office").alias("field"), F.col("box_office_text").alias("text")),
                F.struct(F.lit("Budget").alias("field"), F.col("budget_text").alias("text")),
            )
        ).alias("p")
    ).select("p.*").filter(F.col("text").isNotNull())
    one, two = money.audit_form_one(F.col("text")), money.audit_form_two(F.col("text"))
    return long.groupBy("field").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(one).alias("form_one"),
        F.count_if(two).alias("form_two"),
        F.count_if(one & two).alias("both"),
        F.count_if(~one & ~two).alias("neither"),
    )


def running_time_pattern_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Running times that are exactly minutes, and those starting with digits then m."""
    t = F.col("running_time_text")
    return profile.pattern_coverage(
        _fields(spark, folder),
        "running_time_text",
        {"strict": durations.strict_minutes(t), "loose": durations.loose_minutes(t)},
    )


def unparsed_money_values(spark: SparkSession, folder: str) -> DataFrame:
    """Money texts that neither money form recognises, for pattern review."""
    f = _fields(spark, folder)
    long = f.select(
        "src_pos",
        F.explode(
            F.array(
                F.struct(
                    F.lit("Box office").alias("field"),
                    F.col("box_office_text").alias("text"),
                    money.prepare_money_text(F.col("box_office_text")).alias("prepared"),
                ),
                F.struct(
                    F.lit("Budget").alias("field"),
                    F.col("budget_text").alias("text"),
                    money.prepare_money_text(F.col("budget_text"), citations=True).alias("prepared"),
                ),
            )
        ).alias("p"),
    ).select("src_pos", "p.*")
    return long.filter(F.col("prepared").isNotNull() & ~money.matches_money(F.col("prepared"))).select(
        "src_pos", "field", "text"
    )


def unparsed_running_times(spark: SparkSession, folder: str) -> DataFrame:
    """Running times that do not begin with digits followed by m."""
    f = _fields(spark, folder)
    t = F.col("running_time_text")
    return f.filter(t.isNotNull() & ~durations.loose_minutes(t)).select("src_pos", "running_time_text")


# ----------------------------------------------------------- cleaned film tables


def clean_scraped_movies(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per IMDb id from the raw scraped records."""
    return films.clean_scraped_movies(tables.read_scraped(spark, folder))


def clean_movie_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata without adult and corrupt rows, typed; fails at once on a value strict conversion rejects."""
    films.assert_metadata_convertible(tables.read_metadata(spark, folder))
    return films.clean_metadata(tables.read_metadata(spark, folder)).select(*films.CLEAN_METADATA_COLUMNS)


def pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped films paired with metadata rows of equal IMDb id, before the date-conflict rule."""
    scraped = films.clean_scraped(films.scraped_fields(tables.read_scraped(spark, folder)))
    metadata = films.clean_metadata(tables.read_metadata(spark, folder))
    return films.joined_pairs(scraped, metadata)


def build_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The reconciled 31-column film table; fails at once on a kept metadata row with a bad value."""
    films.assert_metadata_convertible(tables.read_metadata(spark, folder))
    return reconciled_films(spark, folder)


def reconciled_films(spark: SparkSession, folder: str) -> DataFrame:
    """The film table for audits, which read few columns: a bad metadata value only fails where it is read."""
    return films.reconciled(films.kept_pairs(pairs(spark, folder)))


def movies_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every reconciled film with its number of ratings of each half-step value."""
    return films.movies_with_ratings(build_movies(spark, folder), tables.read_ratings(spark, folder))


# --------------------------------------------------------------- source audits


def corrupt_metadata_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata rows whose adult flag is neither True nor False."""
    return films.corrupt_metadata_rows(tables.read_metadata(spark, folder))


def metadata_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Values in kept metadata rows that the strict conversions would reject."""
    return films.metadata_cast_failures(tables.read_metadata(spark, folder))


def flag_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of the raw adult and video flag texts, nulls included."""
    return profile.value_counts(tables.read_metadata(spark, folder), ["adult", "video"])


def metadata_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """IMDb ids held by several kept metadata rows, which multiply rows in the join."""
    clean = films.clean_metadata(tables.read_metadata(spark, folder))
    per_id = clean.filter(F.col("imdb_id").isNotNull()).groupBy("imdb_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("kaggle_id").alias("kaggle_ids")
    )
    return per_id.filter(F.col("rows") >= 2)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, null count and non-null count of every metadata and ratings column."""
    return profile.null_profile(tables.read_metadata(spark, folder), tables.METADATA).unionByName(
        profile.null_profile(tables.read_ratings(spark, folder), tables.RATINGS)
    )


def join_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """IMDb ids shared by the scrape and the metadata, and those each holds alone."""
    scraped = films.scraped_first_per_id(tables.read_scraped(spark, folder)).select("imdb_id")
    metadata = films.clean_metadata(tables.read_metadata(spark, folder)).select("imdb_id")
    o = reconcile.key_overlap(scraped, metadata, "imdb_id")
    return o.select(
        F.col("left_keys").alias("wiki_ids"),
        F.col("right_keys").alias("kaggle_ids"),
        F.col("shared_keys").alias("shared_ids"),
        F.col("left_only").alias("wiki_only"),
        F.col("right_only").alias("kaggle_only"),
    )


# ------------------------------------------------------------- pair audits


def title_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Joined films whose scraped and metadata titles differ (a null differs)."""
    p = pairs(spark, folder)
    return reconcile.filter_disagreeing(p, "title_wiki", "title_kaggle").select(
        "imdb_id", "src_pos", "kaggle_id", "title_wiki", "title_kaggle"
    )


def missing_metadata_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Joined films whose metadata title is null or empty."""
    p = pairs(spark, folder)
    return filter_missing(p, "title_kaggle", include_empty=True).select(
        "imdb_id", "src_pos", "kaggle_id", "title_wiki"
    )


def release_date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Joined films that look wrongly paired by their release dates."""
    p = pairs(spark, folder)
    return reconcile.find_date_conflicts(
        p, "release_date_wiki", films.CONFLICT_AFTER, "release_date_kaggle", films.CONFLICT_BEFORE
    ).select("imdb_id", "src_pos", "kaggle_id", "release_date_wiki", "release_date_kaggle", "title_wiki", "title_kaggle")


def films_missing_wiki_date(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled films for which the scrape gave no usable release date."""
    kept = films.kept_pairs(pairs(spark, folder))
    return filter_missing(kept, "release_date_wiki").select(
        "imdb_id", "src_pos", "kaggle_id", "release_date_kaggle"
    )


def rival_numeric_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of agreement between rival runtime, budget and box office values, nulls as zero."""
    p = pairs(spark, folder)
    fields = [
        ("runtime", "running_time", "runtime"),
        ("budget", "budget_wiki", "budget_kaggle"),
        ("box_office", "box_office", "revenue"),
    ]
    long = p.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("field"), reconcile.compare_class(col(w), col(k), "wiki", "kaggle").alias("class"))
                    for name, w, k in fields
                ]
            )
        ).alias("c")
    ).select("c.*")
    return long.groupBy("field", "class").agg(F.count(F.lit(1)).alias("pairs"))


def release_year_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Joint distribution of scraped and metadata release years, null years kept apart."""
    p = pairs(spark, folder)
    return profile.joint_counts(
        p, F.year("release_date_wiki"), F.year("release_date_kaggle"), "year_wiki", "year_kaggle"
    )


def box_office_under_billion(spark: SparkSession, folder: str) -> DataFrame:
    """Joined films with scraped box office below one billion, with metadata revenue (null as 0)."""
    p = pairs(spark, folder)
    return filter_below(p, "box_office", 1e9).select(
        "imdb_id", "src_pos", "kaggle_id", "box_office", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")
    )


def fill_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per field, how many reconciled values come from metadata, from the scrape, or are null."""
    kept = films.kept_pairs(pairs(spark, folder))
    fields = [("runtime", "runtime", "running_time"), ("budget", "budget_kaggle", "budget_wiki"), ("revenue", "revenue", "box_office")]

    def source(k, w):
        return F.when(col(k).isNotNull() & (col(k) != 0), "kaggle").when((col(k) == 0) & col(w).isNotNull(), "wiki").otherwise("null")

    long = kept.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("field"), source(k, w).alias("source")) for n, k, w in fields])).alias("c")
    ).select("c.*")
    return long.groupBy("field", "source").agg(F.count(F.lit(1)).alias("films"))


def language_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Films per language value in both sources over reconciled pairs; a list is one ordered value."""
    kept = films.kept_pairs(pairs(spark, folder))
    long = kept.select(
        F.explode(
            F.array(
                F.struct(F.lit("wiki").alias("source"), F.col("language_json").alias("value")),
                F.struct(F.lit("kaggle").alias("source"), F.col("original_language").alias("value")),
            )
        ).alias("c")
    ).select("c.*")
    return long.groupBy("source", "value").agg(F.count(F.lit(1)).alias("films"))


def constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the reconciled film table (and the video flag) holding one value only."""
    kept = films.kept_pairs(pairs(spark, folder))
    return profile.constant_columns(films.reconciled(kept, extra=("video",)))


def sample_metadata_rows(spark: SparkSession, folder: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` random metadata rows, the same ones for one seed and input."""
    sampled = sample_rows(tables.read_metadata(spark, folder), n, seed)
    return sampled.select("adult", "id", "imdb_id", "title", "release_date", "budget")


# Credit roles of the reconciled film table, by output column.
CREDIT_ROLES = ["director", "writers", "producers", "composers", "cinematography", "editors", "starring"]


def film_credit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Films per credited name and role over the reconciled table; a name counts once per IMDb id."""
    movies = reconciled_films(spark, folder)
    credits = movies.select(
        "imdb_id",
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("role"), F.array_distinct(F.col(r)).alias("names")) for r in CREDIT_ROLES])
        ).alias("c")
    ).select("imdb_id", "c.role", F.explode("c.names").alias("name"))
    return credits.filter(F.col("name").isNotNull()).groupBy("role", "name").agg(F.count_distinct("imdb_id").alias("films"))


def _spaced(title):
    return F.lower(F.trim(F.regexp_replace(title, r"\s+", " ")))


def _title_key(title):
    """Title with case folded, spaces collapsed and a leading or trailing article dropped."""
    t = F.lower(F.trim(F.regexp_replace(title, r"\s+", " ")))
    return F.regexp_replace(F.regexp_replace(t, r"^(the|a|an) ", ""), r", (the|a|an)$", "")


def title_variant_kind(w, k):
    """Kind of difference between two titles (see :func:`title_variants`)."""
    sequel = r"^(.*?)[ :]+(\d+|[ivx]+)$"
    w_base = F.regexp_extract(_title_key(w), sequel, 1)
    k_base = F.regexp_extract(_title_key(k), sequel, 1)
    return (
        F.when(w.isNull() | k.isNull(), "missing")
        .when(F.trim(w) == F.trim(k), "padding")
        .when(_spaced(w) == _spaced(k), "case")
        .when(_title_key(w) == _title_key(k), "article")
        .when((w_base == _title_key(k)) | (k_base == _title_key(w)), "sequel_suffix")
        .otherwise("different")
    )


def title_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Joined films whose titles differ, with the kind of difference.

    Kinds, first match wins: ``missing`` (a side is null), ``padding`` (equal
    once trimmed), ``case`` (equal ignoring case and spacing), ``article``
    (equal once a leading The/A/An or a trailing ", The" is dropped),
    ``sequel_suffix`` (one title is the other plus a number or numeral),
    else ``different``.
    """
    differing = reconcile.filter_disagreeing(pairs(spark, folder), "title_wiki", "title_kaggle")
    kind = title_variant_kind(F.col("title_wiki"), F.col("title_kaggle"))
    return differing.select("imdb_id", "src_pos", "kaggle_id", "title_wiki", "title_kaggle", kind.alias("kind"))
