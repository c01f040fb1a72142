"""The film catalogue pipeline: scraped records and a metadata export are
cleaned, reconciled into one film table, and joined with rating counts.

Stages, each a ``DataFrame -> DataFrame`` function:

1. :func:`film_record_map` parses the scraped JSON and keeps film records.
2. :func:`scraped_first_per_id` keeps the earliest record per IMDb id.
3. :func:`scraped_fields` reads merged alias keys as text and arrays, and
   :func:`clean_scraped` parses money, dates and running times.
4. :func:`clean_metadata` removes adult and corrupt rows and types columns.
5. :func:`joined_pairs` pairs both sources on IMDb id, :func:`kept_pairs`
   applies the date-conflict rule and :func:`reconciled` builds the
   31-column film table (:func:`build_movies_from` chains all of it).
6. :func:`movies_with_ratings` adds per-value rating counts.

Shuffles: one aggregate for the keep-first step, one join of the two film
sources, one aggregate of ratings per film and one join of films to counts.
Ratings are aggregated before they are joined, so the largest input shrinks
to one row per film before it meets the film table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import casts, dates, durations, ids, money
from marquee.functions import text as T
from marquee.operators import records as R
from marquee.operators import reconcile
from marquee.operators.ratings import HALF_STEPS, pivot_counts, rating_label
from marquee.operators.tables import dedup_keep_first, fill_nulls, filter_flag, filter_out_of_domain, zero_filled_from
from marquee.sources.records import parse_record

# A film record has a director key and a link key and no episode count.
DIRECTOR_KEYS = ["Director", "Directed by"]
LINK_KEY = "imdb_link"
EPISODE_KEY = "No. of episodes"

# The twenty alternate-title keys folded into one map.
ALT_TITLE_KEYS = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French",
    "Hangul", "Hebrew", "Hepburn", "Japanese", "Literally",
    "Mandarin", "McCune–Reischauer", "Original title", "Polish",
    "Revised Romanization", "Romanized", "Russian",
    "Simplified", "Traditional", "Yiddish",
]
ALT_TITLES = "alt_titles"

# Alias keys per target, highest precedence first; the target itself comes last.
ALIAS_RULES = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "Release date": ["Released", "Release Date", "Original release", "Release date"],
    "Producer(s)": ["Producer", "Produced by", "Producer(s)"],
    "Composer(s)": ["Theme music composer", "Music by", "Composer(s)"],
    "Production company(s)": ["Productioncompany ", "Productioncompanies ", "Production company(s)"],
    "Country": ["Country of origin", "Country"],
    "Director": ["Directed by", "Director"],
    "Distributor": ["Distributed by", "Distributor"],
    "Editor(s)": ["Edited by", "Editor(s)"],
    "Running time": ["Length", "Running time"],
}

# Output names of the merged alias targets.
ALIAS_OUTPUT = {
    "Writer(s)": "writers",
    "Release date": "release_date",
    "Producer(s)": "producers",
    "Composer(s)": "composers",
    "Production company(s)": "production_company",
    "Country": "country",
    "Director": "director",
    "Distributor": "distributor",
    "Editor(s)": "editors",
    "Running time": "running_time",
}

# Credit and country columns of the scraped films, as (output, merged key).
CREDIT_COLUMNS = [
    ("production_company", "Production company(s)"),
    ("country", "Country"),
    ("distributor", "Distributor"),
    ("producers", "Producer(s)"),
    ("director", "Director"),
    ("starring", "Starring"),
    ("cinematography", "Cinematography"),
    ("editors", "Editor(s)"),
    ("writers", "Writer(s)"),
    ("composers", "Composer(s)"),
    ("based_on", "Based on"),
]

# Date-conflict rule: a scraped release after this date paired with a
# metadata release before the other marks a wrongly paired film.
CONFLICT_AFTER = "1996-01-01"
CONFLICT_BEFORE = "1965-01-01"

# Columns of the reconciled film table, in order.
MOVIE_COLUMNS = [
    "imdb_id", "kaggle_id", "title", "original_title", "tagline", "belongs_to_collection",
    "wikipedia_url", "imdb_link", "runtime", "budget", "revenue", "release_date", "popularity",
    "vote_average", "vote_count", "genres", "original_language", "overview", "spoken_languages",
    "country", "production_companies", "production_countries", "distributor", "producers",
    "director", "starring", "cinematography", "editors", "writers", "composers", "based_on",
]

RATING_COLUMNS = [rating_label(v) for v in HALF_STEPS]


# ---------------------------------------------------------------- scraped side


def is_film(rec: Column) -> Column:
    return R.keys_predicate(rec, any_of=DIRECTOR_KEYS, all_of=[LINK_KEY], none_of=[EPISODE_KEY])


def film_record_map(scraped: DataFrame) -> DataFrame:
    """Film records with their parsed map: ``src_pos, record, rec``."""
    parsed = scraped.select("src_pos", "record", parse_record(F.col("record")).alias("rec"))
    return parsed.filter(is_film(F.col("rec")))


def film_records(scraped: DataFrame) -> DataFrame:
    """Scraped rows that describe films, unchanged: ``src_pos, record``."""
    return film_record_map(scraped).select("src_pos", "record")


def link_text(rec: Column) -> Column:
    return T.string_value(rec[LINK_KEY])


def scraped_imdb_ids(scraped: DataFrame) -> DataFrame:
    """``src_pos, imdb_link, imdb_id`` for every scraped row."""
    rec = parse_record(F.col("record"))
    link = link_text(rec)
    return scraped.select("src_pos", link.alias("imdb_link"), ids.extract_id(link).alias("imdb_id"))


def with_imdb_ids(records: DataFrame) -> DataFrame:
    """Add ``imdb_id`` read from each record map's link."""
    return records.withColumn("imdb_id", ids.extract_id(link_text(F.col("rec"))))


def _first_per_id(df: DataFrame) -> DataFrame:
    """Earliest ``src_pos`` per ``imdb_id``; all null ids form one group."""
    return dedup_keep_first(df, ["imdb_id"], "src_pos")


def scraped_first_per_id(scraped: DataFrame) -> DataFrame:
    """The first film record per IMDb id: ``src_pos, imdb_id, record``."""
    films = with_imdb_ids(film_record_map(scraped)).select("src_pos", "imdb_id", "record")
    return _first_per_id(films).select("src_pos", "imdb_id", "record")


def merged(rec: Column, target: str) -> Column:
    """Winning value of an alias target, or the plain key when it has no rule."""
    return R.alias_value(rec, ALIAS_RULES[target]) if target in ALIAS_RULES else rec[target]


def text_fields(rec: Column) -> list[Column]:
    """Scalar text fields of a film record: link, title and the texts to parse."""
    return [
        T.string_value(rec["url"]).alias("url"),
        link_text(rec).alias("imdb_link"),
        T.string_value(rec["title"]).alias("title"),
        T.joined_text(rec["Box office"]).alias("box_office_text"),
        T.joined_text(rec["Budget"]).alias("budget_text"),
        T.joined_text(merged(rec, "Release date")).alias("release_text"),
        T.joined_text(merged(rec, "Running time")).alias("running_time_text"),
    ]


def parsed_fields() -> list[Column]:
    """Release date, running time, budget and box office parsed from the text fields."""
    return [
        dates.parse_release_date(F.col("release_text")).alias("release_date"),
        durations.parse_minutes(F.col("running_time_text")).alias("running_time"),
        money.parse_money(F.col("budget_text"), citations=True).alias("budget"),
        money.parse_money(F.col("box_office_text")).alias("box_office"),
    ]


def scraped_fields(scraped: DataFrame) -> DataFrame:
    """First film record per id with merged keys read as text and arrays (not yet parsed).

    The texts and arrays are extracted before the keep-first aggregate, so
    the parsed map is never carried through a shuffle; the money, date and
    duration parsers run after it, on the surviving rows only.
    """
    rec = F.col("rec")
    films = with_imdb_ids(film_record_map(scraped))
    fields = films.select(
        "src_pos",
        "imdb_id",
        *text_fields(rec),
        T.as_array(rec["Language"]).alias("language"),
        F.when(~F.is_variant_null(rec["Language"]), F.to_json(rec["Language"])).alias("language_json"),
        *[T.as_array(merged(rec, key)).alias(name) for name, key in CREDIT_COLUMNS],
    )
    return _first_per_id(fields)


def clean_scraped(fields: DataFrame) -> DataFrame:
    """Parse money, dates and running times of :func:`scraped_fields` output."""
    return fields.select(
        "src_pos", "imdb_id", "url", "imdb_link", "title",
        *parsed_fields(),
        "language", "language_json", "box_office_text", "budget_text", "release_text", "running_time_text",
        *[name for name, _ in CREDIT_COLUMNS],
    )


CLEAN_SCRAPED_COLUMNS = [
    "src_pos", "imdb_id", "url", "imdb_link", "title", "release_date", "running_time", "budget",
    "box_office", "language", "production_company", "country", "distributor", "producers", "director",
    "starring", "cinematography", "editors", "writers", "composers", "based_on",
]


def clean_scraped_movies(scraped: DataFrame) -> DataFrame:
    """One typed row per IMDb id from raw scraped records."""
    return clean_scraped(scraped_fields(scraped)).select(*CLEAN_SCRAPED_COLUMNS)


# --------------------------------------------------------------- metadata side

def strict_rules() -> dict[str, tuple[Column, Column, bool]]:
    """Strict conversions of kept metadata rows: column to (text is valid, value, null allowed)."""
    c = F.col
    return {
        "id": (casts.whole_number_ok(c("id")), c("id").try_cast("bigint"), True),
        "budget": (casts.whole_number_ok(c("budget")), c("budget").try_cast("bigint"), False),
        "popularity": (casts.decimal_number_ok(c("popularity")), c("popularity").try_cast("double"), True),
        "release_date": (
            casts.iso_date_ok(c("release_date")),
            F.try_to_date(c("release_date"), "yyyy-MM-dd"),
            True,
        ),
    }


def kept_metadata(metadata: DataFrame) -> DataFrame:
    """Rows whose adult flag is exactly ``False``."""
    return filter_flag(metadata, "adult", "False", drop=False)


def corrupt_metadata_rows(metadata: DataFrame) -> DataFrame:
    """Rows whose adult flag is neither ``True`` nor ``False`` (null included)."""
    return filter_out_of_domain(metadata, "adult", ["True", "False"])


def metadata_cast_failures(metadata: DataFrame) -> DataFrame:
    """Every value in kept rows that a strict conversion rejects: ``id, column_name, value``."""
    kept = kept_metadata(metadata)
    checks = []
    for name, (ok, _, allow_null) in strict_rules().items():
        value = F.col(name)
        bad = F.when(value.isNull(), F.lit(not allow_null)).otherwise(~F.coalesce(ok, F.lit(False)))
        checks.append(F.struct(bad.alias("bad"), F.lit(name).alias("column_name"), value.alias("value")))
    exploded = kept.select(F.col("id"), F.explode(F.array(*checks)).alias("c"))
    return exploded.filter("c.bad").select("id", "c.column_name", "c.value")


CLEAN_METADATA_COLUMNS = [
    "kaggle_id", "imdb_id", "title", "original_title", "tagline", "belongs_to_collection", "homepage",
    "budget", "revenue", "runtime", "release_date", "popularity", "vote_average", "vote_count", "video",
    "genres", "original_language", "overview", "spoken_languages", "production_companies",
    "production_countries", "poster_path", "status",
]


def clean_metadata(metadata: DataFrame) -> DataFrame:
    """Kept metadata rows with typed columns; a bad strict value fails the query."""
    kept = kept_metadata(metadata)
    typed = {}
    for name, (ok, value, allow_null) in strict_rules().items():
        typed[name] = casts.strict(F.col(name), ok, value, f"metadata {name} cannot be converted", allow_null)
    c = F.col
    return kept.select(
        typed["id"].alias("kaggle_id"),
        "imdb_id", "title", "original_title", "tagline", "belongs_to_collection", "homepage",
        typed["budget"].alias("budget"),
        casts.lenient_double(c("revenue")).alias("revenue"),
        casts.lenient_double(c("runtime")).alias("runtime"),
        typed["release_date"].alias("release_date"),
        typed["popularity"].alias("popularity"),
        casts.lenient_double(c("vote_average")).alias("vote_average"),
        casts.lenient_bigint(c("vote_count")).alias("vote_count"),
        casts.flag_to_boolean(c("video")).alias("video"),
        "genres", "original_language", "overview", "spoken_languages", "production_companies",
        "production_countries", "poster_path", "status",
    )


def assert_metadata_convertible(metadata: DataFrame) -> None:
    """Fail before any write if a kept metadata row holds a value strict conversion rejects."""
    bad = metadata_cast_failures(metadata).limit(1).collect()
    if bad:
        row = bad[0]
        raise ValueError(f"metadata {row['column_name']} cannot be converted: {row['value']!r} (id {row['id']!r})")


# ------------------------------------------------------------- reconciliation


def joined_pairs(scraped_clean: DataFrame, metadata_clean: DataFrame) -> DataFrame:
    """Every scraped film paired with every metadata row of equal non-null IMDb id.

    Rival columns carry ``_wiki`` and ``_kaggle`` suffixes.
    """
    return reconcile.join_with_suffixes(scraped_clean, metadata_clean, "imdb_id", ("_wiki", "_kaggle"))


def kept_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs that survive the date-conflict rule (a null date keeps the pair)."""
    return reconcile.drop_date_conflicts(
        pairs, "release_date_wiki", CONFLICT_AFTER, "release_date_kaggle", CONFLICT_BEFORE
    )


def reconciled(pairs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The 31 film columns from kept pairs: metadata wins, scraped values fill zeros."""
    c = F.col
    return pairs.select(
        "imdb_id", "kaggle_id",
        c("title_kaggle").alias("title"),
        "original_title", "tagline", "belongs_to_collection",
        c("url").alias("wikipedia_url"),
        "imdb_link",
        zero_filled_from(c("runtime"), c("running_time")).alias("runtime"),
        zero_filled_from(c("budget_kaggle").cast("double"), c("budget_wiki")).alias("budget"),
        zero_filled_from(c("revenue"), c("box_office")).alias("revenue"),
        c("release_date_kaggle").alias("release_date"),
        "popularity", "vote_average", "vote_count", "genres", "original_language", "overview",
        "spoken_languages", "country", "production_companies", "production_countries", "distributor",
        "producers", "director", "starring", "cinematography", "editors", "writers", "composers", "based_on",
        *extra,
    )


def build_movies_from(scraped: DataFrame, metadata: DataFrame) -> DataFrame:
    return reconciled(kept_pairs(joined_pairs(clean_scraped(scraped_fields(scraped)), clean_metadata(metadata))))


# ---------------------------------------------------------------------- ratings


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Per film, ratings of each half step with a user, null where a film lacks the value."""
    return pivot_counts(ratings, "movieId", "rating", "userId", HALF_STEPS, RATING_COLUMNS)


def movies_with_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every film with ten zero-filled rating-count columns; ratings of unknown films add nothing."""
    counts = rating_counts(ratings)
    joined = fill_nulls(reconcile.join_left_lookup(movies, counts, "kaggle_id", "movieId"), 0, RATING_COLUMNS)
    return joined.select(
        *MOVIE_COLUMNS, *RATING_COLUMNS
    )
