"""Jobs that make the film table searchable and find films that it loses."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.functions import text as T
from marquee.functions.literals import listed_entries
from marquee.operators.records import keys_predicate
from marquee.plans import catalog, films
from marquee.sources import tables
from marquee.sources.records import parse_record
from marquee.sources.workspace import written_once

log = logging.getLogger(__name__)

#: Columns with list-of-dict text; the first holds one dictionary, the others a list.
ATTRIBUTES = ["belongs_to_collection", "genres", "production_companies", "production_countries", "spoken_languages"]


def attribute_texts(movies: DataFrame, columns: list[str] = ATTRIBUTES) -> DataFrame:
    """Each distinct list-of-dict text of each film with its ``entries``, null where the text cannot be read."""
    texts = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("text")) for c in columns]))
    long = movies.select("imdb_id", texts.alias("a")).select("imdb_id", "a.*").filter(F.col("text").isNotNull()).distinct()
    return long.withColumn("entries", listed_entries("text", F.col("attribute") == ATTRIBUTES[0]))


def attributes_of(movies: DataFrame, columns: list[str] = ATTRIBUTES) -> DataFrame:
    """One row per film and entry of its list-of-dict ``columns``, with code and name.

    Texts that cannot be read give no rows.  Their number is reported in the
    log; :func:`unreadable_film_attributes` lists them.
    """
    read = written_once(attribute_texts(movies, columns), "film_attributes")
    if count := read.filter(F.col("entries").isNull()).count():
        log.warning("%d film attribute text(s) cannot be read", count)
    return read.select("imdb_id", "attribute", F.inline("entries")).distinct()


def film_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per film and genre, company, country, language or collection, with its code and name (see :func:`attributes_of`)."""
    return attributes_of(catalog.reconciled_films(spark, folder))


def unreadable_film_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Texts of the film table that should list dictionaries but cannot be read as such."""
    read = attribute_texts(catalog.reconciled_films(spark, folder))
    return read.filter(F.col("entries").isNull()).select("imdb_id", "attribute", "text")


def _title_key(title: Column) -> Column:
    """A title in lower case, without outer white space and with single spaces; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " ")), F.lit(""))


def unlinked_films(scraped: DataFrame) -> DataFrame:
    """Film records without a usable link: ``src_pos``, ``title`` and ``year``, null unless it is a number."""
    records = films.with_imdb_ids(scraped.select("src_pos", parse_record(F.col("record")).alias("rec")))
    rec = F.col("rec")
    lost = records.filter(keys_predicate(rec, any_of=films.DIRECTOR_KEYS, none_of=[films.EPISODE_KEY]) & F.col("imdb_id").isNull())
    year = F.when(T.kind(rec["year"]) == "number", F.try_variant_get(rec["year"], "$", "double"))
    return lost.select("src_pos", T.string_value(rec["title"]).alias("title"), year.alias("year"))


def unlinked_film_matches(spark: SparkSession, folder: str) -> DataFrame:
    """IMDb ids that scraped films without a usable link may have, by title and release year.

    A film that matches nothing keeps one row with a null id.  ``candidates``
    counts the ids that a film matches, so 1 means a safe repair, and
    ``already_scraped`` tells whether another record holds the id.
    """
    scraped = tables.read_scraped(spark, folder)
    lost = unlinked_films(scraped).withColumn("title_key", _title_key(F.col("title")))
    known = films.clean_metadata(tables.read_metadata(spark, folder)).select(
        _title_key(F.col("title")).alias("title_key"), F.year("release_date").cast("double").alias("year"), "imdb_id"
    )
    known = known.dropna().distinct().withColumn("candidates", F.count(F.lit(1)).over(Window.partitionBy("title_key", "year")))
    linked = films.with_imdb_ids(films.film_record_map(scraped)).select("imdb_id", F.lit(True).alias("linked")).dropna().distinct()
    return (
        lost.join(known, ["title_key", "year"], "left")
        .join(linked, "imdb_id", "left")
        .select(
            "src_pos", "title", "imdb_id",
            F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
            F.coalesce("linked", F.lit(False)).alias("already_scraped"),
        )
    )
