"""Run a job from the command line.

    python -m marquee JOB SOURCE_FOLDER OUTPUT_FOLDER
    python -m marquee movie_data_prep SOURCE_FOLDER TARGET_FOLDER [--reload]

``SOURCE_FOLDER`` holds ``wiki_movies``, ``movie_metadata``, ``user_ratings``
and, for ``late_ratings``, ``rating_log`` as Parquet.  A job's result is written to ``OUTPUT_FOLDER``
as Parquet; the folder must not exist yet.  ``movie_data_prep`` loads the
``movies`` and ``ratings`` tables into ``TARGET_FOLDER`` and prints the rows
loaded per table.  Session settings come from ``spark-submit`` or the
environment; see :func:`marquee.session.cluster_settings`.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from marquee.plans import audience, catalog, loads, matching, people, popularity, ratings, recommendations, search
from marquee.sources.sinks import FolderTarget
from marquee.streaming import jobs as streams

MODULES = [catalog, ratings, audience, matching, people, search, loads, popularity, recommendations, streams]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("source")
    parser.add_argument("output")
    parser.add_argument("--reload", action="store_true", help="replace the movies table instead of appending")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"marquee-{args.job}").getOrCreate()
    if args.job == "movie_data_prep":
        report = loads.movie_data_prep(spark, args.source, FolderTarget(args.output), reload=args.reload)
        for row in report.collect():
            print(f"{row['table_name']}\t{row['rows_loaded']}")
        return
    find_job(args.job)(spark, args.source).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
