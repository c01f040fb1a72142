"""The command-line entry runs a job by name and the whole load job."""

import os

import pytest

from marquee.__main__ import find_job, main
from marquee.plans import ratings


def test_cli_runs_a_job_and_refuses_existing_output(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "pivot")
    main(["rating_pivot", sf0001, out])
    assert spark.read.parquet(out).count() == ratings.rating_pivot(spark, sf0001).count()
    with pytest.raises(Exception):
        main(["rating_pivot", sf0001, out])


def test_cli_loads_tables(spark, sf0001, scratch_dir, capsys):
    main(["movie_data_prep", sf0001, os.path.join(scratch_dir, "warehouse")])
    lines = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(lines) == {"movies", "ratings"}
    assert int(lines["ratings"]) == spark.read.parquet(f"{sf0001}/user_ratings.parquet").count()


def test_unknown_job():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
