"""Composed jobs: the film pipeline and one ``(spark, folder)`` entry point per job."""
