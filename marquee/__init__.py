"""marquee: Spark jobs that turn messy, overlapping film sources into clean tables.

Raw scraped film records (JSON), a film metadata export (text columns) and a
ratings log are cleaned, reconciled and loaded with DataFrame operators that
run on any Spark cluster.  See the README for the job list.
"""
