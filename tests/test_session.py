"""The recommended cluster settings are accepted by a session."""

from marquee.session import cluster_settings


def test_settings_apply(spark):
    settings = cluster_settings()
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled", "spark.sql.files.maxPartitionBytes"):
        assert key in settings
    sql_keys = [k for k in settings if k.startswith("spark.sql.") and "stateStore" not in k and "shuffle" not in k]
    old = {k: spark.conf.get(k, None) for k in sql_keys}
    try:
        for k in sql_keys:
            spark.conf.set(k, settings[k])
        df = spark.range(10)
        assert df.groupBy((df.id % 2).alias("g")).count().count() == 2
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
