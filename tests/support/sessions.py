"""Spark sessions for tests."""

from pyspark.sql import SparkSession

# Disable partition coalescing and automatic broadcast joins so that small inputs get the same plans as large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_local_session(catalog_dir, conf=None):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.codegen.useIdInClassName", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.warehouse.dir", str(catalog_dir))
        # Use a time zone with DST to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Europe/Tallinn")
        .config(map=conf or {})
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def create_isolated_session(spark, conf):
    """Create a new session whose configuration does not affect the original session."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session
