"""SparkSession setup and default configuration."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# These only affect performance and output readability; results do not depend on them.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    ``settings`` override the ``spark-submit`` configuration, which overrides ``DEFAULTS``. Local
    mode defaults to one shuffle partition per core, since Spark's default of 200 slows streaming.
    """
    conf = SparkConf().setAppName(app_name)
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    conf.setAll(list((settings or {}).items()))
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    if (
        is_local_mode(spark)
        and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None
    ):
        spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
