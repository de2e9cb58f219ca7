"""Wrappers for Spark JVM APIs that PySpark does not expose.

These are the library's only uses of PySpark's private attributes, so check them when upgrading.
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def has_class(spark: SparkSession, class_name: str) -> bool:
    """Return whether a Java class is on the application's classpath."""
    loader = (
        getattr(spark._jvm, "java.lang.Thread").currentThread().getContextClassLoader()
    )
    return loader.getResource(f"{class_name.replace('.', '/')}.class") is not None


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
