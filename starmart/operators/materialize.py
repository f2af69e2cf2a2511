"""Cutting lineage by writing an intermediate result once.

``DataFrame.checkpoint`` computes its input twice unless it is also cached.
Writing the rows as Parquet under the session's shared checkpoint folder and
reading them back computes them once, cuts the lineage (a lost executor
re-reads the files instead of recomputing the plan) and freezes anything
non-deterministic, such as ``monotonically_increasing_id``.

The files stay until ``drop_frames`` is called or the Python process ends,
because results that read them may still be waiting to run.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.session import checkpoint_root

_written: list[str] = []


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder under the session's checkpoint folder and read it back."""
    spark = df.sparkSession
    if not _written:
        atexit.register(_drop_at_exit)
    path = f"{checkpoint_root(spark)}/starmart-frames/{uuid.uuid4().hex}"
    _written.append(path)
    df.write.format("parquet").save(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_frames(spark: SparkSession) -> int:
    """Delete every frame that this process has written; call it once their results are no longer read."""
    hadoop = spark._jsc.hadoopConfiguration()
    dropped = 0
    while _written:
        path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop())
        dropped += bool(path.getFileSystem(hadoop).delete(path, True))
    return dropped


def _drop_at_exit() -> None:
    spark = SparkSession.getActiveSession()
    if spark is not None and spark.sparkContext._jsc is not None:
        drop_frames(spark)
