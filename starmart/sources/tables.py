"""Stage, log and report tables in the Spark catalog.

Stage tables are managed Parquet tables: deliveries are appended and the
table is truncated after a successful load.  Report tables are replaced as a
whole: Spark refuses to overwrite a Parquet table it is reading, so every write
goes to a fresh folder and the catalog table is then pointed at it with
``ALTER TABLE ... SET LOCATION``.  For mart tables see
:mod:`starmart.sources.versions`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def append_managed(df: DataFrame, name: str) -> None:
    """Append rows to a managed Parquet table, creating it on first use."""
    df.write.format("parquet").mode("append").saveAsTable(name)


def truncate(spark: SparkSession, name: str) -> None:
    """Empty a managed table (a no-op if it does not exist yet)."""
    if table_exists(spark, name):
        spark.sql(f"TRUNCATE TABLE {name}")


def read_or_empty(spark: SparkSession, name: str, schema: str) -> DataFrame:
    """The table's rows, or an empty frame of ``schema`` if it does not exist.

    A session remembers the files of a table it has read.  Streams write in a session of their
    own, so the files are listed anew.
    """
    if table_exists(spark, name):
        spark.catalog.refreshTable(name)
        return spark.table(name)
    return spark.createDataFrame([], schema)


def replace_table(df: DataFrame, name: str, folder: str) -> None:
    """Write ``df`` to a new sub-folder of ``folder`` and point table ``name`` at it."""
    spark = df.sparkSession
    location = f"{folder.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.format("parquet").mode("errorifexists").save(location)
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")
