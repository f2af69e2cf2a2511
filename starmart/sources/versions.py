"""Tables whose changes appear at once, however many of their parts a load rewrites.

The rows of a table lie in parts (the months of a fact, or one part for a whole dimension).  A
load writes the parts it changes into new folders.  Then one small file registers them as the
table's next version, together with the largest surrogate key in use and the last micro-batch
applied.  Readers follow the newest file of the register, so they see all of a load or nothing
of it, and a load that dies leaves the table as it was.

Parts that no load touches are never rewritten.  For tables whose merge key doesn't tell the
part, each part has a small index of its keys: the blocks of ``KEY_BLOCK`` neighbouring keys that occur
in it.  It shows which parts a batch can touch without reading the table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_BLOCK = 4096
#: So many versions before the newest one keep their files, for readers that have just started.
KEPT_VERSIONS = 2
#: Rows are written without a shuffle if the files then have at least so many rows on average.
FILE_ROWS = 30_000
_PART = "part"
_made: set[str] = set()  # folders that this process wrote; it deletes no others


class VersionedTable:
    """A table under ``path``; rows with equal values of ``part`` (an int) lie together."""

    def __init__(self, spark: SparkSession, path: str, schema: str, id_col: str | None = None,
                 part: Column | None = None, key: str | None = None, view: str | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.id_col, self.key, self.view = id_col, key, view
        self.part = F.lit(0) if part is None else part
        self.columns = [c.split(" ")[0] for c in schema.split(", ")]

    # -- the register -----------------------------------------------------
    def _file_system(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        return path, path(self.path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _versions(self) -> list[str]:
        path, fs = self._file_system()
        folder = path(f"{self.path}/register")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(name for name in names if name.endswith(".json") and not name.startswith("."))

    def _read_version(self, name: str) -> dict:
        path, fs = self._file_system()
        stream = fs.open(path(f"{self.path}/register/{name}"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def version(self) -> dict:
        """The newest version: number, schema, parts (with their folders), last_id and batches."""
        names = self._versions()
        return self._read_version(names[-1]) if names else {
            "number": 0, "schema": self.schema, "parts": {}, "last_id": 0, "batches": {}}

    def _register(self, version: dict) -> None:
        path, fs = self._file_system()
        name = f"{self.path}/register/{version['number']:08d}.json"
        draft = path(f"{self.path}/register/.{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(version).encode()))
        stream.close()
        if fs.exists(path(name)) or not fs.rename(draft, path(name)):
            fs.delete(draft, False)
            raise RuntimeError(f"Another load has changed {self.path} in the meantime.")
        _made.add(name)

    # -- reading ------------------------------------------------------------
    def _read(self, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The newest version's rows, or those of some of its parts."""
        found = self.version()["parts"]
        return self._read([folder for part, folder in found.items() if parts is None or int(part) in parts], self.schema)

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that may hold the merge keys of ``rows``, and those that the rows belong to.

        There are as many as the calendar has months at most.
        """
        own = rows.select(self.part.alias(_PART))
        if self.key is not None:
            folders = list(self.version()["parts"].values())
            index = self._read(sorted({f"keys/{folder.split('/')[0]}" for folder in folders}), "block bigint, holder int, folder string")
            current = index.where(F.col("folder").isin(folders))
            blocks = rows.select(F.floor(F.col(self.key) / KEY_BLOCK).alias("block")).distinct()
            own = own.union(current.join(blocks, "block", "left_semi").select("holder"))
        return [row[0] for row in own.distinct().collect()]

    def last_batch(self, stream: str) -> int:
        """The last micro-batch of a stream that the table holds, or -1."""
        return self.version()["batches"].get(stream, -1)

    # -- writing ------------------------------------------------------------
    def held_parts(self, rows: DataFrame) -> tuple[list[int], bool]:
        """The parts of ``rows``, and whether the tasks that read them can write them as they lie without making small files.

        They can if each holds few parts, as with many new rows in order of arrival.
        """
        held = rows.select(F.spark_partition_id().alias("task"), self.part.alias(_PART)).groupBy("task", _PART).agg(F.count(F.lit(1)).alias("rows"))
        found = held.groupBy(_PART).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files")).collect()
        return [row[_PART] for row in found], bool(found) and sum(r["rows"] for r in found) >= FILE_ROWS * sum(r["files"] for r in found)

    def write_parts(self, rows: DataFrame, in_place: bool = False) -> str:
        """Write rows into new folders, one for each part, which no reader sees yet.

        With ``in_place`` every task writes the rows it holds (see :meth:`held_parts`), and none are shuffled.
        """
        name = uuid.uuid4().hex
        _made.update([f"{self.path}/{name}", f"{self.path}/keys/{name}"])
        placed = rows.select(*self.columns, self.part.cast("int").alias(_PART))
        # adaptive execution puts small parts together and deals large ones over several tasks, so no part gets many small files
        (placed if in_place else placed.hint("rebalance", _PART)).write.partitionBy(_PART).parquet(f"{self.path}/{name}")
        return name

    def replace(self, rows: DataFrame, parts: list[int] | None = None, batch: tuple[str, int] | None = None,
                in_place: bool = False) -> None:
        """Make ``rows`` the new content of ``parts`` (all parts if None); a part without rows disappears.

        ``batch`` names the stream and micro-batch that the rows come from.  ``in_place`` as in :meth:`write_parts`.
        """
        before = self.version()
        name = self.write_parts(rows, in_place)
        written = self.spark.read.schema(f"{self.schema}, {_PART} int").parquet(f"{self.path}/{name}")
        last = F.max(self.id_col) if self.id_col else F.lit(0)
        if self.key is not None:
            (written.select(F.floor(F.col(self.key) / KEY_BLOCK).alias("block"), F.col(_PART).alias("holder"),
                            F.concat(F.lit(f"{name}/{_PART}="), _PART).alias("folder")).distinct()
             .write.parquet(f"{self.path}/keys/{name}"))
        found = written.groupBy(_PART).agg(last.alias("last")).collect()
        kept = {} if parts is None else {p: folder for p, folder in before["parts"].items() if int(p) not in parts}
        self._register({
            "number": before["number"] + 1, "schema": self.schema,
            "parts": kept | {str(row[_PART]): f"{name}/{_PART}={row[_PART]}" for row in found},
            "last_id": max([before["last_id"], *(row["last"] or 0 for row in found)]),
            "batches": before["batches"] | (dict([batch]) if batch else {})})
        self._define_view()
        self.drop_old_versions()

    def _define_view(self) -> None:
        """Let SQL users read the newest version under the table's name."""
        if self.view is None:
            return
        folders = list(self.version()["parts"].values())
        fields = self.spark.createDataFrame([], self.schema).schema
        if folders:
            source = f"SELECT {', '.join(self.columns)} FROM parquet.`{self.path}/{{{','.join(folders)}}}`"
        else:
            source = "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in fields) + " WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS {source}")

    def drop_old_versions(self) -> None:
        """Delete what this process wrote and no kept version uses, also the remains of loads that broke off."""
        names = self._versions()
        kept = names[-1 - KEPT_VERSIONS:]
        used = {folder.split("/")[0] for name in kept for folder in self._read_version(name)["parts"].values()}
        path, fs = self._file_system()
        for made in [m for m in _made if m.startswith(f"{self.path}/")]:
            name = made.rsplit("/", 1)[1]
            if name not in used and name not in kept:
                fs.delete(path(made), True)
                _made.discard(made)
