"""A versioned Parquet table for micro-batches.

Each micro-batch writes a version into a folder of its own, ``v=<batch id>-<attempt>``, and
readers see committed ones only (those with Spark's ``_SUCCESS`` marker).  A batch that runs
again after a failure adds another attempt, and the newest finished one counts, so
``foreachBatch`` stays idempotent and nothing is deleted.

A version may hold the whole table (:meth:`VersionedTable.latest`) or only what a batch
changed (:meth:`VersionedTable.rows`, :meth:`VersionedTable.newest`), so that a batch never
writes more than it brought.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path, jvm

    def _committed(self, only: int | None = None) -> dict[int, str]:
        """The folder of each finished version, or of ``only`` one."""
        fs, root, jvm = self._fs()
        if not fs.exists(root):
            return {}
        found = []
        names = "v=*" if only is None else f"v={only:012d}-*"
        for st in fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, names)):
            name = st.getPath().getName()
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if name.startswith("v=") and fs.exists(marker):
                found.append((int(name[2:].split("-")[0]),
                              fs.getFileStatus(marker).getModificationTime(), name))
        return {version: name for version, _, name in sorted(found)}

    def versions(self) -> list[int]:
        return sorted(self._committed())

    def latest(self, before: int | None = None) -> DataFrame | None:
        done = self._committed()
        vs = [v for v in done if before is None or v < before]
        return self.spark.read.parquet(f"{self.root}/{done[max(vs)]}") if vs else None

    def write(self, df: DataFrame, version: int, partition_by: tuple[str, ...] = ()) -> None:
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/v={version:012d}-{uuid.uuid4().hex[:12]}")

    def partitions(self, version: int | None = None) -> list[tuple[str, str]]:
        """Value and folder of each partition that a version wrote, or that all committed ones did."""
        fs, root, jvm = self._fs()
        done = self._committed(version)
        return [(st.getPath().getName().split("=", 1)[1], f"{self.root}/{name}/{st.getPath().getName()}")
                for name in done.values() for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(root, name))
                if st.isDirectory()]

    def rows(self, before: int | None = None, versions: bool = False) -> DataFrame | None:
        """The rows of all committed versions together, for tables that add rows with each version.

        With ``versions``, ``_version`` says which one a row came with.
        """
        folders = [f"{self.root}/{name}" for v, name in self._committed().items() if before is None or v < before]
        if not folders:
            return None
        # The folders are partitions of the table, so its column ``v`` tells them apart.
        rows = self.spark.read.option("basePath", self.root).parquet(*folders)
        if versions:
            rows = rows.withColumn("_version", F.substring_index("v", "-", 1).cast("bigint"))
        return rows.drop("v")

    def newest(self, keys: list[str]) -> DataFrame | None:
        """The row that came last for each key, NULL keys included."""
        rows = self.rows(versions=True)
        if rows is None:
            return None
        values = [c for c in rows.columns if c not in (*keys, "_version")]
        return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_version").alias("_row"))
                .select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in rows.columns if c != "_version"]))
