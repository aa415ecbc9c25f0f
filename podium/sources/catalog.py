"""Stored tables and views of one study run.

Tables are written as Parquet files and registered in the session catalog
under a namespace. Every run writes into a fresh folder below a root folder,
so a run never deletes or overwrites files it did not create itself, and a
catalog that forgot an earlier session's tables cannot collide with their
folders. Replacing a table re-points its catalog entry at the new files; this
swap is two catalog calls and is not atomic for concurrent readers.

The root defaults to the session's ``spark.checkpoint.dir``, the shared folder
that a cluster names for durable intermediate data.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for durable data (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set: set it to a shared folder "
                         "or pass a root folder explicitly")
    return root.rstrip("/")


def checkpoint_to_shared_folder(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` write to the shared folder, unless the session names another."""
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


class Workspace:
    """A catalog namespace plus this run's own folder for table files."""

    def __init__(self, spark: SparkSession, namespace: str = "podium", root: str | None = None,
                 run: str | None = None):
        """run names the folder of the run; a later session that gives the same
        name finds its streams' checkpoints. By default each run gets its own."""
        self.spark = spark
        self.namespace = namespace
        base = (root or shared_root(spark)).rstrip("/")
        self.folder = f"{base}/{namespace}-tables/run-{run or uuid.uuid4().hex}"
        self._versions: dict[str, int] = {}
        self._current: dict[str, str] = {}  # folders that this object wrote, by what they hold
        self._replaced: dict[str, list[str]] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{base}/{namespace}.db'")

    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def new_path(self, name: str, version: int | None = None) -> str:
        """A folder for a new version of table ``name``, never used before."""
        version = self._versions.get(name, 0) + 1 if version is None else version
        self._versions[name] = version
        return f"{self.folder}/{name}/v{version}-{uuid.uuid4().hex[:8]}"

    def drop(self, name: str) -> None:
        """Drop the catalog entry of ``name`` if present (a reload step)."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def register(self, name: str, path: str, fmt: str = "parquet", schema=None,
                 partition_by: Sequence[str] = (), **options: str) -> DataFrame:
        """Register files at ``path`` as table ``name``, replacing an earlier entry.

        A partitioned table needs its schema, so that no type is guessed from
        folder names.
        """
        self.drop(name)
        if partition_by:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            keys = ", ".join(f"`{c}`" for c in partition_by)
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({columns}) USING {fmt} "
                           f"PARTITIONED BY ({keys}) LOCATION '{path}'")
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")
        else:
            self.spark.catalog.createTable(f"{self.namespace}.{name}", path=path, source=fmt,
                                           schema=schema, **options)
        return self.table(name)

    def save(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as a new version of table ``name`` and return the stored table.

        A rerun replaces the table: the catalog entry moves to the new files.
        """
        path = self.new_path(name)
        writer = df.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        if name in self._current:
            self._replaced.setdefault(name, []).append(self._current[name])
        self._current[name] = path
        return self.register(name, path, schema=df.schema, partition_by=partition_by)

    def remove_replaced(self, name: str) -> None:
        """Remove the versions of table ``name`` that this object wrote and has replaced since.

        Results that still read them must be stored first.
        """
        for path in self._replaced.pop(name, []):
            self._remove_own(path)

    def supersede(self, part: str, path: str) -> None:
        """Note that ``path``, written by this object, now holds ``part`` of a table; remove its former folder
        if this object wrote that too."""
        before = self._current.get(part)
        self._current[part] = path
        if before:
            self._remove_own(before)

    def _file_system(self, path: str):
        location = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return location.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), location

    def _remove_own(self, path: str) -> None:
        if path.startswith(f"{self.folder}/"):
            files, location = self._file_system(path)
            files.delete(location, True)

    def files_stamp(self, paths: Sequence[str]) -> str:
        """A hash of the names, sizes and times of all files below ``paths``; it changes when they do."""
        stamp = hashlib.sha256()
        for path in paths:
            files, location = self._file_system(path)
            found, listing = [], files.listFiles(location, True)
            while listing.hasNext():
                file = listing.next()
                found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
            stamp.update("\n".join(sorted(found)).encode())
        return stamp.hexdigest()

    def has_folder(self, path: str) -> bool:
        files, location = self._file_system(path)
        return files.exists(location)

    def subfolders(self, path: str) -> list[str]:
        """Names of the folders in ``path``, none where it doesn't exist."""
        files, location = self._file_system(path)
        return [f.getPath().getName() for f in files.listStatus(location) if f.isDirectory()] if files.exists(location) else []

    def written_versions(self, name: str) -> list[str]:
        """Folders below this run's folder for ``name`` whose write was completed, oldest first.

        Their names start with a word and the version: ``v3-…`` or ``batch-3-…``.
        """
        folder = self.subfolder(name)
        versions = [(int(m[1]), f"{folder}/{v}") for v in self.subfolders(folder) if (m := re.match(r"[a-z]+-?(\d+)-", v))]
        return [path for _, path in sorted(versions) if self.has_folder(f"{path}/_SUCCESS")]

    def property(self, name: str, key: str) -> str | None:
        """A property of table ``name``, None where it is not set."""
        found = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}
        return found.get(key)

    def set_property(self, name: str, key: str, value: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ('{key}' = '{value}')")

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append ``df`` to table ``name``, matching columns by position."""
        df.write.insertInto(f"{self.namespace}.{name}", overwrite=False)
        self.spark.catalog.refreshTable(f"{self.namespace}.{name}")
        return self.table(name)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")

    def describe(self, name: str) -> DataFrame:
        """Columns and types of a stored table, in table order."""
        return self.spark.sql(f"DESCRIBE TABLE {self.qualified(name)}")

    def subfolder(self, name: str) -> str:
        """A folder of this run for other outputs (exports, checkpoints)."""
        return f"{self.folder}/{name}"


def replace_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query as a session view, re-evaluated on each read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
