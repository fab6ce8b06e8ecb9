"""Tables kept as partition folders behind a manifest, which switches readers at once.

Rows are written to new folders first. Readers see them only when a small manifest that lists the folders of each
table follows, so a job that breaks off at any point leaves readers with the old rows, whole. One manifest can
switch several tables together, with notes such as the offsets they cover. Manifests are numbered and never
overwritten: a writer that finds its number taken applies its change to the newer manifest.

Replaced folders stay on the storage, so running readers finish; nothing here deletes data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

Folders = dict[str, list[str]]
# Spark's limit of files that a task writes side by side; beyond it, a task sorts its other rows by folder first.
_OPEN_FILES, _MOST_OPEN = "spark.sql.maxConcurrentOutputFileWriters", 16


class FolderTables:
    """The tables below ``root``. Per table, the manifest maps partition folders (``dt=2026-03-01``) to the paths holding their rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsc.hadoopConfiguration()

    def _names(self, folder: str) -> list[str]:
        path = self._hadoop.Path(folder)
        files = path.getFileSystem(self._conf)
        return [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []

    def _latest(self) -> int:
        return max((int(n[:-5]) for n in self._names(f"{self.root}/manifests") if n.endswith(".json") and n[:-5].isdigit()), default=0)

    def manifest(self) -> dict[str, Any]:
        """``tables`` and ``notes`` as last committed."""
        return self._manifest(self._latest())

    def _manifest(self, number: int) -> dict[str, Any]:
        if not number:
            return {"tables": {}, "notes": {}}
        path = self._hadoop.Path(f"{self.root}/manifests/{number:012d}.json")
        stream = path.getFileSystem(self._conf).open(path)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def folders(self, table: str) -> Folders:
        return self.manifest()["tables"].get(table, {})

    def read(self, table: str, schema: str, folders: list[str] | None = None) -> DataFrame:
        """The table's rows, or those of some partition folders, with the columns of a DDL ``schema``; a table never written is empty."""
        listed = self.folders(table)
        return self.read_folders(listed if folders is None else {name: listed[name] for name in folders if name in listed}, schema)

    def read_folders(self, listed: Folders, schema: str) -> DataFrame:
        paths = [f"{self.root}/data/{p}" for own in listed.values() for p in own]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/data").parquet(*paths)
        return rows.select(*T.StructType.fromDDL(schema).names)

    def files(self, table: str) -> dict[str, list[int]]:
        """The sizes of the data files that readers see, per partition folder."""
        files = self._hadoop.Path(self.root).getFileSystem(self._conf)
        listed = lambda path: files.listStatus(self._hadoop.Path(f"{self.root}/data/{path}"))
        return {name: [s.getLen() for p in paths for s in listed(p) if not s.getPath().getName().startswith(("_", "."))]
                for name, paths in self.folders(table).items()}

    @staticmethod
    def value(folder: str) -> str | None:
        """The partition value a folder name stands for."""
        text = unquote(folder.split("=", 1)[1])
        return None if text == "__HIVE_DEFAULT_PARTITION__" else text

    def stage(self, df: DataFrame, by: str, together: bool = True) -> Folders:
        """Writes rows to new folders, one per value of ``by``, which no reader sees before a commit.

        Rows are first brought ``together`` by folder, large ones in several tasks, so a folder gets few files. Rows that the
        caller has dealt out so already are written as they come, as sorting them would hold whole files in memory.
        """
        version = f"version={uuid.uuid4().hex}"
        conf = df.sparkSession.conf
        open_files = conf.get(_OPEN_FILES)
        if not together:
            conf.set(_OPEN_FILES, _MOST_OPEN)
        try:
            (df.hint("rebalance", by) if together else df).write.partitionBy(by).parquet(f"{self.root}/data/{version}")
        finally:
            conf.set(_OPEN_FILES, open_files)
        return {name: [f"{version}/{name}"] for name in self._names(f"{self.root}/data/{version}") if name.startswith(f"{by}=")}

    def commit(self, change: Callable[[dict[str, Any]], None]) -> None:
        """Applies ``change`` to the newest manifest and switches readers to the outcome at once."""
        while True:
            number = self._latest()
            manifest = self._manifest(number)
            change(manifest)
            if self._publish(number + 1, json.dumps(manifest)):
                return

    def _publish(self, number: int, text: str) -> bool:
        """Whether the manifest got its number; False if another writer took it first."""
        target, draft = (self._hadoop.Path(f"{self.root}/manifests/{name}") for name in (f"{number:012d}.json", f".{uuid.uuid4().hex}"))
        stream = draft.getFileSystem(self._conf).create(draft, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        files = self._hadoop.FileContext.getFileContext(draft.getFileSystem(self._conf).getUri(), self._conf)
        rename = getattr(self._hadoop, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = getattr(rename, "NONE")
        try:
            files.rename(draft, target, options)
            return True
        except Py4JJavaError as e:
            if "FileAlreadyExists" not in e.java_exception.getClass().getName():
                raise
            files.delete(draft, False)
            return False

    def replace(self, table: str, staged: Folders, notes: dict[str, Any] | None = None, whole: bool = False) -> None:
        """Puts staged folders in place of those of the same names, or of the ``whole`` table."""
        def change(manifest: dict[str, Any]) -> None:
            manifest["tables"][table] = staged if whole else manifest["tables"].get(table, {}) | staged
            manifest["notes"].update(notes or {})
        self.commit(change)


def added(manifest: dict[str, Any], table: str, staged: Folders) -> None:
    """Lists staged folders beside those the table has."""
    listed = manifest["tables"].setdefault(table, {})
    for name, paths in staged.items():
        listed[name] = listed.get(name, []) + paths
