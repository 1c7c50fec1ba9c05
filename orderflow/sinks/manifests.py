"""Numbered manifests: small files that say which folders hold the current state of a table.

Readers follow the newest manifest, so a write that stops before its manifest stands has
changed nothing and can be run again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Manifests:
    """The manifests of the table, or set of tables, at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def newest(self) -> dict | None:
        folder = self._path(f"{self.path}/manifests")
        if not self._files.exists(folder):
            return None
        names = [s.getPath().getName() for s in self._files.listStatus(folder)]
        newest = max((n for n in names if n.endswith(".json") and n[0] not in "._"), default=None)
        if newest is None:
            return None
        return json.loads(self.spark.read.text(f"{self.path}/manifests/{newest}", wholetext=True).first()[0])

    def commit(self, manifest: dict) -> None:
        """Put the manifest of a new ``version`` in place at once; fails if another write was faster."""
        draft = self._path(f"{self.path}/manifests/_draft-{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        out.write(bytearray(json.dumps(manifest), "utf-8"))
        out.close()
        target = self._path(f"{self.path}/manifests/{manifest['version']:010d}.json")
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"{self.path} was updated by another job; run this update again")
