"""Sets of tables that change together or not at all."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderflow.sinks.manifests import Manifests


class TableSet:
    """Named Parquet tables below ``path``, all of one version.

    A new version is written beside the current one and takes its place in one step.
    Folders of earlier versions stay until a retention job removes them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._manifests = Manifests(spark, self.path)

    def read(self) -> dict[str, DataFrame] | None:
        """The current tables, or None before the first version."""
        manifest = self._manifests.newest()
        return manifest and {
            name: self.spark.read.schema(StructType.fromJson(schema)).parquet(f"{self.path}/{manifest['folder']}/{name}")
            for name, schema in manifest["schemas"].items()}

    def replace(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write ``tables`` as the new version and return it."""
        version = (self._manifests.newest() or {"version": 0})["version"] + 1
        folder = f"data/{version:010d}-{uuid.uuid4().hex[:8]}"
        for name, rows in tables.items():
            rows.write.parquet(f"{self.path}/{folder}/{name}")
        self._manifests.commit({"version": version, "folder": folder,
                                "schemas": {name: rows.schema.jsonValue() for name, rows in tables.items()}})
        return self.read()
