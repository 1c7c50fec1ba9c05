"""Tables whose rows are replaced key by key, without ever losing the state before.

Rows lie in buckets by a hash of their key. An update writes the buckets it touches into a
new folder and then names them in a new manifest, a small file that lists the folder of
every bucket. Readers follow the newest manifest, so an update that stops anywhere before
that file stands has changed nothing, and can simply be run again. The number of buckets
follows the number of rows.

Folders of earlier states stay; a retention job may remove those that no manifest of
interest names.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.sinks.manifests import Manifests

BUCKET = "_bucket"
ROWS_PER_BUCKET = 500_000


class BucketTable:
    """A table at ``path`` with rows in buckets by ``key``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._manifests = Manifests(spark, self.path)

    def _rows(self, manifest: dict, buckets: list[str] | None = None) -> DataFrame:
        folders = [f"{self.path}/{folder}/{BUCKET}={b}" for b, (folder, _) in manifest["buckets"].items()
                   if buckets is None or b in buckets]
        schema = StructType.fromJson(manifest["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame | None:
        """The current rows, or None before the first update."""
        manifest = self._manifests.newest()
        return self._rows(manifest) if manifest else None

    def update(self, keys: DataFrame, key: str, change: Callable[[DataFrame], DataFrame], schema: StructType) -> None:
        """Replace the rows of all buckets that hold one of ``keys`` by ``change(rows)``.

        ``keys`` has a column ``key``. ``change`` must return the other rows as they are.
        """
        old = self._manifests.newest() or {"version": 0, "n": 0, "buckets": {}, "schema": schema.jsonValue()}
        total = sum(rows for _, rows in old["buckets"].values())
        n, touched = old["n"], None
        if not n or total > 2 * n * ROWS_PER_BUCKET:  # deal all rows anew
            n = max(1, -(-max(total, keys.count()) // ROWS_PER_BUCKET))
        else:
            touched = [str(r[0]) for r in keys.select(_bucket(key, n)).distinct().collect()]
        if touched == [] and old["version"]:
            return
        folder = f"data/{old['version'] + 1:010d}-{uuid.uuid4().hex[:8]}"
        columns = [f.name for f in schema]
        (change(self._rows(old, touched)).select(*columns, _bucket(key, n).alias(BUCKET)).repartition(BUCKET)
         .write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}"))
        written = self.spark.read.schema(f"{BUCKET} int").parquet(f"{self.path}/{folder}").groupBy(BUCKET).count().collect()
        kept = {b: v for b, v in old["buckets"].items() if touched is not None and b not in touched}
        self._manifests.commit({"version": old["version"] + 1, "n": n, "schema": schema.jsonValue(),
                      "buckets": kept | {str(r[0]): [folder, r[1]] for r in written}})


def _bucket(key: str, n: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
