"""Access to the typed input tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Lazily opened Parquet tables of one folder (``<folder>/<name>.parquet``).

    Opening is cheap: Spark only lists the files, and each job's projection and
    filters are pushed down into the scan. A mapping of already built DataFrames
    can be given instead of a folder, which is how tests and the raw-line
    pipeline feed their own inputs.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Tables | dict[str, DataFrame]") -> "Tables":
        if isinstance(source, Tables):
            return source
        if isinstance(source, dict):
            return cls(spark, frames=source)
        return cls(spark, folder=source)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._frames[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy where some tables are replaced by the given DataFrames."""
        out = Tables(self.spark, self.folder, self._frames)
        out._frames.update(frames)
        return out

    # Short names for the seven marketplace tables.
    @property
    def orders(self) -> DataFrame:
        return self["shop_orders"]

    @property
    def items(self) -> DataFrame:
        return self["order_items"]

    @property
    def payments(self) -> DataFrame:
        return self["order_payments"]

    @property
    def reviews(self) -> DataFrame:
        return self["order_reviews"]

    @property
    def customers(self) -> DataFrame:
        return self["shop_customers"]

    @property
    def sellers(self) -> DataFrame:
        return self["shop_sellers"]

    @property
    def products(self) -> DataFrame:
        return self["shop_products"]

    @property
    def extract_lines(self) -> DataFrame:
        return self["extract_lines"]
