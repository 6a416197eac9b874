"""Reading the stored tables of a table folder.

A table folder holds one Parquet table per name (``<root>/<name>.parquet``).
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_stored(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing was stored there yet.

    Any other failure (no permission, a lost connection, a damaged file) is
    raised: taking it for an empty table would store rows twice or lose them.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy handles on the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def weekly_estimates(self) -> DataFrame:
        return self["weekly_estimates"]

    @cached_property
    def latest_estimates(self) -> DataFrame:
        return self["latest_estimates"]

    @cached_property
    def category_snapshots(self) -> DataFrame:
        return self["category_snapshots"]

    @cached_property
    def latest_categories(self) -> DataFrame:
        return self["latest_categories"]

    @cached_property
    def feed_files(self) -> DataFrame:
        return self["feed_files"]

    @cached_property
    def raw_cells(self) -> DataFrame:
        return self["raw_cells"]

    @cached_property
    def loaded_files(self) -> DataFrame:
        return self["loaded_files"]
