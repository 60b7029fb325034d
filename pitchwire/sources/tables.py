"""Typed access to the captured tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwire.schemas import TABLES
from pitchwire.session import work_folder


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one captured table with its declared schema (column pruning and
    filter pushdown reach the Parquet scan)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table of its own below the shared checkpoint folder: later steps
    neither compute it again nor depend on the executors that did."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder as ``(line_no, line)``:
    ``line_no`` increases in file order (it is not dense across files)."""
    from pyspark.sql import functions as F

    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
