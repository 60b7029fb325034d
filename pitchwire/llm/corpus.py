"""Steps that the corpus operators share: numbered rows, stored intermediates
and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchwire.session import work_folder

#: Bytes of text that one numpy pass inside a task works on.
SLICE_BYTES = 1 << 20
#: Shuffle files go when their query ends, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders written since the current :func:`stored_result` began.
_folders: ContextVar[list[str] | None] = ContextVar("folders", default=None)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run in this block delete their shuffle files when they end."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it
    back, so that later jobs neither recompute it nor depend on one executor."""
    path = work_folder(df.sparkSession, name)
    with freed_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    if (folders := _folders.get()) is not None:
        folders.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_result(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, then remove the folders that were stored on the way to it."""
    outer = _folders.set([])
    try:
        result = stored(make(), name)
        *steps, path = _folders.get()
    finally:
        _folders.reset(outer)
    if (folders := _folders.get()) is not None:
        folders.append(path)
    for step in steps:
        path = spark._jvm.org.apache.hadoop.fs.Path(step)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return result


def numbered(docs: DataFrame, name: str, in_files: bool = False) -> DataFrame:
    """``(row_id, record)``: a unique number for each row and the whole row as a
    struct. Rows with null or repeated ids stay apart, and columns of any name
    travel along untouched.

    The rows are stored, so that they keep their numbers. With ``in_files``, for
    ``docs`` that are a table as read from its files, they need no copy: a row's
    number tells its file, in the order of paths, and its place there.
    """
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")
    if not in_files:
        return stored(docs.select(F.monotonically_increasing_id().alias("row_id"), record), name)
    source = docs.metadataColumn("_metadata")
    path = source["file_path"].alias("path")
    files = stored(docs.select(path).distinct().select("path", F.row_number().over(Window.orderBy("path")).alias("file")), name)
    row_id = F.shiftleft(F.col("file").cast("long") - 1, 33) + F.col("place")
    return docs.select(path, source["row_index"].alias("place"), record).join(F.broadcast(files), "path").select(row_id.alias("row_id"), "record")


def text_of(column: str = "record.text"):
    """The text with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def slices(sizes: list[int], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut positions ``(start, stop)`` so that each slice has about ``limit``
    units; an item larger than that is a slice of its own."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def _star(pairs: DataFrame) -> DataFrame:
    """Ties ``(node, low)`` with ``low < node``, moved closer to the smallest node of their component."""
    near = F.min("low").over(Window.partitionBy("node"))
    both = pairs.select("node", "low").union(pairs.select("low", "node"))
    larger = both.withColumn("near", F.least("node", near)).filter("low > node").select(F.col("low").alias("node"), F.col("near").alias("low"))
    moved = larger.withColumn("near", near).select(F.when(F.col("low") == F.col("near"), F.col("node")).otherwise(F.col("low")).alias("node"), F.col("near").alias("low"))
    return moved.distinct()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges (a, b)`` as ``(node, label)``, the label
    being the smallest node. Each pass ties the larger neighbours of every node to
    its smallest one, and then the smaller neighbours, until each node has one tie,
    to its label. Ties never grow in number, and the passes grow with the logarithm
    of the longest path."""
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct().checkpoint()
    mark = lambda ties: ties.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first()
    before, now = None, mark(pairs)
    while now != before and now[0]:
        pairs = _star(pairs).checkpoint()
        before, now = now, mark(pairs)
    labels = pairs.select("node", F.col("low").alias("label"))
    return labels.union(labels.select("label", "label").distinct())
