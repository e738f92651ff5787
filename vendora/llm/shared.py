"""Helpers shared by the corpus operators.

Intermediate tables go to the shared folder of ``spark.checkpoint.dir``, so a
lost executor never takes results with it, and Spark reads them back as plain
Parquet with column pruning.
"""

from __future__ import annotations

import gc
import os
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.session import checkpoint_dir

#: Bytes of text that one step of a Python task works on at once.
BLOCK_BYTES = 2 << 20
#: Bytes of rows that Spark sends to a Python task at once, where tables are stored.
BATCH_BYTES = 2 << 20
#: Folders that were stored inside each open `passing_tables`, the innermost last.
_passing: ContextVar[tuple[list[str], ...]] = ContextVar("passing", default=())


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ``benchmark``) of a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for new files in the shared checkpoint folder, never used before."""
    root = checkpoint_dir(spark)
    if root is None:
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    return f"{root}/{name}-{uuid.uuid4().hex}"


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Tables that `store` writes inside are deleted at the end, except those stored as ``lasting``."""
    folders: list[str] = []
    outer = _passing.set((*_passing.get(), folders))
    try:
        yield
    finally:
        _passing.reset(outer)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """What runs inside sends rows to Python in batches of about `BATCH_BYTES`.

    Spark and Python each hold several batches for every task, and 10,000 long
    texts, as many as Spark sends by default, may take tens of megabytes.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def store(df: DataFrame, name: str, lasting: bool = False, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: lineage ends here.

    A ``lasting`` table outlives the innermost `passing_tables`. Tables of large
    rows can be cut into files of ``rows_per_file``, so that tasks read less at once.
    """
    spark, schema = df.sparkSession, df.schema
    path = new_folder(spark, name)
    for folders in _passing.get()[:-1 if lasting else None][-1:]:
        folders.append(path)
    with small_batches(spark):
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(schema).parquet(path)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique number for each row, and the name of its column.

    Stored, as the numbers could differ each time they are computed.
    """
    row = _new_column(docs)
    return store(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def _new_column(docs: DataFrame) -> str:
    name = "row_id"
    while any(column.startswith(name) for column in docs.columns):
        name = f"_{name}"
    return name


def located(docs: DataFrame) -> tuple[DataFrame, str]:
    """As `numbered`, for a table just read from Parquet files: it is not stored again.

    A row's number comes from its file and its place there, which are the same
    at every reading. Other tables are stored with their numbers.
    """
    row = _new_column(docs)
    file = f"{row}_file"
    try:
        rows = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(f"{row}_place"))
    except AnalysisException:
        return numbered(docs)
    files = [r[0] for r in rows.select(file).distinct().collect()]
    first = docs.sparkSession.createDataFrame([(f, i << 40) for i, f in enumerate(files)], f"{file} string, {row}_first long")
    return (rows.join(F.broadcast(first), file)
            .select(*[F.col(f"`{c}`") for c in docs.columns], (F.col(f"{row}_first") + F.col(f"{row}_place")).alias(row))), row


def without(docs: DataFrame, find: Callable[[], DataFrame], row: str) -> DataFrame:
    """`numbered` documents without the rows whose numbers ``find()`` returns, and without the numbers.

    The numbers to drop are stored first: Spark then knows their size, and
    shuffles the texts only if there are too many to send to every task. What
    ``find`` stores on the way is deleted.
    """
    with passing_tables(docs.sparkSession):
        rows = store(find().select(row), "dropped", lasting=True)
    return docs.join(rows, row, "left_anti").select(*[c for c in docs.columns if c != row])


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored.

    Spark does so when the driver collects its garbage, which may be long after
    the disks are full. The last query is kept until another one has run, and
    Python tells the JVM up to a second later which objects it has let go.
    """
    spark.range(1).count()
    gc.collect()
    time.sleep(1.5)
    spark.sparkContext._jvm.System.gc()


def text_blocks(batches: Iterable[pa.RecordBatch], column: str,
                limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most ``limit`` bytes of ``column``.

    A single text above the limit is a slice of its own. Nulls count as empty.
    After each slice, memory that Arrow keeps for later use goes back to the
    system, as Spark's Python processes live on between tasks.
    """
    pool = pa.default_memory_pool()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if row > start and held + size > limit:
                yield batch.slice(start, row - start)
                pool.release_unused()
                start, held = row, 0
            held += size
        if len(sizes) > start:
            yield batch.slice(start)
            pool.release_unused()


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str],
                 rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Regroup batches that arrive sorted by ``keys`` so that no group is cut.

    Yields tables of about ``rows`` rows that end where a group ends.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size < rows:
            continue
        table = pa.Table.from_batches(held)
        last = size - 1
        same = None
        for key in keys:
            equal = pc.equal(table[key], table[key][last])
            same = equal if same is None else pc.and_(same, equal)
        cut = pc.index(same, True).as_py()
        if cut == 0:
            continue
        yield table.slice(0, cut)
        held, size = table.slice(cut).combine_chunks().to_batches(), size - cut
    if size:
        yield pa.Table.from_batches(held)


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
