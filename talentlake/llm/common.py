"""Reading inputs and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from talentlake.llm.tokens import encoder
from talentlake.session import checkpoint_dir, configure

# Python splits bytes at exactly these: blank, tab, LF, VT, FF, CR.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder that the driver and all executors can reach."""
    return f"{checkpoint_dir(spark).rstrip('/')}/talentlake/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    steps neither recompute it nor depend on the executors that made it."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def written_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``written``, but the new folder goes when the block ends.  All that
    is read from it must be computed by then."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    try:
        df.write.option("compression", "zstd").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file of ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def send_few_rows(spark: SparkSession, rows: int = 1000) -> None:
    """Let Spark hand tables to Python in batches of at most ``rows`` rows.  A
    batch exists several times over, in the executor and in its workers, so whole
    texts need fewer rows than Spark's default."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def carried(batch: pa.RecordBatch, name: str) -> pa.Array:
    """Column ``name`` of a batch, or of the struct ``row`` that it carries, so
    that no text is sent twice."""
    return batch.column(name) if name in batch.schema.names else pc.struct_field(batch.column("row"), name)


def give_back_memory() -> None:
    """Return freed memory to the system.  Spark's workers live on from stage to
    stage, and each would otherwise keep the most that any of its tasks needed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim is not None:
        trim(0)


def slices(batches, rows: int = 2000, size: int = 8 << 20, encodes: bool = False):
    """Cut Arrow batches so that each has few rows and, but for a single large
    row, few bytes.  A task that does not encode texts first drops the words that
    its worker knows from an earlier stage."""
    if not encodes:
        encoder.cache_clear()
    give_back_memory()
    for batch in batches:
        start, step = 0, max(1, min(rows, int(batch.num_rows * size / max(batch.nbytes, 1))))
        while start < batch.num_rows:
            yield batch.slice(start, step)
            start += step
    batch = None
    give_back_memory()
