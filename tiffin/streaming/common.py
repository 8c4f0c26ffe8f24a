"""Stream sources, triggers and an idempotent keyed-table sink."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tiffin.sources import storage
from tiffin.spec import TableSpec


def read_table_stream(spark: SparkSession, path: str, spec: TableSpec, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream of its files, with the declared schema.

    ``path`` may be a folder of part files or a single file; new files that
    appear in the folder are picked up by later micro-batches."""
    p, fs = storage.hadoop_path(spark, path)
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


# Default trigger of the jobs: process everything available, then stop.  A
# continuous deployment passes e.g. {"processingTime": "1 minute"} instead.
AVAILABLE_NOW = {"availableNow": True}


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream writer with its checkpoint folder and trigger."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process all input, re-raising
    its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which custom state needs."""
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_PROVIDER, before)


#: A keyed table is compacted after this many micro-batches.
COMPACT_EVERY = 20


class KeyedTable:
    """A table with one row per key, upserted from micro-batches (merge on
    read).

    Each micro-batch of an update-mode aggregation holds the complete new row
    of every key it touched.  ``upsert`` writes just those rows into the
    batch's own folder, so a write costs the size of the batch, not of the
    table, and a batch replayed after a restart overwrites exactly its own
    folder.  ``read`` takes, per key, the row of the latest batch -- an
    aggregate with ``max_by`` that is combined map-side.  ``compact`` folds
    all batches so far into a base version that later reads start from.
    """

    def __init__(self, root: str, keys: list[str], schema: T.StructType):
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema

    def _batch_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField("batch", T.LongType())])

    def _listing(self, spark: SparkSession, folder: str, prefix: str) -> list[int]:
        return [int(n[len(prefix):]) for n in storage.committed_children(spark, f"{self.root}/{folder}", prefix)]

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.root}/deltas/batch={batch_id:012d}")
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self.compact(batch.sparkSession)

    def read(self, spark: SparkSession) -> DataFrame | None:
        bases = self._listing(spark, "base", "upto=")
        deltas = [b for b in self._listing(spark, "deltas", "batch=") if not bases or b > bases[-1]]
        parts = []
        if bases:
            parts.append(spark.read.schema(self.schema).parquet(f"{self.root}/base/upto={bases[-1]:012d}")
                         .withColumn("batch", F.lit(bases[-1]).cast("long")))
        if deltas:
            paths = [f"{self.root}/deltas/batch={b:012d}" for b in deltas]
            parts.append(spark.read.schema(self._batch_schema()).option("basePath", f"{self.root}/deltas").parquet(*paths))
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return self._current(rows, [c for c in self.schema.names if c not in self.keys])

    def _current(self, rows: DataFrame, values: list[str]) -> DataFrame:
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("__v"))
        return latest.select(*self.keys, *[F.col(f"__v.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession) -> None:
        """Write the current rows as a base version covering every batch so
        far; reads then skip the older batch folders."""
        deltas = self._listing(spark, "deltas", "batch=")
        current = self.read(spark)
        if current is None or not deltas:
            return
        current.write.mode("overwrite").parquet(f"{self.root}/base/upto={deltas[-1]:012d}")


class UnitedTable(KeyedTable):
    """A keyed table of arrays that unites all rows of a key, each element once.

    A micro-batch brings only what is new, so its stream needs no state."""

    def _current(self, rows: DataFrame, values: list[str]) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in values])
