"""Structured Streaming plumbing shared by the per-heat stream jobs.

Sources are Parquet tables read as file streams, by column name with the declared types. A
table stored as a single file is streamed from its folder with a glob filter on its file name;
a table stored as a folder of part files is streamed from that folder, one or more files per
micro-batch.

Results are kept as an upsert log: every micro-batch writes the rows it changed into its own
``batch_id=N`` folder, and the current table is, per key, the row of the highest batch. A batch
folder that is complete (has ``_SUCCESS``) is never written again, so replaying a batch after a
restart from the checkpoint neither loses nor duplicates a row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatkit.sources.tables import KEY, conform


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet table at ``path``, conformed to table ``name``'s
    declared schema, rows with a null heat number rejected. The file schema is taken from a
    batch read of the same path, so the stream reads each file by column name."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        raw = reader.parquet(path)
    else:
        folder, _, file_name = path.rstrip("/").rpartition("/")
        raw = reader.option("pathGlobFilter", file_name).parquet(folder)
    return conform(raw, name).where(F.col(KEY).isNotNull())


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one stream job: its checkpoint and its upsert log."""

    work_dir: str

    @property
    def checkpoint(self) -> str:
        return f"{self.work_dir.rstrip('/')}/checkpoint"

    @property
    def updates(self) -> str:
        return f"{self.work_dir.rstrip('/')}/updates"

    def side(self, name: str) -> str:
        return f"{self.work_dir.rstrip('/')}/{name}"


def write_batch_once(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Writes ``df`` to ``{folder}/batch_id={batch_id}`` unless a complete copy is there. A
    folder left incomplete by a failed attempt of the same batch is replaced."""
    target = f"{folder.rstrip('/')}/batch_id={int(batch_id)}"
    spark = df.sparkSession
    if path_exists(spark, f"{target}/_SUCCESS"):
        return
    df.write.mode("overwrite").format(fmt).save(target)


def upsert_log_writer(paths: StreamPaths) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each micro-batch's changed rows to the log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, paths.updates, batch_id)

    return write


def latest_rows(spark: SparkSession, folder: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The current table of an upsert log: per key, the row of the highest batch. ``max_by``
    in a ``groupBy`` combines partially before the shuffle, so a key updated in every batch
    costs no more than one row per task."""
    log = spark.read.parquet(folder)
    values = [c for c in columns if c not in keys]
    packed = F.struct(*[F.col(f"`{c}`") for c in values])
    agg = log.groupBy(*keys).agg(F.max_by(packed, F.col("batch_id")).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.`{c}`").alias(c) for c in values])


def run_available(query: StreamingQuery) -> None:
    """Waits until a query started with ``availableNow`` has processed every available file,
    and re-raises its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


class KeyedUpsertLog:
    """A table kept current by merging batches of changed rows by key, in a folder of its own.

    Layout: ``inputs/{name}/batch_id=N`` holds the source rows each batch brought,
    ``updates/batch_id=N`` the rows the batch changed, and ``commits/batch_id=N`` marks a batch
    as applied. A batch whose commit marker exists is skipped, so rerunning it changes nothing,
    and a driver that stopped part way resumes at the first batch without a marker. Reads take,
    per key, the row of the highest committed batch (merge on read); each batch writes only
    the rows it changed.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/commits/batch_id={int(batch_id)}"

    def committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self._marker(batch_id)}/_SUCCESS")

    def _complete_batches(self, folder: str) -> list[int]:
        """Batch ids of ``folder`` whose ``batch_id=N`` subfolder is complete, from a listing of
        the folder (no data is read)."""
        p, fs = _fs_path(self.spark, folder)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("batch_id=") and fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def committed_batches(self) -> list[int]:
        return self._complete_batches(f"{self.path}/commits")

    def stage_input(self, name: str, df: DataFrame, batch_id: int) -> None:
        write_batch_once(df, f"{self.path}/inputs/{name}", batch_id)

    def inputs(self, name: str, up_to: int) -> DataFrame:
        """Source rows of ``name`` brought by batches up to ``up_to``, without the batch id."""
        rows = self.spark.read.parquet(f"{self.path}/inputs/{name}")
        return rows.where(F.col("batch_id") <= F.lit(int(up_to))).drop("batch_id")

    def batch_input(self, name: str, batch_id: int) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.path}/inputs/{name}")
        return rows.where(F.col("batch_id") == F.lit(int(batch_id))).drop("batch_id")

    def write_changes(self, df: DataFrame, batch_id: int) -> None:
        write_batch_once(df, f"{self.path}/updates", batch_id)

    def commit(self, batch_id: int) -> None:
        marker = self.spark.range(1).select(F.lit(int(batch_id)).alias("applied"))
        write_batch_once(marker, f"{self.path}/commits", batch_id)

    def has_rows(self) -> bool:
        return bool(self.committed_batches())

    def current(self, columns: Sequence[str]) -> DataFrame:
        """The merged table: per key, the row of the highest committed batch. Starts from the
        latest snapshot (see ``compact``) and adds the committed batches after it."""
        done = self.committed_batches()
        if not done:
            raise ValueError(f"no batch applied yet in {self.path}")
        snaps = [b for b in self._complete_batches(f"{self.path}/snapshots") if b in done]
        reader = self.spark.read.option("mergeSchema", "true")
        later = [b for b in done if not snaps or b > snaps[-1]]
        log = None
        if later:
            log = reader.parquet(f"{self.path}/updates").where(F.col("batch_id").isin(later))
        if snaps:
            snap = reader.parquet(f"{self.path}/snapshots/batch_id={snaps[-1]}").withColumn("batch_id", F.lit(snaps[-1]))
            log = snap if log is None else snap.unionByName(log, allowMissingColumns=True)
        values = [c for c in columns if c not in self.keys]
        packed = F.struct(*[F.col(f"`{c}`") for c in values])
        agg = log.groupBy(*self.keys).agg(F.max_by(packed, F.col("batch_id")).alias("_row"))
        return agg.select(*self.keys, *[F.col(f"_row.`{c}`").alias(c) for c in values])

    def compact(self, columns: Sequence[str]) -> None:
        """Writes the merged table as of the last committed batch as a snapshot, so later reads
        start from it instead of from every batch's changes. Safe to repeat."""
        done = self.committed_batches()
        if done:
            write_batch_once(self.current(columns), f"{self.path}/snapshots", done[-1])
