"""Session settings and the shared output folder.

Jobs that write tables or cut lineage use one shared folder. It is taken from
``spark.loupe.outputDir`` when set, else from the session's checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), else from the
session's warehouse folder (``spark.sql.warehouse.dir``), where Spark keeps
managed tables. On a cluster each of these names shared storage; the library
never invents a local folder of its own.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.loupe.outputDir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names, or None."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables."""
    value = spark.conf.get(OUTPUT_DIR_KEY, None)
    if value:
        return value.rstrip("/")
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/loupe"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed and kept in the checkpoint folder, so later steps survive lost executors.

    A session without such a folder gets one under the root of written tables.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession) or f"{output_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()


class TableStore:
    """Writes named tables under one folder and reads them back.

    Writing replaces the table as a whole (Spark's commit protocol makes the
    replacement atomic per job), so rerunning a job after a stop yields the
    same table with every row once. Reading the written table back also cuts
    the lineage of long plans.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or output_root(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self, df: DataFrame, name: str, partition_by: list[str] | None = None, options: dict[str, str] | None = None,
    ) -> DataFrame:
        writer = df.write.mode("overwrite").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name) + "/_SUCCESS")
        return p.getFileSystem(conf).exists(p)


class PublishedTables(TableStore):
    """Result tables that readers find by name, each complete and current.

    Every write makes a version in a folder of its own and then adds a numbered
    note that names it; the highest note counts. A run that stops halfway leaves
    no note, so readers keep the former version, and a DataFrame that was read
    before stays valid. Former versions are kept until their owner removes them.
    """

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> DataFrame:
        version = f"{name}/versions/{uuid.uuid4().hex}"
        # The version's own files are read, not the name: another run may publish at the same time.
        table = TableStore(self.spark, self.root)
        written = table.write(df, version, partition_by, options)
        number = max(self._notes(name), default=0) + 1
        while not self._add_note(name, number, version):
            number += 1
        return written

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(self.current(name)))

    def exists(self, name: str) -> bool:
        return bool(self._notes(name))

    def current(self, name: str) -> str:
        """Path of the current version below the root."""
        notes = self._notes(name)
        if not notes:
            raise FileNotFoundError(f"no table {name} has been published under {self.root}")
        lines = self.spark.read.text(self.path(f"{name}/current/{max(notes):012d}"))
        return lines.first()[0]

    def _hadoop(self, path: str):
        jvm, context = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc
        p = jvm.org.apache.hadoop.fs.Path(self.path(path))
        return p.getFileSystem(context.hadoopConfiguration()), p

    def _notes(self, name: str) -> list[int]:
        fs, folder = self._hadoop(f"{name}/current")
        return [int(f.getPath().getName()) for f in fs.listStatus(folder)] if fs.exists(folder) else []

    def _add_note(self, name: str, number: int, version: str) -> bool:
        """Writes the note in one step, unless another run has taken the number."""
        fs, target = self._hadoop(f"{name}/current/{number:012d}")
        if fs.exists(target):
            return False
        _, draft = self._hadoop(f"{version}.note")
        stream = fs.create(draft, True)
        stream.write(bytearray(version.encode()))
        stream.close()
        fs.mkdirs(target.getParent())
        return fs.rename(draft, target)


def source_key(data_dir: str) -> str:
    """Short stable key of an input folder, to keep per-input state apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def store(spark: SparkSession, sub: str | None = None) -> TableStore:
    """A table store under the output root, optionally in a sub-folder."""
    root = output_root(spark)
    return TableStore(spark, f"{root}/{sub}" if sub else root)


def results(spark: SparkSession, sub: str) -> PublishedTables:
    """The published tables of one kind of job, in a folder with a fixed name."""
    return PublishedTables(spark, f"{output_root(spark)}/{sub}")


def scratch(spark: SparkSession, sub: str) -> TableStore:
    """A fresh folder for the intermediate tables of one call.

    Intermediate tables cut the lineage of multi-pass fits. Each call gets its
    own folder, so a later call never replaces files that an earlier, still
    unread result depends on.
    """
    return TableStore(spark, f"{output_root(spark)}/scratch/{sub}/{uuid.uuid4().hex}")
