"""Where the warehouse keeps its tables, and how it replaces them.

Every full refresh writes a new version directory under the table's folder.
Spark's commit protocol writes ``_SUCCESS`` only when the whole job commits,
and readers take the newest version that has it. A load that fails half way
therefore leaves the previous contents current, and a rerun never appends.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOTS: dict[str, str] = {}


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for materialised tables: the session's checkpoint directory.

    Reads ``spark.checkpoint.dir`` (or the directory set on the SparkContext).
    Only in local mode, when neither is set, does it create a temporary
    folder and set it as the checkpoint directory; a cluster must name a
    shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="ridgeline-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under :func:`scratch_root` for one run of a job."""
    return f"{scratch_root(spark)}/{label}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem of ``path`` and the path itself, as the cluster sees them."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def file_versions(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Path, size and change time of every file under ``path``, which tell whether a table has changed."""
    fs, p = hadoop_fs(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


class TableStore:
    """A folder of full-refresh tables: ``<root>/<name>/<version>/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_version(self, name: str, not_after: str | None = None) -> str | None:
        """Path of the newest committed version of ``name``, or None.

        ``not_after`` is another table's version; later ones are then passed over.
        """
        fs, p = hadoop_fs(self.spark, self.table_dir(name))
        if not fs.exists(p):
            return None
        versions = sorted(
            (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()),
            reverse=True,
        )
        latest = not_after.rsplit("/", 1)[-1] if not_after else None
        for v in versions:
            if latest and v > latest:
                continue
            path = f"{self.table_dir(name)}/{v}"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def read(self, name: str, not_after: str | None = None) -> DataFrame:
        path = self.current_version(name, not_after)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def remove_version(self, path: str) -> None:
        """Delete a version folder that the calling run wrote itself and has since replaced."""
        fs, p = hadoop_fs(self.spark, path)
        fs.delete(p, True)

    def full_refresh(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> int:
        """Replace ``name`` with ``df``; returns the rows written.

        The row count is gathered while writing (``observe``), not by a second pass.
        """
        version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        obs = Observation(f"rows_{name}_{version}")
        writer = (
            df.observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.mode("errorifexists")
            # Smaller files than the default codec, so every later scan reads less.
            .option("compression", "zstd")
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_dir(name)}/{version}")
        return int(obs.get["rows"])
