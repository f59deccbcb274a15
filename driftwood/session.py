"""Session settings and the shared scratch location.

Jobs read times as UTC and write intermediate results under the folder the cluster
names in ``spark.checkpoint.dir``; a local folder is chosen only when that setting
is absent (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone so every date and hour is computed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if the cluster names none."""
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            configured = None
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # Spark appends a per-application folder; scratch data goes beside it.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError(f"{_CHECKPOINT_KEY} is not set; on a cluster it must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="driftwood-ckpt-")
    sc.setCheckpointDir(local)
    spark.conf.set(_CHECKPOINT_KEY, local)
    return local


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/driftwood/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system of a path, and the path as that system takes it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made, such as one of :func:`scratch_dir`."""
    system, folder = _file_system(spark, path)
    system.delete(folder, True)


def written_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` whose writing was completed."""
    system, folder = _file_system(spark, path)
    names = [f.getPath().getName() for f in system.listStatus(folder)] if system.exists(folder) else []
    return [n for n in names if system.exists(_file_system(spark, f"{path}/{n}/_SUCCESS")[1])]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return a plan that reads it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, keep_above: Sequence[str] = ()) -> DataFrame:
    """Spread rows over all cores when the input arrived in fewer partitions than that.

    An unsplittable input (one gzip file, one Parquet row group) is read by one task; CPU
    heavy per-row work after it (regular expressions, validation) would then run on one
    core. Inputs that already have enough splits are returned unchanged, so large inputs
    pay no extra shuffle.

    Filters are normally pushed below a repartition; a filter on a parsed field would then
    drag the parse back into the single reading task. Columns named in ``keep_above`` are
    passed through an expression Spark will not push a filter through, so work on them
    stays after the repartition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    moved = df.repartition(cores)
    barrier = F.spark_partition_id() >= 0
    return moved.select(*[F.when(barrier, F.col(c)).alias(c) if c in keep_above else F.col(c) for c in df.columns])
