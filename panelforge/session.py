"""Spark session set-up and the shared working folder."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

# Bytes of input files for each task of a step that holds many rows in memory.
INPUT_BYTES_PER_TASK = 8 << 20

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "panelforge",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on and UTC as the session time zone.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir`` when given; on a
    cluster it must name a shared folder that every executor can reach.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from the running session: ``spark.checkpoint.dir`` or the context's
    checkpoint folder.  Jobs that write intermediate tables need one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the work root for one run's output."""
    return f"{work_root(spark)}/panelforge/{purpose}-{uuid.uuid4().hex[:12]}"


def input_bytes(frame: DataFrame) -> int:
    """Size of the files that ``frame`` is read from."""
    context = frame.sparkSession.sparkContext
    conf, jvm = context._jsc.hadoopConfiguration(), context._jvm
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)) for f in frame.inputFiles()]
    return sum(p.getFileSystem(conf).getFileStatus(p).getLen() for p in paths)


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Rows by ``keys`` over four times the usual shuffle partitions, and more for a large input.

    For sorts and windows that take many times the memory of the bytes shuffled,
    by which adaptive execution would merge partitions.  It leaves these as they are.
    Their number grows with the files read, so a task's memory doesn't.
    """
    usual = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(max(4 * usual, math.ceil(input_bytes(frame) / INPUT_BYTES_PER_TASK)), *keys)


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` under the work root and read it back.

    What follows starts from shared files: it may read the frame several times
    at little cost, and a lost executor does not make the earlier steps run again.
    """
    path = fresh_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
