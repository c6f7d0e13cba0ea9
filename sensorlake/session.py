"""Session settings and the shared folder that jobs write to.

Jobs that write tables, stream checkpoints or cut lineage put them under
the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach. Only a local-mode session without that setting gets a
fresh folder of its own; a cluster session without it is an error, because
a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Settings a deployment should start from: AQE re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions;
# scans split files at 128 MB and shuffles aim at 128 MB per partition, so
# a task's input stays well inside executor memory and spills rarely.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

TARGET_PARTITION_BYTES = 128 << 20


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES, minimum: int = 200) -> int:
    """Initial shuffle partition count for an input of ``input_bytes``.

    About one partition per ``target_bytes`` of input, never fewer than
    ``minimum``; AQE then coalesces partitions that turn out small. At
    100 TB of readings this gives about 800,000 partitions.
    """
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))


def build_session(
    master: str = "local[*]", app_name: str = "sensorlake", input_bytes: int | None = None, **conf: str
) -> SparkSession:
    """A session with the recommended settings, overridden by ``conf``.

    With ``input_bytes`` (the size of the largest table a job reads), the
    shuffle partition count is sized to it.
    """
    settings = dict(RECOMMENDED_CONF)
    if input_bytes is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes))
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**settings, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is local and unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster before running jobs that write")
    folder = tempfile.mkdtemp(prefix="sensorlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the shared folder for one run of a job."""
    return os.path.join(checkpoint_dir(spark), "sensorlake", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and return it as read back.

    What follows starts from the files: several uses agree with each other,
    and a lost executor costs only its own tasks.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(T.StructType([T.StructField(f.name, f.dataType) for f in df.schema])).parquet(path)
