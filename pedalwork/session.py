"""Session-level helpers: where tables live and where jobs may write scratch output.

Jobs that publish files (snapshots, curated datasets, streaming checkpoints) write under
the shared folder named by ``spark.checkpoint.dir``. On a cluster that setting must point
at storage every executor can reach; it is read from the session and never invented there.
Only a single-machine (``local``) session without the setting gets a fresh folder of its
own, which is then registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder that stores one ``<name>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table of a table folder, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory). A ``local``
    session without one gets a new folder, registered as its checkpoint directory; a
    cluster session without one is an error, because a machine-local folder would be
    invisible to other executors and lost with the machine.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            # Set on the session after start-up: make DataFrame.checkpoint use it too.
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (for example an "
            "HDFS or object-store folder) before running jobs that publish files"
        )
    local = tempfile.mkdtemp(prefix="pedalwork-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared directory for one run of one job."""
    return f"{shared_dir(spark)}/pedalwork/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to the new folder ``folder`` and return what was written.

    For loops that join their own results again and again: like a checkpoint this cuts the
    lineage, but size estimates start anew from the files. A checkpoint keeps the estimate of
    the plan behind it, which every join multiplies, until planning takes longer than the work.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, for tables and views created per run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (from the file system, without reading)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def configure_for_input(spark: SparkSession, total_bytes: int, partition_bytes: int = 128 << 20) -> int:
    """Size shuffles for an input of ``total_bytes``; return the shuffle partition count.

    Starts with about one shuffle partition per ``partition_bytes`` of input (never fewer
    than the cluster's cores) and lets adaptive execution coalesce small partitions and
    split skewed join partitions at run time, so partitions fit executor memory at any
    input size.
    """
    n = max(spark.sparkContext.defaultParallelism, -(-total_bytes // partition_bytes))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(partition_bytes))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(partition_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    return n
