"""Session helpers: time zone and the shared folder for written state.

Jobs that land files, publish tables, checkpoint streams or cut lineage need a
folder that every executor can reach. That folder is the one the cluster names
in ``spark.checkpoint.dir``. Only a local session (tests, notebooks) gets a
private temporary folder when the setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; catalog times are zone-less UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on the
    context). A local-mode session without one gets a fresh temporary folder,
    which is then also used for RDD/DataFrame checkpoints. On a cluster the
    setting is required, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by the cluster; "
            "quakeframe writes job state and checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="quakeframe-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of ``job``."""
    root = shared_root(spark)
    path = f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared root and read it back.

    This cuts lineage like a checkpoint, computes the rows once, and lets Spark plan
    later joins with the table's real size.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself in the same run."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet rows stored at ``path``, or none before the first write; all other errors are raised."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
