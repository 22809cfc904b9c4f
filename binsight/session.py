"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries, adaptive execution (runtime
# broadcast conversion, partition coalescing, skew-join splitting) and dynamic
# partition overwrite so a re-run replaces only the dates it writes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "binsight",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_session_defaults(spark)
    return spark


def ensure_session_defaults(spark: SparkSession) -> None:
    """Pin the settings results depend on (UTC, dynamic overwrite)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path set by the operator.
    Only when the session leaves it unset (local runs, tests) a private
    folder under the system temp directory is created and recorded.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        import tempfile
        root = tempfile.mkdtemp(prefix="binsight-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def path_exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    """Whether ``path`` exists (as a folder) on whichever file system it names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and (not folder or fs.getFileStatus(hadoop_path).isDirectory()))


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder for one run of ``job`` below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "jobs", job, run_id or uuid.uuid4().hex)


def ship_by_value(module) -> None:
    """Serialise ``module``'s functions by value for Python tasks.

    Arrow-batched Python tasks (``applyInPandas`` / ``mapInPandas``) unpickle
    their function on the executors. When the package is not installed there
    (no ``--py-files``), pickling the module by value makes the function and
    the helpers it calls travel with the task.
    """
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
