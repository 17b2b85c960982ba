"""Where jobs put the tables they write.

Jobs that write intermediate or output tables without an explicit path put
them under the session's shared checkpoint folder (``spark.checkpoint.dir``),
which on a cluster names storage that every executor can reach.  Each run
takes a new sub-folder, so reruns never clobber one another and nothing has
to be deleted.

A local session without a checkpoint folder gets one in the system's
temporary folder; a cluster session without one is refused, because a
machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder "
            "(for example on HDFS or object storage) for this cluster session")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carlake-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


# Run folders handed out by this process; only these may be removed.
_HANDED_OUT: set[str] = set()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/carlake/{name}-{uuid.uuid4().hex[:12]}"
    _HANDED_OUT.add(path)
    return path


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that :func:`new_run_dir` handed out in this process.

    Any other path is refused, so data that a job did not create itself is
    never deleted.
    """
    if path not in _HANDED_OUT:
        raise ValueError(f"refusing to remove a folder this job did not create: {path}")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
    _HANDED_OUT.discard(path)
