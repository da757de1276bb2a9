"""Where jobs keep the tables, checkpoints and stream progress they create.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so that any executor can read it and it survives the loss of
an executor. Only a local session without that setting gets a private temporary
folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="kelpie-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_area(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root for one job's outputs."""
    return f"{shared_root(spark)}/kelpie/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    Used between the steps of an iterative job so that each step's plan stays short and a
    lost executor never forces recomputation from the first step.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself wrote earlier in the same run (an
    intermediate result). Never call it on a path that came from a caller or the data."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)
