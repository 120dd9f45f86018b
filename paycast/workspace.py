"""Where jobs keep what they write: models, cards, reports, sink output.

Everything goes under the shared folder that the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent on a local master
(tests, a laptop) does paycast pick a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only when unset on a local master."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="paycast-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder path under the checkpoint root; the caller's writes create it."""
    return "/".join([checkpoint_root(spark), "paycast", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path for one run of a job."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Short digest of an input's location, size, number of files and time of change, in any store Spark reads.

    Used to key stored models by the data they were trained on.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    held = store.getContentSummary(place)
    seen = [path, held.getLength(), held.getFileCount(), store.getFileStatus(place).getModificationTime()]
    return hashlib.sha256(repr(seen).encode()).hexdigest()[:16]
