"""Where jobs write, and how they publish what they wrote.

Jobs write under a *workspace*: a folder on the cluster's shared file
system.  By default it is a ``donorcast`` folder inside the session's
checkpoint directory (``spark.checkpoint.dir``), which every executor can
reach.  Only a local-mode session without a checkpoint directory gets a
fresh temporary folder, since on a single machine that folder is shared.

Published tables are versioned: each write goes to a new, time-stamped
``v-...`` folder, and readers take the newest folder whose write has
committed (Spark's ``_SUCCESS`` marker).  Readers therefore see either the
old or the new version, never a half-written one, and rebuilding never
deletes earlier versions; retention is left to the operator.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; set one only for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a shared folder to write to"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="donorcast-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def workspace(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A folder for ``job``; jobs over different inputs get different folders."""
    base = checkpoint_root(spark)
    tag = hashlib.sha1((source or "").encode()).hexdigest()[:12] if source else "default"
    return f"{base}/donorcast/{job}/{tag}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath) if st.isDirectory())


_last_stamp = 0


def new_version(base: str) -> str:
    """A folder name that sorts after all earlier ones of this process."""
    global _last_stamp
    _last_stamp = max(time.time_ns(), _last_stamp + 1)
    seconds, rest = divmod(_last_stamp, 10**9)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(seconds))
    return f"{base}/v-{stamp}.{rest:09d}-{uuid.uuid4().hex[:8]}"


def publish_parquet(
    df: DataFrame, base: str, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as a new version folder under ``base``.

    The version becomes visible to ``read_published`` only once Spark's
    commit has written its ``_SUCCESS`` marker, so a failed or running
    write is never read.
    """
    path = new_version(base)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest committed version folder under ``base``, if any."""
    for name in reversed(list_dirs(spark, base)):
        if name.startswith("v-") and exists(spark, f"{base}/{name}/_SUCCESS"):
            return f"{base}/{name}"
    return None


def read_published(spark: SparkSession, base: str) -> DataFrame:
    path = latest_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"nothing published under {base}")
    return spark.read.parquet(path)


def matching_paths(spark: SparkSession, pattern: str) -> list:
    """Files and folders that match a path pattern."""
    fs, jpath, _ = _fs(spark, pattern)
    return list(fs.globStatus(jpath) or [])


def stored_bytes(spark: SparkSession, pattern: str) -> int:
    """The size of all files that match a path pattern, those in folders included."""
    total = 0
    for top in matching_paths(spark, pattern):
        fs, jpath, _ = _fs(spark, top.getPath().toString())
        total += fs.getContentSummary(jpath).getLength()
    return total


def source_fingerprint(spark: SparkSession, folder: str, names: list[str]) -> str:
    """A digest of the input files (paths, sizes, modification times).

    A table ``acts`` is every file or folder named ``acts*.parquet``; folders
    count with all files inside them.  Jobs that keep intermediate results key
    them by this digest, so changed inputs never reuse stale results.
    """
    parts = []
    for name in names:
        for top in matching_paths(spark, f"{folder.rstrip('/')}/{name}*.parquet"):
            fs, jpath, _ = _fs(spark, top.getPath().toString())
            files = fs.listFiles(jpath, True)
            while files.hasNext():
                st = files.next()
                parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]


def input_workspace(spark: SparkSession, job: str, folder: str, names: list[str]) -> str:
    """A folder for a job that keeps state, one for each state of its input tables."""
    return workspace(spark, f"{job}_changes", f"{folder}|{source_fingerprint(spark, folder, names)}")
