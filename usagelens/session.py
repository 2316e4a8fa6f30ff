"""Session settings and the shared work area for written tables.

Jobs that write (snapshots, quarantines, exports, stream checkpoints) put their output under
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be shared storage
on a cluster; each run writes into a fresh sub-folder so no earlier output is ever replaced.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: wall-clock timestamps read the same everywhere, adaptive
# execution coalesces small shuffles and splits skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming de-duplication keeps every id seen; RocksDB holds that state on local disk
    # instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "usagelens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises ``ValueError`` when the session does not name one: a machine-local fallback would
    lose data when an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir must name a shared folder for written tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job`` in the work area."""
    return os.path.join(work_root(spark), "usagelens", job, uuid.uuid4().hex)


def input_identity(spark: SparkSession, *paths: str) -> str:
    """Path, size and modification time of each input, as one string.

    For a table stored as a folder, those of its oldest data file count: files that arrive later
    leave the identity as it is, so kept state goes on. Replacing a table under the same name
    changes it, so state of the old one is not reused for the new one.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        st = fs.getFileStatus(hp) if fs.exists(hp) else None
        if st and st.isDirectory():
            files = [f for f in fs.listStatus(hp)
                     if f.isFile() and f.getPath().getName()[0] not in "._"]
            oldest = min(files, key=lambda f: (f.getModificationTime(), f.getPath().getName()),
                         default=None)
            parts.append(fs.makeQualified(hp).toString())
            hp, st = (oldest.getPath(), oldest) if oldest else (hp, None)
        parts.append(f"{fs.makeQualified(hp).toString()}|"
                     f"{st.getLen() if st else -1}|{st.getModificationTime() if st else -1}")
    return "\n".join(parts)


# Version of the layout of kept state (stream checkpoints, appended segments). Changing what a
# stream keeps or writes changes this, so old state is never resumed by new code.
STATE_VERSION = "3"


def stable_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder a job keeps across runs over the same input files.

    Appending jobs and streams use it: a rerun finds the log segment or checkpoint an
    earlier run left and continues from it, rather than starting over.
    """
    key = f"{STATE_VERSION}\n{input_identity(spark, *inputs)}"
    digest = hashlib.sha256(key.encode()).hexdigest()
    return os.path.join(work_root(spark), "usagelens", job, digest[:20])


def finished_step(spark: SparkSession, home: str, name: str, result: DataFrame) -> DataFrame:
    """The stored result of one step of a job that may be stopped and started again.

    Writes ``result`` into a folder of its own below ``home`` and reads it back. A later run finds
    the finished table and doesn't compute it again. What a stopped run left has no success marker
    and is passed over; such folders are never removed here.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(home, name, "*", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    if found:
        path = min(f.getPath().getParent().toString() for f in found)
    else:
        path = os.path.join(home, name, uuid.uuid4().hex)
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
