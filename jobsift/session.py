"""Session settings and the shared work folder for saved state.

Jobs that keep state between runs (fitted encoders, fold models, streaming
checkpoints, written reports) put it under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be shared storage,
so the setting is read from the session and never invented there. Only a
local session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "jobsift",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on (UTC time, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for saved state: the session's checkpoint folder.

    A local session without one gets a new private folder, set as its
    checkpoint folder so later calls agree. A cluster session without one is
    an error, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        app = sc.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="jobsift-")
        root = _LOCAL_ROOTS[app]
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file that marks a multi-part save as complete."""
    fs, hpath = _hadoop_path(spark, path)
    fs.create(hpath, True).close()


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short digest of the inputs' paths, sizes and modification times.

    Saved state derived from an input is kept under this digest, so changed
    input never meets state fitted on older data.
    """
    digest = hashlib.sha1()
    for path in paths:
        fs, hpath = _hadoop_path(spark, path)
        it = fs.listFiles(hpath, True)
        entries = []
        while it.hasNext():
            status = it.next()
            entries.append((str(status.getPath().toString()), status.getLen(),
                            status.getModificationTime()))
        for entry in sorted(entries):
            digest.update(repr(entry).encode())
    return digest.hexdigest()[:16]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path``."""
    fs, hpath = _hadoop_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def new_run(base: str) -> str:
    """A new, not yet existing folder for one run's output under ``base``.

    Runs are never overwritten or removed: each run writes its own folder,
    named so that later runs sort after earlier ones.
    """
    now = time.time_ns()
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime(now // 10**9)) + f"{now % 10**9:09d}"
    return f"{base.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def child_dirs(spark: SparkSession, base: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``base`` starting with ``prefix``, sorted."""
    fs, hpath = _hadoop_path(spark, base)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def latest_run(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> str | None:
    """The newest run folder under ``base`` that holds ``marker`` (complete)."""
    for name in reversed(child_dirs(spark, base, "run-")):
        path = f"{base.rstrip('/')}/{name}"
        if path_exists(spark, f"{path}/{marker}"):
            return path
    return None
