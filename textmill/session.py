"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "textmill",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off.

    On a cluster pass ``master=None`` and let ``spark-submit`` decide; the
    checkpoint folder must then be named by the cluster in
    ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Keeps stream state on disk: de-duplication remembers every record.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and job outputs.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or one
    set with ``setCheckpointDir``). A job that needs it fails when none is
    configured on a cluster rather than falling back to a machine-local
    folder; a local-mode session without one gets a temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session may use a local folder; a cluster may not.
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="textmill-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder that "
            "every executor can reach")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/textmill-{purpose}-{uuid.uuid4().hex[:12]}"


def remove_made(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller got from ``fresh_dir`` and wrote in this run."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query inside as soon as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders in ``parent`` whose write has finished."""
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(parent)
    fs = folder.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    paths = [status.getPath() for status in fs.listStatus(folder)]
    return [p.getName() for p in paths if fs.exists(sc._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable; fails if no folder is named."""
    work_root(spark)


_SHIPPED: set[int] = set()


def ship_library(spark: SparkSession) -> None:
    """Make ``textmill`` importable in Python workers (once per context).

    Jobs that run Python inside tasks (``mapInArrow``) pickle functions by
    module reference, so the executors need the package. It is zipped in
    memory, written into the shared work folder and distributed with
    ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import io
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    target = f"{work_root(spark)}/textmill-library-{uuid.uuid4().hex[:12]}.zip"
    jvm = sc._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(target)
    stream = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).create(hadoop_path, False)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)
