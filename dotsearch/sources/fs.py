"""Small file-system helpers over the Hadoop FileSystem API.

Markers and pointers are tiny files created through Hadoop's FileSystem so the
same code works on local disk, HDFS or an object store that Spark can reach.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Create a small UTF-8 file; fails if it exists unless ``overwrite``.

    The text is written under a hidden name and renamed, so a reader sees the
    whole file or none, also after a crash.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        if not overwrite:
            raise FileExistsError(path)
        fs.delete(p, False)
    hidden = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(hidden, p):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(n for s in fs.listStatus(p) if not (n := str(s.getPath().getName())).startswith("."))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


#: Folders that this program has begun to write; no others are ever removed.
_OWN_FOLDERS: set[str] = set()


def new_folder(parent: str) -> str:
    """The path of a folder to write below ``parent``, named by time so that later ones sort last."""
    path = f"{parent.rstrip('/')}/{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
    _OWN_FOLDERS.add(path)
    return path


def remove_own(spark: SparkSession, path: str) -> bool:
    """Delete a folder that ``new_folder`` named in this program; leave any other and return False."""
    if path not in _OWN_FOLDERS:
        return False
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.delete(p, True))


def shared_work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    Jobs that must cut lineage or persist intermediate tables write below it.
    On a cluster it must be set to storage every executor reaches, and this
    fails if it is not; only a local-mode session (one machine) falls back to
    a fresh scratch folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dotsearch-local-ckpt-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "and intermediate tables"
        )
    return str(root).rstrip("/")


def checkpointed(df):
    """``df`` checkpointed (eagerly) into the shared checkpoint folder, cutting its lineage."""
    shared_work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work root."""
    return f"{shared_work_root(spark)}/dotsearch/{job}/{uuid.uuid4().hex}"
