"""Where jobs keep durable state: progress records, models, appended tables.

Every path is below the session's checkpoint directory, which on a cluster
must name a shared file system (HDFS, S3, ...). Only a local-mode session
without a checkpoint directory gets a scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder so that "
            "checkpoints and job state survive the loss of an executor"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinefold-"))
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's durable state: the same path in every session with this checkpoint folder.

    Spark keeps a session's own checkpoints in a new folder below the configured
    one, so job state lies beside that folder and not in it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "cinefold", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the job area, for one run's output."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_names(spark: SparkSession, path: str) -> list[str] | None:
    """Names of the entries directly in ``path``; None when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one call (overwriting), e.g. a pointer or marker."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that appears whole or not at all; fails if ``path`` exists."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        raise FileExistsError(path)
    hidden = f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}"
    write_text(spark, hidden, text)
    if not fs.rename(_fs(spark, hidden)[1], hpath):
        raise OSError(f"{path} could not be published")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def stored_bytes(spark: SparkSession, path: str) -> int:
    fs, hpath = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short token that changes when the data at ``path`` changes (size and modification time)."""
    import hashlib

    fs, hpath = _fs(spark, path)
    status = fs.getFileStatus(hpath)
    summary = fs.getContentSummary(hpath)
    token = f"{path}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}"
    return hashlib.md5(token.encode("utf-8")).hexdigest()[:12]
