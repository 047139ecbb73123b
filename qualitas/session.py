"""Session helpers: where jobs keep their outputs, lineage cuts and small file-system tasks."""

from __future__ import annotations

import atexit
import contextlib
import hashlib
import tempfile
import uuid
from collections.abc import Iterator

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raise when the layout of saved jobs changes, so that older ones are not read.
OUTPUT_FORMAT = 2
# Scratch tables that this process made and has not removed yet.
_scratch: list[str] = []


def _setting(spark: SparkSession, name: str) -> str | None:
    return spark.sparkContext.getConf().get(name) or spark.conf.get(name, None)


def work_dir(spark: SparkSession) -> str:
    """The session's shared folder for intermediate tables.

    It lies under the cluster's ``spark.checkpoint.dir``.  Only a local
    session without that setting gets a scratch folder of its own.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = _setting(spark, "spark.checkpoint.dir")
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
            configured = tempfile.mkdtemp(prefix="qualitas-")
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """The folder of saved job outputs, the same in every session.

    Taken from ``spark.qualitas.outputDir``, else a subfolder of
    ``spark.checkpoint.dir``.  (Spark itself adds a new folder per session
    for checkpoints, which is why ``work_dir`` won't do here.)
    """
    chosen = _setting(spark, "spark.qualitas.outputDir")
    if chosen:
        return chosen.rstrip("/")
    configured = _setting(spark, "spark.checkpoint.dir")
    return f"{configured.rstrip('/')}/qualitas-jobs" if configured else work_dir(spark)


def _fingerprint(spark: SparkSession, path: str) -> str:
    """Changes whenever a file below ``path`` is added, removed or written again."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")))
    count, total = files.agg(F.count("file"), F.sum("file")).first()
    return f"{path}|{count}|{total}"


def input_digest(spark: SparkSession, *inputs: str, track_changes: bool = True) -> str:
    """A short name for the input files, or with ``track_changes`` off for their paths."""
    keys = [str(OUTPUT_FORMAT)] + [_fingerprint(spark, i) if track_changes else i for i in inputs]
    return hashlib.sha1("\x00".join(keys).encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, *inputs: str, track_changes: bool = True) -> str:
    """The folder for one job's outputs, found again by later sessions.

    With ``track_changes``, new or changed input files lead to a fresh
    folder, so a saved output always belongs to the present input.  Without
    it the folder depends on the job and the input paths only, for jobs that
    resume, merge or overwrite as data arrives.
    """
    return f"{output_dir(spark)}/{job}-{input_digest(spark, *inputs, track_changes=track_changes)}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a Parquet table in the shared work folder and read it back.

    The plan is computed once (``Dataset.checkpoint`` computes it twice:
    once to count, once to write), the read-back has exact size statistics,
    from which Spark decides whether to broadcast it, and lost executors
    re-read the files instead of recomputing the lineage.  The table is
    removed with its ``scratch_tables`` block, else when Python ends.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/tables/{uuid.uuid4().hex}"
    _scratch.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _remove_scratch(first: int = 0) -> None:
    """Remove this process's scratch tables from the ``first`` on."""
    jvm, session = SparkContext._jvm, SparkSession.getActiveSession()
    while len(_scratch) > first:
        path = _scratch.pop()
        if jvm is not None:
            settings = session.sparkContext._jsc.hadoopConfiguration() if session else jvm.org.apache.hadoop.conf.Configuration()
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(settings).delete(target, True)


@contextlib.contextmanager
def scratch_tables() -> Iterator[None]:
    """Remove the tables cut inside the block at its end; nothing may read them afterwards."""
    first = len(_scratch)
    try:
        yield
    finally:
        _remove_scratch(first)


@atexit.register
def _remove_all_scratch() -> None:
    # Spark's JVM may be gone by now, and the files with it or out of reach.
    with contextlib.suppress(Py4JError, OSError):
        _remove_scratch()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a marker file, over an existing one (used to commit a bundle)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def marker_size(spark: SparkSession, path: str) -> int | None:
    """Length of a marker file, or None if there is none."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).getLen() if fs.exists(jpath) else None


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())
