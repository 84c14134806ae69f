"""Committed stage outputs: write once, reuse on rerun, never delete.

A stage writes its Parquet output into a fresh attempt folder under its
stage folder. Spark's file committer drops a ``_SUCCESS`` marker only when
every task of the write has committed, so an attempt with the marker is
complete and an attempt without it (a stopped or failed run) is ignored.
A rerun reads the newest committed attempt instead of rebuilding. Nothing is
ever removed: stale attempts stay for inspection and for readers that still
hold them.

The store lives in the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor and every later run sees it.
File-system calls go through Hadoop's ``FileSystem`` so that the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"

# Part of every fingerprint: raise it when a stage's rows change for the same input, so that
# stages stored by earlier code are not reused.
STAGES_VERSION = 2


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _jvm_path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_jvm_path(spark, path)))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs = _fs(spark, path)
    p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs = _fs(spark, path)
    out = fs.create(_jvm_path(spark, path), False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs = _fs(spark, path)
    stream = fs.open(_jvm_path(spark, path))
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


# Optional session setting that places the stage store somewhere else.
STORE_ROOT_CONF = "spark.tillroll.storeRoot"


def store_root(spark: SparkSession) -> str:
    """Shared folder for stored stages.

    ``spark.tillroll.storeRoot`` when set, else ``<spark.checkpoint.dir>/tillroll``.
    """
    explicit = spark.conf.get(STORE_ROOT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder for stored stages: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/") + "/tillroll"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at ``spark.checkpoint.dir`` if not yet set."""
    if spark.sparkContext.getCheckpointDir():
        return
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set")
    spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")


def input_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path``, however deep, with its size and modification time."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", "length", "modificationTime"))


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Short hash of the input files' locations, sizes and modification times.

    Stages built from the same input files share a fingerprint, so a rerun
    finds them; a new, changed or replaced file, in any subfolder, gives a new
    fingerprint and a rebuild.
    """
    parts = [f"stages {STAGES_VERSION}"]
    for path in paths:
        fs = _fs(spark, path)
        p = _jvm_path(spark, path)
        status = fs.getFileStatus(p)
        qualified = str(fs.makeQualified(p).toString())
        if status.isDirectory():
            files = input_files(spark, path).agg(
                F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
            parts.append(f"{qualified}|{files[0]}|{files[1]}")
        else:
            parts.append(f"{qualified}|{status.getLen()}|1|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()[:16]


def committed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """Newest attempt folder of ``stage_dir`` that carries a commit marker."""
    for name in reversed(list_children(spark, stage_dir)):
        if name.startswith("attempt=") and exists(spark, f"{stage_dir}/{name}/{SUCCESS}"):
            return f"{stage_dir}/{name}"
    return None


def new_attempt_dir(stage_dir: str, tag: str | None = None) -> str:
    """A fresh attempt folder whose name sorts after every earlier attempt.

    ``tag`` (letters, digits, ``.``, ``_`` and ``-``) ends the folder name;
    versioned tables use it to record which batch produced a version.
    """
    suffix = tag if tag else uuid.uuid4().hex[:8]
    return f"{stage_dir}/attempt={time.time_ns():020d}-{suffix}"


def committed_tags(spark: SparkSession, table_dir: str) -> set[str]:
    """Tags of every committed version of a versioned table."""
    tags = set()
    for name in list_children(spark, table_dir):
        if name.startswith("attempt=") and exists(spark, f"{table_dir}/{name}/{SUCCESS}"):
            tags.add(name.split("-", 1)[1])
    return tags


def batch_done(spark: SparkSession, table_dir: str, batch_id: str) -> bool:
    """True when a committed version of the table was produced by ``batch_id``.

    The version folder and its commit marker are the only record, so a
    batch is either fully applied or not applied at all.
    """
    return batch_id in committed_tags(spark, table_dir)


def commit_version(spark: SparkSession, table_dir: str, df: DataFrame,
                   batch_id: str | None = None,
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the table's next committed version and return its folder."""
    target = new_attempt_dir(table_dir, batch_id)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Newest committed version of a versioned table, or None when it has none."""
    done = committed_attempt(spark, table_dir)
    return spark.read.parquet(done) if done else None


# ---------------------------------------------------------------- part tables
#
# A part table is a set of Parquet folders ("parts"), each written once and
# never changed, plus versions that list the parts they consist of. Appending
# adds a part; changing some rows rewrites only the parts that hold them.
# A version is a folder holding a manifest and a commit marker.

MANIFEST = "parts.txt"


def current_parts(spark: SparkSession, table_dir: str) -> list[str] | None:
    """Part folders of the newest committed version, or None for a new table."""
    done = committed_attempt(spark, f"{table_dir}/versions")
    if done is None:
        return None
    text = read_text(spark, f"{done}/{MANIFEST}")
    return [line for line in text.splitlines() if line]


def commit_parts(spark: SparkSession, table_dir: str, parts: list[str], batch_id: str) -> None:
    """Commit a version made of ``parts``, tagged with ``batch_id``."""
    version = new_attempt_dir(f"{table_dir}/versions", batch_id)
    write_text(spark, f"{version}/{MANIFEST}", "\n".join(parts) + "\n")
    write_text(spark, f"{version}/{SUCCESS}", "")


def current_keyed_parts(spark: SparkSession, table_dir: str) -> dict[str, str] | None:
    """Key -> part folder of the newest committed version of a keyed part table."""
    parts = current_parts(spark, table_dir)
    if parts is None:
        return None
    return dict(line.split("\t", 1) for line in parts)


def commit_keyed_parts(spark: SparkSession, table_dir: str, parts: dict[str, str],
                       batch_id: str) -> None:
    """Commit a version of a keyed part table: one part folder per key."""
    commit_parts(spark, table_dir, [f"{k}\t{v}" for k, v in sorted(parts.items())], batch_id)


def read_parts(spark: SparkSession, parts: list[str], schema) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)


def materialize(
    spark: SparkSession,
    stage_dir: str,
    build: Callable[[], DataFrame],
    partition_by: list[str] | None = None,
    view_name: str | None = None,
) -> DataFrame:
    """Return the committed output of a stage, building and committing it if absent.

    ``build`` is called only when no committed attempt exists. The write
    goes to a new attempt folder, so a stopped run never leaves a half
    written dataset that looks complete. With ``view_name`` the stage is
    also registered as a temporary view for ``spark.sql``.
    """
    done = committed_attempt(spark, stage_dir)
    if done is None:
        target = new_attempt_dir(stage_dir)
        writer = build().write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        done = target
    stage = spark.read.parquet(done)
    if view_name:
        stage.createOrReplaceTempView(view_name)
    return stage
