"""Parquet tables addressed by folder, and ad hoc SQL over them.

Tables are plain Parquet folders rather than catalog entries, so a job runs the
same on any cluster whatever metastore it has.  Output folders live under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only a session on a
single machine may leave that unset; its warehouse folder is used then.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a project table with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def shared_root(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder for job outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None) or _own_folder(spark)
    return "/".join([root.rstrip("/"), "tillroll", *parts])


def _own_folder(spark: SparkSession) -> str:
    """The warehouse folder, if one machine runs everything and so shares its folders."""
    if re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        return spark.conf.get("spark.sql.warehouse.dir")
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def input_key(path: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_root(spark: SparkSession, job: str, source_dir: str) -> str:
    """Output folder of ``job`` run over the tables in ``source_dir``.

    The folder is keyed by the input folder and the library version, so a
    release that changes a job's output never resumes from another release's
    checkpoints, ledgers or tables.
    """
    from tillroll import __version__

    return shared_root(spark, job, f"{input_key(source_dir)}-v{__version__}")


def new_version(folder: str) -> str:
    """A fresh subfolder of ``folder`` for one write; names sort by creation time.

    Writes never replace or delete what a folder holds: each write goes to a
    new version, and readers take the latest complete one
    (:func:`latest_version`).  Old versions stay until the owner of the folder
    removes them.
    """
    return f"{folder.rstrip('/')}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def read_current(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The latest complete version of a versioned table folder."""
    current = latest_version(spark, folder)
    if current is None:
        raise FileNotFoundError(f"no complete version under {folder}")
    return spark.read.format(fmt).load(current)


def load_table(df: DataFrame, folder: str) -> DataFrame:
    """Store ``df`` as the new current version of the table at ``folder``; return its row count.

    The count is read back from the written files, so it reports what the
    table holds rather than what the plan produced.
    """
    path = new_version(folder)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))


def create_table_as(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at ``path`` only when no complete version is there yet; return the table.

    What a stopped write left behind doesn't count.
    """
    if latest_version(df.sparkSession, path) is None:
        df.write.parquet(new_version(path))
    return read_current(df.sparkSession, path)


def create_table(
    spark: SparkSession, folder: str, schema: StructType | str, rows: Iterable = ()
) -> DataFrame:
    """Create a typed table seeded from literal rows as the new current version at ``folder``."""
    df = spark.createDataFrame(list(rows), schema)
    path = new_version(folder)
    df.write.parquet(path)
    return spark.read.parquet(path)


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL whose ``{name}`` placeholders refer to the given DataFrames.

    The DataFrames are bound for this statement only, so no temporary view is
    left in the session catalog.
    """
    return spark.sql(query, **tables)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, set from its configuration if needed.

    ``DataFrame.checkpoint()`` writes to the SparkContext's checkpoint folder.
    The cluster names it in ``spark.checkpoint.dir``; a cluster that doesn't is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark, "_checkpoints")
    sc.setCheckpointDir(folder)
    return folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def subfolders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """What follows ``prefix`` in the names of a folder's subfolders, in order of name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(name.removeprefix(prefix) for name in names if name.startswith(prefix))


def append_rows_once(rows: DataFrame, folder: str) -> None:
    """Add those of ``rows`` to the table at ``folder`` that it doesn't hold yet, each once.

    Rows are compared on all columns, null equal to null.  The new ones become a part
    of their own beside the earlier parts.  A part counts once it is complete, so a
    stopped run can be repeated.
    """
    spark = rows.sparkSession
    held = complete_versions(spark, folder)
    new = rows.subtract(spark.read.parquet(*held)) if held else rows.distinct()
    new.write.parquet(new_version(folder))


def read_parts(spark: SparkSession, folder: str) -> DataFrame:
    """All complete parts of a table that :func:`append_rows_once` fills."""
    return spark.read.parquet(*complete_versions(spark, folder))


def complete_versions(spark: SparkSession, folder: str, prefix: str = "v=") -> list[str]:
    """The complete ``<prefix>...`` subfolders of ``folder``, in order of name."""
    paths = [f"{folder.rstrip('/')}/{prefix}{name}" for name in subfolders(spark, folder, prefix)]
    return [path for path in paths if path_exists(spark, f"{path}/_SUCCESS")]


def latest_version(spark: SparkSession, folder: str, prefix: str = "v=") -> str | None:
    """The complete ``<prefix>...`` subfolder of ``folder`` whose name sorts last.

    A version counts once its ``_SUCCESS`` marker exists, so a write that
    stopped half way is never read.
    """
    for name in reversed(subfolders(spark, folder, prefix)):
        path = f"{folder.rstrip('/')}/{prefix}{name}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def claim(spark: SparkSession, path: str, owner: str) -> str:
    """Write ``owner`` to a new file at ``path`` unless there is one; return the name it holds.

    Of several that try, whenever they do, all get the name of the first.  The file appears
    whole or not at all, as a link on local and network disks and by a rename elsewhere.
    That needs a file system that never renames onto an existing file, such as HDFS.
    """
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    target, own = hadoop.Path(path), hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = target.getFileSystem(conf)
    if not fs.exists(target):
        stream = fs.create(own)
        stream.write(owner.encode("utf-8"))
        stream.close()
        try:
            if fs.getUri().getScheme() == "file":
                os.link(own.toUri().getPath(), target.toUri().getPath())
            else:
                options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
                hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(own, target, options)
        except (FileExistsError, Py4JJavaError):
            if not fs.exists(target):
                raise
        fs.delete(own, False)
    return claimed_by(spark, path)


def claimed_by(spark: SparkSession, path: str) -> str | None:
    """The name in the file that :func:`claim` wrote, or None if there is none."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def claimed_names(spark: SparkSession, folder: str) -> list[str]:
    """The names claimed in ``folder`` under the numbers 1, 2, 3 and so on, in this order."""
    names: list[str] = []
    while name := claimed_by(spark, f"{folder}/{len(names) + 1}"):
        names.append(name)
    return names


def run_concurrently(actions: list) -> list:
    """Run independent Spark actions (zero-argument callables) as concurrent jobs.

    Each action is submitted from its own driver thread, so the scheduler can
    run their stages side by side instead of one job after another.  Results
    come back in order; the first failure is raised.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
