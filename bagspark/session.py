"""Session helpers: the shared work folder and Hadoop file-system access.

Jobs that must write (stores, split files, predictions) put their output under the folder
the cluster names in ``spark.checkpoint.dir``. That folder is shared by every executor, so
written tables survive the loss of an executor and can be read back to cut lineage.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    On a local master, where every task runs on this machine, a fresh folder is made and
    registered when the setting is absent. On a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="bagspark-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/bagspark/{job}/{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_nonempty_dataset(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder written by a finished Spark job."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def materialize(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Used to cut long lineages (training loops, multi-stage pipelines) so that a lost
    executor recomputes from the written table, not from the start.
    """
    path = run_dir(spark, job)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def task_slots(spark: SparkSession) -> int:
    """How many tasks the cluster runs at the same time, or fewer if it doesn't say."""
    sc = spark.sparkContext
    conf, cores = sc.getConf(), sc.defaultParallelism
    if conf.contains("spark.default.parallelism"):  # then it says nothing of the cluster
        executors = len(sc._jsc.sc().statusTracker().getExecutorInfos()) - 1
        cores = max(executors, 1) * int(conf.get("spark.executor.cores", "1"))
    return max(1, cores // int(conf.get("spark.task.cpus", "1")))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``bagspark`` importable in Python workers, once per application.

    Arrow kernels are pickled by reference to their module, so executors must be able
    to import the package. It is zipped from the driver's copy and added with
    ``addPyFile``, which distributes it to every executor through Spark itself.
    """
    import os
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import bagspark

    pkg = Path(bagspark.__file__).parent
    folder = tempfile.mkdtemp(prefix="bagspark-code-")
    target = os.path.join(folder, "bagspark.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in pkg.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, Path("bagspark") / path.relative_to(pkg))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def side_by_side(spark: SparkSession, work: Callable[[Item], Result], items: Sequence[Item]) -> list[Result]:
    """What ``work`` gives for each of a few items, whose Spark jobs run at the same time.

    Small jobs that follow each other leave most of a cluster idle.
    """
    ship_package(spark)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(work), item) for item in items]
    return [r.result() for r in running]


def write_text(spark: SparkSession, path: str, text: str) -> str:
    """Write a small text file (parameters, histories) to any Hadoop file system."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return path
