"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickflow.sources.folders import Folder, create_append_writer

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Where that is unset, a local session gets a temporary folder that goes when Python exits.
    A cluster has no safe default, so there the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = _get_temporary_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def _get_temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tickflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    parent = _scoped_folder.get() or get_shared_folder(spark)
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch paths that this thread allocated inside the ``with`` block.

    DataFrames built in the block may read from those paths, so consume them before it exits.
    """
    with Folder(spark, get_shared_folder(spark)).temporary_subfolder() as folder:
        token = _scoped_folder.set(folder.path)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to Parquet in the shared folder and reading them back.

    This truncates the lineage and, unlike a checkpoint, gives downstream joins accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    create_append_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
