"""Helpers for materializing intermediate results in shared cluster storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from watchtally.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_WORK_FOLDER: ContextVar[str | None] = ContextVar("work_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="watchtally-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    parent = _WORK_FOLDER.get() or get_shared_folder(spark).rstrip("/")
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table (in the shared directory by default) and read it back.

    This truncates the lineage, and the result survives executor loss. ``options`` are passed to
    Spark's Parquet writer.
    """
    path = path or new_run_folder(rows.sparkSession, "rows")
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so long-running streams don't leak files."""
    folder = Folder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    with folder.staging() as staging_dir:
        yield materialize(rows, f"{folder.path}/{staging_dir}/rows", **options)


def keeps_only_its_result(
    compute: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables.

    Intermediate tables can be large and may contain user IDs that data erasure would miss.
    """

    @wraps(compute)
    def wrapper(rows: DataFrame, *args, **options) -> DataFrame:
        spark = rows.sparkSession
        folder = Folder(spark, get_shared_folder(spark))
        result_path = new_run_folder(spark, "rows")
        with folder.staging() as staging_dir:
            token = _WORK_FOLDER.set(f"{folder.path}/{staging_dir}")
            try:
                return materialize(compute(rows, *args, **options), result_path)
            finally:
                _WORK_FOLDER.reset(token)

    return wrapper
