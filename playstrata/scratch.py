"""Scratch space for intermediate data on shared storage.

All data is written under ``spark.checkpoint.dir``, so it survives executor loss. Each scratch folder has a
unique random name, and no other folders are ever deleted. A folder is cleaned up when it is released, when
its ``with`` block exits, or otherwise when the Spark application ends.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playstrata.sources.filesystem import resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")
_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured unless running in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="playstrata-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted when the Spark application ends."""
    folder = f"{get_checkpoint_root(spark)}/playstrata-{purpose}-{uuid.uuid4().hex}"
    file_system, path = resolve_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create an empty folder on shared storage that is deleted when the context exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        _remove(spark, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized in this context on exit. Write or collect any results before then."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            _remove(spark, folder)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and return a DataFrame backed by those files.

    This truncates the lineage like ``checkpoint()``, but preserves column pruning and gives the planner
    accurate sizes for joins. The result is bound to ``spark``, which defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    return _store(rows, spark, _create_scoped_folder(spark))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and clean up any intermediate data it materialized."""
    folder = _create_scoped_folder(spark)
    with scratch_scope(spark):
        return _store(build(), spark, folder)


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _folder_by_df.pop(df, None):
            _remove(df.sparkSession, folder)


def materialize_measured(
    rows: DataFrame, options: Mapping[str, str] | None = None, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute global ``aggregates`` in one pass. ``options`` are passed to the writer."""
    spark = rows.sparkSession
    observation = Observation()
    observed_df = rows.observe(
        observation, *(column.alias(name) for name, column in aggregates.items())
    )
    return (
        _store(observed_df, spark, _create_scoped_folder(spark), **(options or {})),
        observation.get,
    )


def materialize_if_nonempty(rows: DataFrame) -> DataFrame | None:
    """Materialize ``rows`` and return the result, or None if it is empty."""
    materialized_df, metrics = materialize_measured(rows, size=F.count("*"))
    return materialized_df if metrics["size"] else None


def _create_scoped_folder(spark: SparkSession) -> str:
    folder = create_scratch_folder(spark, "rows")
    _scoped_folders.get([]).append(folder)
    return folder


def _store(
    rows: DataFrame, spark: SparkSession, folder: str, **options: str
) -> DataFrame:
    path = f"{folder}/data"
    rows.write.options(**options).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def _remove(spark: SparkSession, scratch_folder: str) -> None:
    file_system, path = resolve_path(spark, scratch_folder)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)
