"""Storage for intermediate results in the shared checkpoint directory, where they survive executor loss."""

import atexit
import contextlib
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from sectorscope.filesystem import FileSystem

# Paths written by `materialize` in this process.
_materialized_paths: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_folder()


@functools.cache
def _local_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="sectorscope-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    app_dir = f"sectorscope-{spark.sparkContext.applicationId}"
    return f"{shared_folder(spark).rstrip('/')}/{app_dir}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of `rows`, so a plan that reuses them computes them only once."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` as Parquet and read them back.

    Unlike a checkpoint, the copy supports column pruning and gives the optimizer its size on disk.
    A small DataFrame is therefore broadcast in the initial plan, avoiding a shuffle of the other
    join side, while a large one isn't. Iterative jobs also need these statistics, since size
    estimates grow with every self-join. Rows that repeat one large value compress so well that
    their size is underestimated: keep such values in a separate DataFrame.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    _materialized_paths.append(path)
    return _write_and_read_back(rows, path, rows.sparkSession)


@contextlib.contextmanager
def temporary_copy(rows: DataFrame, reader: SparkSession) -> Iterator[DataFrame]:
    """Yield a materialized copy of `rows` bound to the `reader` session, and delete it on exit."""
    path = new_scratch_path(reader, "rows")
    try:
        yield _write_and_read_back(rows, path, reader)
    finally:
        FileSystem(reader, path).remove_folder(path)


@contextlib.contextmanager
def tidying_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that any thread materialized during the block. Use it to wrap a whole program."""
    initial_count = len(_materialized_paths)
    try:
        yield
    finally:
        while len(_materialized_paths) > initial_count:
            path = _materialized_paths.pop()
            FileSystem(spark, path).remove_folder(path)


def _write_and_read_back(rows: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return reader.read.schema(rows.schema).parquet(path)
