"""Working folders under ``spark.checkpoint.dir``, the folder that all executors share."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from yearloom.session import is_local
from yearloom.sources.files import Location

# By default, Parquet checks the page size only every 100 rows, and Spark reads row groups in batches of thousands
# of rows. With megabyte-sized rows, either would buffer hundreds of megabytes.
_LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
}

_process_exit_stack = ExitStack()
atexit.register(_process_exit_stack.close)
_current_exit_stack = ContextVar("lifetime", default=_process_exit_stack)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_dir()


def create_scratch_dir(spark: SparkSession) -> Location:
    """Create an empty directory that is deleted when the enclosing ``scratch_scope`` or the process exits."""
    return _current_exit_stack.get().enter_context(_managed_temp_dir(spark))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the staging tables and scratch directories that this thread created inside the block."""
    with ExitStack() as stack:
        stack.callback(_current_exit_stack.reset, _current_exit_stack.set(stack))
        yield


def stage(rows: DataFrame, large_rows: bool = False) -> DataFrame:
    """Materialize ``rows`` to a staging table and return it. Cleanup works as for ``create_scratch_dir``.

    This truncates the lineage of iterative jobs in a way that tolerates executor loss, and it gives
    the optimizer the actual data size instead of an estimate whose error compounds with every join.
    Set ``large_rows`` to write and read the rows in small batches.
    """
    return _current_exit_stack.get().enter_context(
        staged(rows.sparkSession, rows, large_rows)
    )


class IterationCheckpointer:
    """Checkpoints each iteration of a job, deleting the previous checkpoint once the next one is written."""

    def __init__(self) -> None:
        self._latest = _current_exit_stack.get().enter_context(ExitStack())

    def stage(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, then delete the previous checkpoint. ``rows`` may be derived from that checkpoint."""
        with self._latest.pop_all():
            return self._latest.enter_context(staged(rows.sparkSession, rows))


@contextmanager
def staged(
    spark: SparkSession, rows: DataFrame, large_rows: bool = False
) -> Iterator[DataFrame]:
    """Materialize ``rows`` like ``stage``, reading the table back with ``spark`` and deleting it on exit."""
    with _managed_temp_dir(spark) as temp_dir:
        rows.write.options(**_LARGE_ROW_OPTIONS if large_rows else {}).parquet(
            str(temp_dir / "rows")
        )
        yield spark.read.schema(rows.schema).parquet(str(temp_dir / "rows"))


@contextmanager
def staging() -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like ``stage`` whose staging tables are all deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows, **options: stack.enter_context(
            staged(rows.sparkSession, rows, **options)
        )


@cache
def _get_local_temp_dir() -> str:
    """Return a temporary directory for local-mode sessions. It is deleted when the process exits."""
    return Path(
        _process_exit_stack.enter_context(
            tempfile.TemporaryDirectory(prefix="yearloom-")
        )
    ).as_uri()


@contextmanager
def _managed_temp_dir(spark: SparkSession) -> Iterator[Location]:
    """Create a randomly named directory and delete it on exit."""
    temp_dir = (
        Location(spark, get_checkpoint_dir(spark)) / f"yearloom-{uuid.uuid4().hex}"
    )
    fs, path = temp_dir.hadoop()
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        with suppress(Py4JError, ConnectionError):
            fs.delete(path, True)
