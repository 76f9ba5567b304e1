"""Intermediate tables in shared cluster storage, where they survive executor loss."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from permitscape.runtime.files import make_temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_exit_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_lifetime", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="permitscape-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope`` or Spark exits."""
    return make_temporary_folder(spark, shared_folder(spark), _scratch_exit_stack.get())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. Save all results before then."""
    with ExitStack() as exit_stack:
        exit_stack.callback(
            _scratch_exit_stack.reset, _scratch_exit_stack.set(exit_stack)
        )
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a scratch Parquet table and read it back.

    Later scans benefit from column pruning, and Spark gets accurate size statistics for deciding
    whether to broadcast the table in a join.
    """
    return materialize_and_clean_up(df.sparkSession, lambda: df)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        result_df = build_df()
        result_df.write.mode("append").parquet(folder)
    return spark.read.schema(result_df.schema).parquet(folder)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves partitions and their row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
