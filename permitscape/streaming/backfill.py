"""Backfill a feed from a stored raw table in micro-batches."""

import math
import uuid

from pyspark.sql import DataFrame

from permitscape.runtime import files
from permitscape.sources.raw import has_stable_row_ids, locate_table, read_files
from permitscape.streaming.feeds import Feed

_MIN_ROWS_PER_TASK = 30_000


def backfill(feed: Feed, source_dir: str, n_batches: int = 3) -> DataFrame:
    """Stream the feed's raw table in about ``n_batches`` micro-batches and return its output.

    The output always reflects the current contents of ``source_dir``. A rerun resumes after the
    last merged batch and ingests any new files. If a previously seen file was modified or deleted,
    its rows cannot be retracted, so the feed is rebuilt from scratch.

    A folder of Parquet files is streamed in place. Other sources are first staged as Parquet,
    because a file stream consumes whole files that share one schema.
    """
    spark = feed.layers.spark
    path, file_format = locate_table(spark, source_dir, feed.source)
    stream_in_place = (
        file_format == "parquet" and files.single_file_size(spark, path) is None
    )
    source_files = files.list_data_files(spark, path)

    progress = _progress_journal(feed).latest()
    if progress and not _is_append_only(
        feed, progress["files"], source_files, file_format
    ):
        feed.start_over()
        progress = None
    progress = progress or {"files": {}, "rows": 0, "copies": []}
    new_files = sorted(source_files.keys() - progress["files"].keys())
    landing_path, n_new_files = path, len(new_files)
    if not stream_in_place:
        next_row_id = progress["rows"] + 1
        raw_df = (
            read_files(spark, new_files, file_format, feed.source, next_row_id)
            if new_files
            else None
        )
        if raw_df is not None:
            progress["copies"].append(uuid.uuid4().hex)
            staging_path = f"{feed.folder}/landing/{progress['copies'][-1]}"
            progress["rows"] += _copy(raw_df, staging_path, n_batches)
            n_new_files = len(files.list_data_files(spark, staging_path))
        # The glob lists only completed staging folders, so partial writes are never read.
        landing_path = f"{feed.folder}/landing/{{{','.join(progress['copies'])}}}"
    _progress_journal(feed).append(progress | {"files": source_files})

    feed.start(
        landing_path, math.ceil((n_new_files or len(source_files) or 1) / n_batches)
    ).awaitTermination()
    return feed.read()


def _progress_journal(feed: Feed) -> files.Journal:
    return files.Journal(feed.layers.spark, f"{feed.folder}/_source")


def _is_append_only(
    feed: Feed, seen_files: dict, source_files: dict, file_format: str
) -> bool:
    """Return whether all previously seen rows are still present with the same row IDs."""
    if any(source_files.get(name) != version for name, version in seen_files.items()):
        return False
    out_of_order_files = [
        name
        for name in source_files.keys() - seen_files.keys()
        if name < max(seen_files, default="")
    ]
    return not out_of_order_files or has_stable_row_ids(
        feed.layers.spark, out_of_order_files, file_format, feed.source
    )


def _copy(raw_df: DataFrame, folder: str, n_batches: int) -> int:
    """Stage rows in arrival order as enough files for ``n_batches`` and return the row count."""
    n_rows = raw_df.count()
    rows_per_batch = max(n_rows / n_batches, 1)
    parallelism = raw_df.sparkSession.sparkContext.defaultParallelism
    tasks_per_batch = min(rows_per_batch // _MIN_ROWS_PER_TASK + 1, parallelism)
    raw_df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / tasks_per_batch)
    ).parquet(folder)
    return n_rows
