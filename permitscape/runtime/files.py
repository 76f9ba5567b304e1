"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

import json
import uuid
from collections.abc import Iterable
from contextlib import ExitStack, closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether anything matches a path or glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with its scheme, so that equivalent paths compare equal."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def single_file_size(spark: SparkSession, location: str) -> int | None:
    """Return the size of a file in bytes, or ``None`` for a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    status = file_system.getFileStatus(path)
    return status.getLen() if status.isFile() else None


def fingerprint(spark: SparkSession, location: str) -> str:
    """Fingerprint a file or folder by its path, total size and modification time."""
    file_system, path = _resolve_hadoop_path(spark, location)
    status = file_system.getFileStatus(path)
    size = total_size(spark, location)
    return f"{status.getPath().toString()} {size} {status.getModificationTime()}"


def total_size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all the files in a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def list_data_files(spark: SparkSession, location: str) -> dict[str, str]:
    """Map each non-hidden file at or below ``location`` to a fingerprint of its size and mtime."""
    file_system, path = _resolve_hadoop_path(spark, location)
    fingerprints = {}
    for status in file_system.listStatus(path):
        entry_path = status.getPath().toString()
        if entry_path.rpartition("/")[2].startswith((".", "_")):
            continue
        if status.isFile():
            fingerprints[entry_path] = (
                f"{status.getLen()} {status.getModificationTime()}"
            )
        else:
            fingerprints |= list_data_files(spark, entry_path)
    return fingerprints


def read_first_line(spark: SparkSession, location: str) -> str | None:
    """Read the first non-blank line of a text file, decompressing it if needed."""
    file_system, path = _resolve_hadoop_path(spark, location)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = (
        None
        if location.endswith(".csv")
        else codec_factory(file_system.getConf()).getCodec(path)
    )
    with closing(file_system.open(path)) as stream:
        scanner = getattr(spark._jvm, "java.util.Scanner")(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        return scanner.findWithinHorizon(r"\S[^\r\n]*", 0)


class ManagedFolders:
    """Tracks the Parquet folders that a writer creates, so that it only ever deletes its own."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def write(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` to a folder that must not exist yet."""
        df.write.parquet(folder, mode="errorifexists")
        self._made.add(folder)

    def keep_only(self, spark: SparkSession, retained_folders: Iterable[str]) -> None:
        """Delete every folder created by this instance that is not in ``retained_folders``."""
        for folder in self._made.difference(retained_folders):
            file_system, path = _resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)
            self._made.remove(folder)


def make_temporary_folder(
    spark: SparkSession, parent: str, exit_stack: ExitStack | None
) -> str:
    """Create a temporary folder in ``parent``.

    Only the new folder is deleted: when ``exit_stack`` closes or, without one, when Spark exits.
    """
    folder = f"{parent.rstrip('/')}/permitscape-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    if exit_stack is None:
        file_system.deleteOnExit(path)
    else:
        exit_stack.callback(file_system.delete, path, True)
    return folder


@dataclass(frozen=True)
class Journal:
    """An append-only log of versioned JSON records in a folder. The highest version is current.

    Records are written to a temporary file and then renamed, so a crash never commits a partial one.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> dict | None:
        """Return the latest record, or ``None`` if the journal is empty."""
        version = self._last_number()
        if version == 0:
            return None
        file_system, path = _resolve_hadoop_path(self.spark, self._location(version))
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def append(self, record: dict) -> None:
        """Commit ``record`` as the latest version."""
        file_system, temp_path = _resolve_hadoop_path(
            self.spark, f"{self.folder}/{uuid.uuid4().hex}.draft"
        )
        stream = file_system.create(temp_path)
        try:
            stream.write(bytearray(json.dumps(record, indent=1).encode()))
        finally:
            stream.close()
        _, final_path = _resolve_hadoop_path(
            self.spark, self._location(self._last_number() + 1)
        )
        if not file_system.rename(temp_path, final_path):
            raise OSError(
                f"could not record {final_path.toString()}; is another run writing there?"
            )

    def _location(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"

    def _last_number(self) -> int:
        file_system, pattern = _resolve_hadoop_path(self.spark, f"{self.folder}/*.json")
        sorted_statuses = file_system.globStatus(pattern)
        return (
            int(sorted_statuses[-1].getPath().getName().removesuffix(".json"))
            if sorted_statuses
            else 0
        )
