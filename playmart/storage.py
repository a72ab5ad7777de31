"""Shared storage paths and materialized intermediate results that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class StoragePath:
    """A file or directory on any file system the session can access. Intended for small control files."""

    def __init__(
        self, spark: SparkSession, uri: str, parent: StoragePath | None = None
    ) -> None:
        self.spark = spark
        self.uri = uri
        self._parent = parent

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{name}", self)

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    def qualified(self) -> StoragePath:
        """Return the fully qualified path, including its scheme."""
        return StoragePath(
            self.spark, self._system.makeQualified(self._path).toString(), self
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file in this directory, using a single listing."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._system.listStatus(self._path)
        }

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically, so that readers never see partial content."""
        temp_file = StoragePath(
            self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft", self
        )
        with closing(self._system.create(temp_file._path, False)) as stream:
            stream.write(content)
        temp_file.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or directory. An existing target is never overwritten."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target.uri)

    def move_data_into(self, target: StoragePath) -> None:
        """Move this directory's data files to the same relative paths under ``target``. A retry resumes a partial move."""
        for name in self.names():
            is_partition = "=" in name
            if is_partition and (target / name).exists():
                (self / name).move_data_into(target / name)
            elif not name.startswith("_"):
                (self / name).move_to(target / name)

    def _delete(self) -> None:
        self._system.delete(self._path, True)

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _system(self) -> JavaObject:
        if self._parent:
            return self._parent._system
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )


class ManagedFolders:
    """Tracks the directories created by one job run. The library never deletes any other directories."""

    def __init__(self) -> None:
        self._folders: list[StoragePath] = []

    def make(self, folder: StoragePath) -> StoragePath:
        if folder.exists():
            raise FileExistsError(folder.uri)
        folder.make_folder()
        self._folders.append(folder)
        return folder

    def keep_newest(self, count: int) -> None:
        while len(self._folders) > count:
            self._folders.pop(0)._delete()

    def free(self, should_delete: Callable[[StoragePath], bool]) -> None:
        for folder in list(filter(should_delete, self._folders)):
            self._folders.remove(folder)
            folder._delete()


def new_scratch_path(spark: SparkSession, label: str) -> StoragePath:
    """An unused path in the shared folder that the session names in ``spark.checkpoint.dir``."""
    root = (
        _SCRATCH_SCOPE.get()
        or spark.conf.get(CHECKPOINT_SETTING, None)
        or get_checkpoint_dir(spark)
    )
    return StoragePath(spark, root) / f"playmart-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data created in a ``with`` block on exit. Results must be written out before then.

    The scope does not apply to other threads, such as those of other streaming queries.
    """
    managed_folders = ManagedFolders()
    token = _SCRATCH_SCOPE.set(managed_folders.make(new_scratch_path(spark, "run")).uri)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        managed_folders.keep_newest(0)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return Spark's checkpoint directory. If none is set, fall back to a temporary one in local mode only."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        root = spark.conf.get(CHECKPOINT_SETTING, None)
        if root is None and not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="playmart-"))
    return context.getCheckpointDir()


def materialize(df: DataFrame, label: str, *partition_columns: str) -> DataFrame:
    """Compute ``df`` once, write it to shared scratch storage and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics. The output is
    partitioned by ``partition_columns``, if any.
    """
    return _write_and_reload(
        df, new_scratch_path(df.sparkSession, label), partition_columns
    )


class IterationStore:
    """Materializes the state of an iterative job and deletes obsolete states."""

    def __init__(self, label: str) -> None:
        self._purpose = label
        self._folders = ManagedFolders()

    def save(self, state: DataFrame, *partition_columns: str) -> DataFrame:
        """Materialize the next state. Only the two most recent states remain readable."""
        materialized = _write_and_reload(
            state,
            self._folders.make(new_scratch_path(state.sparkSession, self._purpose)),
            partition_columns,
        )
        self._folders.keep_newest(2)
        return materialized


def _write_and_reload(
    df: DataFrame, folder: StoragePath, partition_columns: tuple[str, ...]
) -> DataFrame:
    df.write.mode("append").parquet(
        folder.uri, partitionBy=list(partition_columns) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder.uri)
