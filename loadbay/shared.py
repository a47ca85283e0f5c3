"""Utilities for managing folders and materializing DataFrames on storage shared by all executors."""

from __future__ import annotations

import io
import os
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, cached_property
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from loadbay.errors import LoadbayError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# File systems with atomic folder renames. Object stores copy every file instead.
_HIERARCHICAL_FS_SCHEMES = ("file", "hdfs")

# Paths generated by this process. No other paths are ever deleted.
_owned_paths: set[str] = set()
_scratch_paths: dict[str, str] = {}
_scratch_lock = threading.Lock()
_cleanup_stack: ContextVar[ExitStack] = ContextVar("releasing")


class Folder:
    """A folder on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def qualified_path(self) -> str:
        """The fully qualified URI, so that non-Hadoop readers resolve the same location."""
        return self._system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def make(self) -> Folder:
        self._system.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """List the names of the files and folders directly inside this folder."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._system.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_once(self, name: str, content: str | bytes) -> bool:
        """Atomically create a small file. Return False and change nothing if it already exists."""
        with self.temporary_child("_draft") as temp_file:
            stream = self._system.create(temp_file._location)
            try:
                stream.write(content.encode() if isinstance(content, str) else content)
            finally:
                stream.close()
            if self._system.getUri().getScheme() != "file":
                return temp_file.become(self / name)
            # On a locally mounted file system, a rename overwrites an existing file, whereas a hard link fails.
            try:
                os.link(
                    *(
                        self._system.pathToFile(item._location).getPath()
                        for item in (temp_file, self / name)
                    )
                )
            except FileExistsError:
                return False
            return True

    def become(self, target: Folder) -> bool:
        """Commit finished output by renaming it to `target`. Return False and change nothing if `target` exists."""
        try:
            if not target.exists() and self._system.rename(
                self._location, target._location
            ):
                return True
        except Py4JJavaError:
            if not target.exists():
                raise
        if not target.exists():
            raise LoadbayError(f"{self.path} could not be renamed to {target.path}")
        return False

    def can_move_to(self, target: Folder) -> bool:
        """Return whether this folder can be renamed to `target` without copying data."""
        source_uri = self._system.getUri()
        target_uri = target._system.getUri()
        return (
            source_uri.equals(target_uri)
            and source_uri.getScheme() in _HIERARCHICAL_FS_SCHEMES
        )

    def new_child(self, prefix: str) -> Folder:
        """Return a unique child path and register it as owned by this process."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        _owned_paths.add(child.path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Like `new_child`, but delete the path when the context exits."""
        child = self.new_child(prefix)
        try:
            yield child
        finally:
            child.remove_if_own()

    @contextmanager
    def child_unless_failed(self, prefix: str) -> Iterator[Folder]:
        """Like `new_child`, but delete the path if the context exits with an exception."""
        child = self.new_child(prefix)
        try:
            yield child
        except BaseException:
            child.remove_if_own()
            raise

    def remove_if_own(self) -> bool:
        """Delete the folder only if it came from `new_child` in this process. Return whether it was owned."""
        if self.path not in _owned_paths:
            return False
        self._system.delete(self._location, True)
        _owned_paths.discard(self.path)
        return True

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def get_scratch_folder(spark: SparkSession) -> Folder:
    """This application's own folder under `spark.checkpoint.dir`. It goes when the application ends."""
    app_id = spark.sparkContext.applicationId
    with _scratch_lock:
        if app_id not in _scratch_paths:
            folder = Folder(spark, _get_shared_root(spark)).new_child("loadbay").make()
            folder._system.deleteOnExit(folder._location)
            _scratch_paths[app_id] = folder.path
    return Folder(spark, _scratch_paths[app_id])


def _get_shared_root(spark: SparkSession) -> str:
    """Return the shared storage root. The setting is optional only in local mode, where all tasks use the same disk."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise LoadbayError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so they can import it without installing it."""
    package_dir = Path(__file__).parent
    # If it is not a directory, the package was loaded from an archive that Spark has already distributed.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module_path.relative_to(package_dir.parent)),
                    module_path.read_bytes(),
                )
        folder = get_scratch_folder(spark).new_child("library")
        folder.create_once(f"{folder.name}.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{folder.name}.zip")


def pin(frame: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize a DataFrame to Parquet and return the stored result, which survives executor loss.

    Without a `folder`, the files are kept until the application or the enclosing `pins_released` context exits.
    """
    if folder is None and (stack := _cleanup_stack.get(None)):
        return stack.enter_context(pinned(frame))
    return _materialize_to_parquet(
        frame, folder or get_scratch_folder(frame.sparkSession).new_child("pinned")
    )


@contextmanager
def pins_released() -> Iterator[None]:
    """On exit, delete the scratch files this thread wrote with `pin` in the context. Use for work that repeats indefinitely."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def pinned(frame: DataFrame, split_by: str | None = None) -> Iterator[DataFrame]:
    """Like `pin`, but delete the files when the context exits.

    The output is partitioned by `split_by`, so filters on that column benefit from partition pruning.
    """
    with get_scratch_folder(frame.sparkSession).temporary_child("pinned") as folder:
        yield _materialize_to_parquet(frame, folder, split_by)


@contextmanager
def pinning() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `pin` for intermediate results. All its files are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda frame: stack.enter_context(pinned(frame))


def _materialize_to_parquet(
    frame: DataFrame, folder: Folder, split_by: str | None = None
) -> DataFrame:
    frame.write.parquet(folder.path, partitionBy=split_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.path)
