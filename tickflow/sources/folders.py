"""Utilities for inspecting and writing to directories on any file system that Spark supports."""

import secrets
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_COMPLETE_MARKER = "_SUCCESS"
_INHERITED_MANIFEST = "_INHERITED"

# Parquet has its own checksums, so on mounted disks Hadoop's .crc files only double the file count.
# Hadoop's _SUCCESS marker is meaningless in a directory that is appended to repeatedly.
_DATA_FILES_ONLY_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that appends files to a directory.

    Hadoop stages output under the attempt ID and commits everything it finds there. A random ID
    prevents this write from also committing files left by an earlier write that crashed.
    """
    writer = df.write.mode("append").options(**_DATA_FILES_ONLY_OPTIONS)
    return writer.option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31 - 1)
    )


@dataclass(frozen=True)
class Folder:
    """A path on a local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, for use by libraries other than Spark."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def create(self) -> None:
        """Create the directory if it doesn't exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def matches(self, pattern: str) -> bool:
        """Return whether any path under this directory matches the glob ``pattern``."""
        file_system, path = (self / pattern)._resolve()
        return bool(file_system.globStatus(path))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match the glob ``pattern``."""
        file_system, path = (self / pattern)._resolve()
        return sorted(
            status.getPath().getName() for status in file_system.globStatus(path) or []
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory, or 0 if it doesn't exist."""
        file_system, path = self._resolve()
        return (
            file_system.getContentSummary(path).getLength()
            if file_system.exists(path)
            else 0
        )

    def read_lines(self) -> list[str]:
        """Return the lines of the small text file at this path, or an empty list if it doesn't exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode().splitlines()

    def write_lines(self, lines: Iterable[str]) -> None:
        """Write ``lines`` to a new text file at this path. Fails if the file already exists."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(bytearray("\n".join(lines).encode()))

    def is_complete(self) -> bool:
        """Return whether this directory has a ``_SUCCESS`` marker."""
        return (self / _COMPLETE_MARKER).exists()

    def mark_complete(self) -> None:
        if not self.is_complete():
            file_system, path = (self / _COMPLETE_MARKER)._resolve()
            file_system.create(path).close()

    @contextmanager
    def temporary_subfolder(self) -> Iterator["Folder"]:
        """Yield a randomly named subdirectory and delete it on exit."""
        temp_folder = OwnedFolder(
            self.spark, (self / f"temporary-{uuid.uuid4().hex}").path
        )
        try:
            yield temp_folder
        finally:
            temp_folder.remove()


class OwnedFolder(Folder):
    """A previously nonexistent directory that this run writes to. Only these can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)


@dataclass(frozen=True)
class Generations:
    """Versioned subdirectories, where the latest complete one is the current generation.

    An overwrite writes the next directory and marks it complete. Readers never see a partial overwrite,
    a failed run leaves the current generation in place, and nothing is ever deleted. A generation can
    inherit subdirectories from earlier ones to avoid rewriting them.
    """

    root: Folder

    def _numbers(self) -> list[int]:
        return sorted(int(name[1:]) for name in self.root.names("g" + "[0-9]" * 9))

    def _folder(self, number: int) -> Folder:
        return self.root / f"g{number:09d}"

    def current(self) -> Folder:
        """Return the current generation. Generation 0 needs no marker, so appends can initialize it."""
        folders = map(self._folder, reversed(self._numbers()))
        return next(
            (folder for folder in folders if folder.is_complete()), self._folder(0)
        )

    def upcoming(self) -> OwnedFolder:
        """Return an unused directory that becomes the current generation once marked complete."""
        return OwnedFolder(
            self.root.spark, self._folder(max(self._numbers(), default=0) + 1).path
        )

    def bequeath(self, subdirs: Iterable[Folder], target: Folder) -> None:
        """Write the manifest of ``subdirs`` that ``target`` inherits from earlier generations."""
        (target / _INHERITED_MANIFEST).write_lines(
            subdir.path.removeprefix((self.root / "").path) for subdir in subdirs
        )

    def inherited(self, generation: Folder) -> list[Folder]:
        return [
            self.root / path for path in (generation / _INHERITED_MANIFEST).read_lines()
        ]

    def superseded(self) -> list[Folder]:
        """Return older directories that the current generation doesn't reference. New readers never open them."""
        current = self.current()
        referenced_paths = {subdir.path for subdir in self.inherited(current)}

        def find_unreferenced(folder: Folder) -> list[Folder]:
            if folder.path in referenced_paths:
                return []
            if not any(path.startswith(f"{folder.path}/") for path in referenced_paths):
                return [folder]
            return [
                subdir
                for name in folder.names("[!_]*")
                for subdir in find_unreferenced(folder / name)
            ]

        older_generations = [
            folder
            for folder in map(self._folder, self._numbers())
            if folder.path < current.path
        ]
        return [
            subdir
            for folder in older_generations
            for subdir in find_unreferenced(folder)
        ]
