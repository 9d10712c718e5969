"""File system operations that Spark's readers and writers lack, for any URI that Spark can read."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Append path components to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


class FileSystem:
    """Wrapper around the Hadoop file system for ``uri``."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(str(uri)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(folder))
        )

    def first_line(self, path: str) -> str | None:
        """Return the first non-blank line of a plain or compressed text file, or None if there is none."""
        codecs = self._jvm.org.apache.spark.sql.execution.datasources.CodecStreams
        io = self._jvm.java.io
        stream = codecs.createInputStream(self._files.getConf(), self._path(path))
        with closing(
            io.BufferedReader(io.InputStreamReader(stream, "UTF-8"))
        ) as reader:
            return next(
                (
                    line
                    for line in iter(reader.readLine, None)
                    if line.strip(" \t\ufeff")
                ),
                None,
            )

    def make_folder(self, folder: str) -> None:
        if not self._files.mkdirs(self._path(folder)):
            raise OSError(f"could not create {folder}")

    def touch(self, path: str) -> None:
        """Create an empty file and any missing parent folders."""
        self._files.create(self._path(path), False).close()

    def files_under(self, folder: str) -> list[str]:
        """Recursively list files as paths relative to ``folder``, or return an empty list if it doesn't exist."""
        paths = []
        for status in (
            self._files.listStatus(self._path(folder)) if self.exists(folder) else ()
        ):
            name = status.getPath().getName()
            nested_files = (
                self.files_under(join_path(folder, name))
                if status.isDirectory()
                else None
            )
            paths += (
                [name]
                if nested_files is None
                else [join_path(name, file) for file in nested_files]
            )
        return sorted(paths)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        destination = self._path(target)
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._path(source), destination
        ):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Use only for scratch folders that the caller created."""
        self._files.delete(self._path(folder), True)
