"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop ``FileSystem`` that contains ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            s.getPath().toString()
            for s in self._system.globStatus(self._path(pattern)) or []
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the glob match that sorts last, or None if nothing matches."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def change_suffixes(self, folder: str, old_suffix: str, new_suffix: str) -> None:
        """Rename every file in ``folder`` that ends in ``old_suffix`` to end in ``new_suffix``."""

        def rename(status) -> None:
            path = status.getPath()
            new_path = self._path(
                path.getParent(), path.getName().removesuffix(old_suffix) + new_suffix
            )
            if not self._system.rename(path, new_path):
                raise OSError(f"Could not rename {path.toString()}")

        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    rename,
                    self._system.globStatus(self._path(f"{folder}/*{old_suffix}")),
                )
            )

    def move(self, source_path: str, target_path: str) -> None:
        target = self._path(target_path)
        self._system.mkdirs(target.getParent())
        if self.exists(target_path) or not self._system.rename(
            self._path(source_path), target
        ):
            raise OSError(f"Could not move {source_path} to {target_path}")

    def remove_tree(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def remove_tree_at_exit(self, path: str) -> None:
        self._system.deleteOnExit(self._path(path))
