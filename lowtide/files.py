"""File system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for ``root``, so that any path Spark supports works."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory. The path must exist."""
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under ``path``."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def stamp(self, path: str) -> str:
        """Return a fingerprint (modification time and size) that changes when the file is replaced."""
        status = self._system.getFileStatus(self._path(path))
        return f"{status.getModificationTime()}-{status.getLen()}"

    def names(self, directory: str) -> list[str]:
        """List the names of the direct children of ``directory`` in sorted order."""
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if ``target`` already exists."""
        target_path = self._path(target)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._path(source), target_path
        ):
            raise FileExistsError(target)
