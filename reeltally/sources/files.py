"""Control file and directory operations on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class SharedFolder:
    """A directory resolved through the session's Hadoop configuration, consistent with Spark's own readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._folder.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def count(self, pattern: str) -> int:
        """Return the number of entries that match a glob pattern, or 0 if the directory doesn't exist."""
        matches = self._files.globStatus(self._child(pattern))
        return 0 if matches is None else len(matches)

    def paths(self, pattern: str) -> list[str]:
        """Return the full paths of the entries that match a glob pattern."""
        return [
            match.getPath().toString()
            for match in self._files.globStatus(self._child(pattern)) or []
        ]

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry, or 0 if it doesn't exist."""
        path = self._child(name)
        return (
            self._files.getContentSummary(path).getLength()
            if self._files.exists(path)
            else 0
        )

    def move(self, name: str, destination: "SharedFolder") -> None:
        """Move an entry to another directory on the same file system. Fails if the target already exists."""
        source = self._child(name)
        target = destination._child(name)
        self._files.mkdirs(destination._folder)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"Could not move {source.toString()} to {target.toString()}")

    def read_text(self, name: str) -> str | None:
        """Return a file's contents, or None if it doesn't exist."""
        path = self._child(name)
        if not self._files.exists(path):
            return None
        with closing(self._files.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        tmp_path = self._child(f"{name}.draft")
        path = self._child(name)
        with closing(self._files.create(tmp_path, True)) as stream:
            stream.write(text.encode())
        if self._files.exists(path) or not self._files.rename(tmp_path, path):
            raise FileExistsError(f"{path.toString()} was created by another writer")

    def _child(self, name: str):
        return self._folder.suffix(f"/{name}")
