"""Directory listing and small-file I/O on any configured Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Place:
    """A file or directory path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Place":
        return Place(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for tools unaware of the default file system."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._listing())

    def entry_count(self) -> int:
        """Count the directory's entries without the per-entry JVM calls of :meth:`names`."""
        return len(self._listing())

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when files are added, removed or resized."""
        file_system, path = self._resolve()
        summary = file_system.getContentSummary(path)
        mtime = file_system.getFileStatus(path).getModificationTime()
        return f"{self.path}: {summary.getFileCount()} files, {summary.getLength()} B, {mtime}"

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small text file. An existing file is never overwritten."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Place") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        file_system, path = self._resolve()
        destination = target._resolve()[1]
        file_system.mkdirs(destination.getParent())
        if target.exists() or not file_system.rename(path, destination):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def _listing(self):
        file_system, path = self._resolve()
        return file_system.listStatus(path) if file_system.exists(path) else []

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
