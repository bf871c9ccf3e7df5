"""File and directory operations for any file system that Spark can write to."""

from pyspark.sql import SparkSession


class StorageFolder:
    """A directory at a local path or URI (e.g. hdfs://...). Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._arrays = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils")
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def exists(self, relative_path: str) -> bool:
        return self._files.exists(self._at(relative_path))

    def names(self, relative_path: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(relative_path):
            return []
        # Fetch all paths from the JVM as one string to avoid several Py4J calls per path.
        paths = self._file_util.stat2Paths(
            self._files.listStatus(self._at(relative_path))
        )
        if not len(paths):
            return []
        listing = "," + self._arrays.toString(paths).removeprefix("{").removesuffix("}")
        return sorted(listing.split(f",{paths[0].getParent()}/")[1:])

    def size(self, relative_path: str) -> int:
        """Return the total size in bytes of the files under a path or glob, or 0 if none match."""
        matches = self._files.globStatus(self._at(relative_path)) or []
        return sum(
            self._files.getContentSummary(entry.getPath()).getLength()
            for entry in matches
        )

    def touch(self, relative_path: str) -> None:
        """Create an empty file if it does not already exist."""
        self._files.createNewFile(self._at(relative_path))

    def make(self, relative_path: str) -> None:
        self._files.mkdirs(self._at(relative_path))

    def move(self, source: str, target: str) -> None:
        """Rename a path under the root. Raise OSError if the target exists or the rename fails."""
        if self.exists(target) or not self._files.rename(
            self._at(source), self._at(target)
        ):
            raise OSError(f"cannot move {self.path(source)} to {self.path(target)}")

    def _at(self, relative_path: str):
        return self._hadoop_path(self.path(relative_path))
