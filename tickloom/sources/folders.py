"""Directory operations on any file system that Spark can access."""

from pyspark.sql import SparkSession


class Folder:
    """A path on the cluster's file system, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        sc = spark.sparkContext
        self._location = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(sc._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob, fetched from the JVM as one string."""
        jvm = self._spark.sparkContext._jvm
        depth = pattern.count("/") + 1
        matches = self._files.globStatus((self / pattern)._location)
        if not matches:
            return []
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def rename_to(self, target: "Folder") -> None:
        """Move the directory to a path that does not exist yet."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only if the caller created it in this run."""
        self._files.delete(self._location, True)
