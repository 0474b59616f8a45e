"""Directory operations built on the Hadoop FileSystem API, so they support any path that Spark can read."""

from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self.location = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self.file_system.makeQualified(self.location).toUri().toASCIIString()

    def make(self) -> "Folder":
        """Create the directory and its parents if they do not exist."""
        self.file_system.mkdirs(self.location)
        return self

    def move_into(self, parent: "Folder") -> None:
        """Move the directory and its contents into `parent` on the same file system, keeping its name."""
        if not self.file_system.rename(
            self.location, parent.location.suffix(f"/{self.location.getName()}")
        ):
            raise OSError(f"{self.uri} could not be moved into {parent.uri}")

    def files_matching(
        self, pattern: str, name_filter: Callable[[str], bool]
    ) -> list[str]:
        """Recursively list the URIs of matching files and of all files under matching directories.

        A name must match the glob `pattern` and then pass `name_filter`. Names that fail the glob stay in the JVM.
        """
        glob = self.file_system.globStatus
        level_globs = [self.location]
        while glob(level_globs[-1].suffix("/*/*")):
            level_globs.append(level_globs[-1].suffix("/*"))
        matches = (
            status
            for level_glob in level_globs
            for status in glob(level_glob.suffix(f"/{pattern}")) or []
        )
        pending = [
            status for status in matches if name_filter(status.getPath().getName())
        ]
        file_uris = {}
        while pending:
            status = pending.pop()
            if status.isFile():
                file_uris[status.getPath().toString()] = (
                    status.getPath().toUri().toString()
                )
            else:
                pending.extend(self.file_system.listStatus(status.getPath()))
        return sorted(file_uris.values())

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at `relative_path`."""
        return self.file_system.exists(self.location.suffix(f"/{relative_path}"))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.file_system.exists(self.location):
            return []
        # Concatenate the paths in the JVM so that a listing of any size takes a constant number of Py4J calls.
        statuses = self.file_system.listStatus(self.location)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )
