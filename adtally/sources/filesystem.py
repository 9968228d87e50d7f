"""Directory and marker file operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the session's Hadoop file systems for local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def has_entries(self, directory: str) -> bool:
        """Return whether ``directory`` exists and is non-empty, without a full listing."""
        fs, hadoop_path = self._resolve(directory)
        return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``. Intended for directories and markers."""
        fs, hadoop_path = self._resolve(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )

    def touch(self, path: str) -> None:
        """Create an empty marker file and any missing parent directories."""
        fs, hadoop_path = self._resolve(path)
        fs.create(hadoop_path).close()

    def rename(self, path: str, new_path: str) -> None:
        """Move a file or directory to ``new_path``, which must not exist, creating its parents."""
        fs, source = self._resolve(path)
        target = self._path_class(new_path)
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"Could not rename {path} to {new_path}")

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, for use on executors."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def create_folder(self, directory: str) -> str:
        """Create ``directory`` if needed and return its fully qualified URI."""
        fs, hadoop_path = self._resolve(directory)
        fs.mkdirs(hadoop_path)
        return self.uri(directory)

    def create_temporary(self, directory: str) -> None:
        """Create ``directory``, which must not exist, and delete it on application exit."""
        fs, hadoop_path = self._resolve(directory)
        if fs.exists(hadoop_path):
            raise FileExistsError(directory)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
