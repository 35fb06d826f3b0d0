"""Lightweight file operations on any Spark-accessible file system. Table data is not read here."""

from uuid import uuid4

from pyspark.sql import SparkSession

_RUN_ID = uuid4().hex[:16]


def unique_run_name() -> str:
    """Return a unique name whose run ID prefix marks a file or directory as created by this run."""
    return _RUN_ID + uuid4().hex[:8]


class HadoopFiles:
    """File listing, renaming and small text file I/O using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def locate(self, path: str) -> tuple:
        """Return the Hadoop `FileSystem` and `Path` objects for a path."""
        hadoop_path = self._path(str(path))
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def make_folder(self, path: str) -> str:
        """Create a directory if it does not exist, and return its URI."""
        fs, hadoop_path = self.locate(path)
        fs.mkdirs(hadoop_path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.isFile(hadoop_path)

    def n_bytes(self, path: str) -> int:
        """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
        fs, hadoop_path = self.locate(path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths matching a glob, or [] if the directory is missing."""
        fs, hadoop_path = self.locate(f"{directory}/{pattern}")
        statuses = fs.globStatus(hadoop_path) or []
        paths = (
            statuses[index].getPath().toString().split("/")
            for index in range(len(statuses))
        )
        return sorted("/".join(path[-1 - pattern.count("/") :]) for path in paths)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        parent_dir, _, name = self.qualified(path).rpartition("/")
        temp_path = f"{parent_dir}/_{name}.{uuid4().hex}"
        self._fill(temp_path, text)
        self.move(temp_path, path)

    def write_text(self, path: str, text: str) -> None:
        """Overwrite an existing file in place, or create a new one with `create_text`."""
        (self._fill if self.exists(path) else self.create_text)(path, text)

    def _fill(self, path: str, text: str) -> None:
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raises `FileExistsError` if the target already exists."""
        fs, hadoop_path = self.locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not rename {source} to {target}")

    def retire(self, path: str, archive_path: str) -> None:
        """Delete `path` if this run named it with `unique_run_name`; otherwise archive it."""
        if _RUN_ID in path.rpartition("/")[2]:
            fs, hadoop_path = self.locate(path)
            fs.delete(hadoop_path, True)
        else:
            self.move(path, archive_path)
