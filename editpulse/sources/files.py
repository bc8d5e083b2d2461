"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work wherever Spark can write. Only paths created by
this process can be deleted.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

from editpulse.session import is_single_machine

_created: set[str] = set()


class FileSystem:
    """Hadoop FileSystem wrapper that uses a Spark session's configuration and credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def is_local(self, path: str) -> bool:
        return self._locate(path)[0].getScheme() == "file"

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def unique_path(self, parent: str, prefix: str = "") -> str:
        """Generate a unique path under ``parent`` and register it as owned by this process."""
        path = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
        _created.add(path)
        return path

    def adopt_contents(self, directory: str) -> list[str]:
        """List a directory created by this process and make its entries individually deletable.

        Entries starting with an underscore are listed but not registered as deletable.
        """
        if directory not in _created:
            raise ValueError(f"{directory} was not created by this process")
        names = self.names(directory)
        _created.update(
            f"{directory}/{name}" for name in names if not name.startswith("_")
        )
        return names

    def scratch_folder(self) -> str:
        """A new folder below ``spark.checkpoint.dir`` that lasts until the application ends."""
        path = self.unique_path(self._shared_folder(), "editpulse-")
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_file(path, text.encode())

    def create_file(self, path: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Fails if ``path`` exists."""
        temp_path = self.unique_path(path.rpartition("/")[0], "_draft-")
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish_as_own(temp_path, path)

    def publish_as_own(self, temp_path: str, path: str) -> None:
        """Publish a temporary path created by this process and keep the final path deletable."""
        if temp_path not in _created:
            raise ValueError(f"{temp_path} was not created by this process")
        self.publish(temp_path, path)
        _created.add(path)

    def publish(self, temp_path: str, path: str) -> None:
        """Rename a completed file or directory to its final path. Fails if ``path`` exists."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(
                f"{path} exists already; is another job writing here?"
            )
        if not fs.rename(self._hadoop_path(temp_path), hadoop_path):
            raise OSError(f"could not rename {temp_path} to {path}")
        _created.discard(temp_path)

    def discard(self, path: str) -> bool:
        """Delete a path and return True if this process created it; otherwise return False."""
        if path not in _created:
            return False
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
        _created.discard(path)
        return True

    def _locate(self, path: str):
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def _shared_folder(self) -> str:
        sc = self._spark.sparkContext
        checkpoint_dir = (
            self._spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if not is_single_machine(self._spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="editpulse-"))
        return sc.getCheckpointDir()
