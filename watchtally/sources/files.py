"""Hadoop file system helpers for directory listings, marker files and atomic replacement."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. File names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        fs = self._hadoop.Path(self.path).getFileSystem(self._settings)
        # The raw local file system renames atomically and writes no checksum sidecar files.
        is_local = fs.getUri().getScheme() == "file"
        self._system = fs.getRawFileSystem() if is_local else fs

    def create(self) -> None:
        self._system.mkdirs(self._locate())

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._locate(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in the folder or a subfolder, or ``[]`` if it is absent."""
        if not self.exists(subfolder):
            return []
        entries = self._system.listStatus(self._locate(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str | None:
        """Read a small UTF-8 file, or return ``None`` if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file atomically, so readers never see a partial write."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._locate(temp_name))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.put_in_place(temp_name, name)

    def put_in_place(self, temp_name: str, name: str) -> None:
        """Atomically rename a fully written file to ``name``, overwriting any existing file."""
        source = self._locate(temp_name)
        target = self._locate(name)
        if self._system.isDirectory(target):
            raise IsADirectoryError(f"{self.path}/{name}")
        if not self._system.exists(target.getParent()):
            self._system.mkdirs(target.getParent())
        try:
            renamed = self._system.rename(source, target)
        except Py4JJavaError:
            # If the target exists, HDFS returns false but some object stores raise.
            if not self._system.exists(target):
                raise
            renamed = False
        if not renamed:
            self._rename_over(source, target)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a hidden staging subfolder, yield its name and delete it on success.

        The subfolder is kept on failure, since recovery may need it.
        """
        staging_name = f"_staging-{uuid.uuid4().hex}"
        self._system.mkdirs(self._locate(staging_name))
        yield staging_name
        self._system.delete(self._locate(staging_name), True)

    def _locate(self, name: str = ""):
        return self._hadoop.Path(f"{self.path}/{name}")

    def _rename_over(self, source, target) -> None:
        """Rename with ``OVERWRITE``, which HDFS and object stores require if the target exists."""
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        context.rename(source, target, options)
