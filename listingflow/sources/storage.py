"""Metadata lookups and lightweight I/O on the Hadoop file system that Spark uses for a path."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from listingflow.workspace import new_scratch_path

# Spark's default maximum and minimum split size for a scan task.
SPLIT_BYTES = 128 * 1024**2
MIN_SPLIT_BYTES = 4 * 1024**2


class Location:
    """A file or folder, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system if none was given."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def depth(self) -> int:
        """Return the number of components in the fully qualified path."""
        return self._files.makeQualified(self._path).depth()

    def entries(self) -> DataFrame:
        """List the ``path`` of every entry in a folder, including those Spark's readers skip."""
        apache = self._spark._jvm.org.apache
        scala = self._spark._jvm.scala
        paths = apache.hadoop.fs.FileUtil.stat2Paths(self._files.listStatus(self._path))
        path_seq = scala.collection.immutable.ArraySeq.unsafeWrapArray(paths)
        path_array = scala.jdk.javaapi.CollectionConverters.asJava(path_seq).toArray()
        return paths_to_dataframe(
            self._spark, apache.commons.lang3.ArrayUtils.toStringArray(path_array)
        )

    def names(self) -> list[str]:
        """Return the names of a folder's entries, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else ()
        return [entry.getPath().getName() for entry in entries]

    def size(self) -> int:
        """Return the total bytes of all files at or under the path, or 0 if there are none."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def mean_file_size(self) -> float:
        """Return the mean size in bytes of files at or under the path, or 0 if there are none."""
        if not self.exists():
            return 0
        summary = self._files.getContentSummary(self._path)
        return summary.getLength() / max(summary.getFileCount(), 1)

    def row_groups(self) -> int:
        """Return the number of row groups in a Parquet file, which limits its read parallelism."""
        reader = self._spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
        return reader.readFooter(self._files.getConf(), self._path).getBlocks().size()

    def fingerprint(self) -> str:
        """Return a string that changes when the path's files are added, removed or replaced."""
        modified = self._files.getFileStatus(self._path).getModificationTime()
        return f"{self.uri()} ({self.size()} bytes, modified at {modified})"

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        tmp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/.{uuid.uuid4().hex}"
        )
        stream = self._files.create(tmp_file._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(tmp_file._path, self._path):
            raise FileExistsError(f"Another writer has already created {self.uri()}")

    def write_joined(self, parts: Iterable["Location"]) -> None:
        """Concatenate ``parts`` into this file, streaming them through a small buffer."""
        hadoop = self._spark._jvm.org.apache.hadoop
        conf = self._files.getConf()
        with closing(
            hadoop.fs.FileSystem.newInstance(self._files.getUri(), conf)
        ) as fs:
            # Skip the checksum file, which would make Spark reject this file once it is edited.
            fs.setWriteChecksum(False)
            with closing(fs.create(self._path)) as out_stream:
                for part in parts:
                    with closing(part._files.open(part._path)) as in_stream:
                        in_stream.transferTo(out_stream)


def paths_to_dataframe(spark: SparkSession, paths) -> DataFrame:
    """Convert a Java string array to a ``path`` DataFrame without copying it out of the JVM."""
    java_dataset = spark._jsparkSession.createDataset(
        spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths),
        spark._jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("path")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a uniquely named temporary folder and delete it on exit."""
    path = new_scratch_path(spark, "scratch")
    location = Location(spark, path)
    location._files.mkdirs(location._path)
    try:
        yield path
    finally:
        location._files.delete(location._path, True)
