"""File system helpers that complement Spark's readers and writers. They work on any Hadoop file system."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def partitions(spark: SparkSession, path: str, depth: int) -> list[str]:
    """The partitions of a folder with so many partition columns, such as `chain=1/height_bucket=7`."""
    fs, pattern = _get_fs_and_path(spark, path + "/*=*" * depth)
    path_segments = (
        status.getPath().toString().split("/")[-depth:]
        for status in fs.globStatus(pattern)
    )
    return sorted(map("/".join, path_segments))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the largest source in the query plan. A source of unknown size counts as unbounded."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(sources.apply(i).computeStats().sizeInBytes())
        for i in range(sources.size())
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by someone else")


class ScratchFolder:
    """A randomly named temporary directory, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/chainlake-scratch-{uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
