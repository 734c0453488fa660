"""File and folder operations for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they are missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in a folder that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to `target`, creating any missing parent folders."""
    fs, hadoop_target = _resolve_hadoop_path(spark, target)
    fs.mkdirs(hadoop_target.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, path)[1], hadoop_target):
        raise OSError(f"Could not move {path} to {target}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
