"""Read input tables from a data folder, where each is a file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

# Files can arrive weeks late, and by default a stream skips files over a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream in which each micro-batch includes all new files."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    # The streaming file source only accepts a single file if its path is a glob pattern.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
