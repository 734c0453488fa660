"""Intermediate results, kept in the shared folder named by `spark.checkpoint.dir` to outlive executors."""

import atexit
import shutil
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_folder or create_local_scratch_folder(sc.master))
    return (configured_folder or sc.getCheckpointDir()).rstrip("/")


def create_local_scratch_folder(master: str) -> str:
    """Create a temporary folder that is deleted on process exit. Requires a local master."""
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="hearthlake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared scratch folder."""
    return f"{get_scratch_folder(spark)}/{prefix}_{uuid4().hex[:12]}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, truncating its lineage so it can be reused without recomputation."""
    get_scratch_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table in the shared scratch folder and read it back.

    Unlike a checkpoint, the table supports column pruning and gives the join planner an accurate size.
    Iterative algorithms need this: a checkpoint inherits its plan's size estimate, which each join multiplies
    until query planning stalls on numbers with millions of digits.
    """
    path = generate_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
