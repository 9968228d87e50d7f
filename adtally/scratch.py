"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from adtally.sources.filesystem import FileSystem


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adtally-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/adtally/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder that is deleted when the application exits."""
    folder = new_folder(spark, "temporary")
    FileSystem(spark).create_temporary(folder)
    return f"{folder}/table"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    This truncates lineage and gives Spark accurate size statistics, so the table is broadcast
    only if it is under the session's broadcast threshold. Larger tables use plain shuffle
    joins, in which adaptive query execution (AQE) can split skewed partitions; it cannot do
    so when a join side comes directly from an aggregation on the join key.
    """
    spark = df.sparkSession
    path = temporary_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and row order."""
    sc = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()
