"""Persist intermediate results so that they survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``. Returned DataFrames
keep reading from those files, so cleanup is left to that directory's retention policy.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="flightlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique staging path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/flightlens/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame so that its plan does not grow across iterations."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, for compression, pruning and known size statistics."""
    spark = df.sparkSession
    path = new_staging_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from the lineage.

    The cache is populated on entry; otherwise concurrent actions would each compute it on some executor.
    """
    df = df.persist()
    try:
        df.select().write.format("noop").mode("append").save()
        yield df
    finally:
        df.unpersist()
