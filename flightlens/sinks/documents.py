"""Conversion between rows and newline-delimited JSON documents for a search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def as_documents(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object in the ``value`` column, as the text and Kafka writers expect."""
    return df.select(F.to_json(F.struct("*")).alias("value"))


def read_documents(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the JSON documents in ``folder``, failing on malformed records."""
    return spark.read.schema(schema).json(folder, mode="FAILFAST")
