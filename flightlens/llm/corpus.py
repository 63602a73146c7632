"""Readers for corpus tables stored as ``<corpus_dir>/<table>.parquet``, and pipeline steps with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.importance import (
    estimate_good_rows,
    fit_importance_model,
    importance_resample,
)
from flightlens.llm.packing import cut_into_pieces, pack
from flightlens.llm.tokenizing import TokenizerFile
from flightlens.plans.shaping import ensure_scan_parallelism

PACKING_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a raw corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_scan_parallelism(table(spark, corpus_dir, "documents"))


def resample_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Importance-resample towards documents with ``quality`` 1, keeping as many as the labels suggest are good."""
    quality_labels = labels.select("doc_id", (F.col("quality") == 1).alias("is_good"))
    model = fit_importance_model(docs, quality_labels.where("is_good"))
    return importance_resample(
        docs, model, lambda scores: estimate_good_rows(scores, quality_labels)
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign document chunks to 2048-token sequences, replacing each chunk's token IDs with their CRC-32."""
    encode = TokenizerFile.load(PACKING_TOKENIZER).encoder(
        docs.sparkSession, by_word=True
    )
    return pack(
        cut_into_pieces(docs, encode)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
