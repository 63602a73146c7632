"""Count tokens using a cache to avoid re-encoding a text with the same tokenizer."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.rows import content_digest, or_empty
from flightlens.llm.tokenizing import TokenizerFile
from flightlens.llm.workers import apply_text_udf, sanitize_text
from flightlens.plans.joins import counted_join
from flightlens.plans.staging import materialize
from flightlens.sinks.files import Location

COUNTS_SCHEMA = "digest binary, n_tokens long"


class TokenCountCache:
    """A persistent cache of token counts, keyed by tokenizer version digest and content digest.

    Each tokenizer version has its own append-only Parquet directory. Concurrent runs may write the
    same count twice; readers deduplicate by digest.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer: TokenizerFile):
        self.spark, self.tokenizer = spark, tokenizer
        self._folder = (
            Location(spark, folder) / f"tokenizer={tokenizer.version_digest()}"
        )

    def read(self) -> DataFrame:
        """Read the cached ``digest`` and ``n_tokens`` rows for this tokenizer version."""
        if not self._folder.exists():
            return self.spark.createDataFrame([], COUNTS_SCHEMA).limit(0)
        return self.spark.read.schema(COUNTS_SCHEMA).parquet(self._folder.path)

    def add(self, texts: DataFrame) -> None:
        """Tokenize each ``text`` and append its token count to the cache, keyed by ``digest``."""
        encode = self.tokenizer.encoder(self.spark)
        n_tokens = apply_text_udf(
            lambda batch: pc.list_value_length(encode(batch)).cast(pa.int64()),
            "long",
            "text",
        )
        texts.select("digest", n_tokens.alias("n_tokens")).write.mode("append").parquet(
            self._folder.path
        )


def count_tokens(docs: DataFrame, cache: TokenCountCache) -> DataFrame:
    """Return only ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``cache_hit`` for each input row.

    Content is normalized only in ways that cannot change a count: null becomes an empty string, which
    has no tokens, and invalid UTF-8 bytes become U+FFFD. Digests are joined to the cache, and each
    distinct cache miss is encoded once and appended. If there are no misses, no text is shuffled.
    ``cache_hit`` indicates whether the count was cached before this call. Document IDs are passed
    through, so they may be null or duplicated.
    """
    texts = docs.select(
        "doc_id",
        "text",
        content_digest(sanitize_text("text")).alias("digest"),
        F.octet_length(or_empty("text")).cast("long").alias("n_bytes"),
    )
    digests = materialize(texts.drop("text"), "digests")

    def read_cache() -> DataFrame:
        return cache.read().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    distinct_digests = (
        digests.groupBy("digest")
        .agg(F.count("*").alias("n_rows"))
        .join(read_cache(), "digest", "left")
    )
    counts = materialize(
        distinct_digests.withColumn("cache_hit", F.col("n_tokens").isNotNull()),
        "counts",
    )
    # Materializing the misses gives Spark their size, so it knows when to broadcast them and shuffle only their texts.
    misses = materialize(counts.where(~F.col("cache_hit")).select("digest"), "misses")
    if not misses.isEmpty():
        # Duplicates are dropped map-side, so a heavily duplicated text does not cause skew.
        cache.add(
            texts.select("digest", "text")
            .dropDuplicates(["digest"])
            .join(misses, "digest", "left_semi")
        )
        counts = materialize(
            counts.drop("n_tokens").join(read_cache(), "digest"), "counts"
        )
    return counted_join(digests, counts, ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens", "cache_hit"
    )
