"""Builders for small test corpora. All texts are synthetic."""

import random
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n\n",
    "one",
    "Ünï çödé 文字 🙂 é",
    "a\x00b\r\nc",
    "x" * 5000,
]


def random_words(seed: int | str, n_words: int) -> list[str]:
    """Generate random words of two to eight letters."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]


def random_text(seed: int | str, n_words: int) -> str:
    """Generate a text of random words; different seeds produce unrelated texts."""
    return " ".join(random_words(seed, n_words))


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the named corpus table."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], name: str = "documents"
) -> DataFrame:
    """Build a corpus table as a DataFrame with two partitions."""
    return spark.createDataFrame(make_arrow_table(name, rows)).repartition(2)


def make_texts_df(
    spark: SparkSession, texts: Iterable[str | None], name: str = "documents"
) -> DataFrame:
    """Build a corpus DataFrame from texts, using each text's index as its ID."""
    return make_corpus_df(spark, enumerate(texts), name)


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect a DataFrame's rows, sorted by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the tables to ``output_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a Parquet table as tuples, selecting only the columns in ``SCHEMAS``."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=SCHEMAS[name].names)
    return [tuple(row.values()) for row in table.to_pylist()]
