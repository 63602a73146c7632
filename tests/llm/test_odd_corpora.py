"""Tests every operator and stage on nulls, duplicates, very long texts, column name conflicts and empty tables."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from flightlens.llm.corpus import build_packing_plan, resample_by_labels
from flightlens.llm.decontamination import remove_benchmark_passages
from flightlens.llm.fingerprints import sketch
from flightlens.llm.licenses import scan_licenses
from flightlens.llm.line_chunks import remove_repeated_lines
from flightlens.llm.near_duplicates import near_duplicate_classes
from flightlens.llm.substrings import remove_repeated_passages
from flightlens.llm.token_counts import TokenCountCache, count_tokens
from flightlens.llm.tokenizing import TokenizerFile
from flightlens.plans.staging import new_staging_path
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, random_text, write_corpus
from tests.overlap import run_concurrently

LONG_TEXT = random_text("long", 200_000).replace("a ", "a\n")
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]),
    *[(None, None), (None, random_text(0, 70)), (-(2**63), random_text(1, 70))] * 2,
]
LABELS = [(4, 1), (4, 1), (None, 1), (5, None)]
BENCHMARK = [(1, random_text(1, 12)), (None, None)]

# Names that collide with intermediate or output columns (one differs only in case), plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "rank",
    "text_hash",
    "digest",
    "n_rows",
    "first",
    "Keep",
    "length",
    "n_hit",
    "licenses",
    "a.b c",
]


def counted(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    tokenizer = TokenizerFile.load("piece_bpe_32k.model")
    return count_tokens(
        docs, TokenCountCache(spark, new_staging_path(spark, "cache"), tokenizer)
    )


OPERATORS = {
    "near duplicates": near_duplicate_classes,
    "token counts": counted,
    "licences": scan_licenses,
    "resampling": lambda docs: resample_by_labels(
        docs, make_corpus_df(docs.sparkSession, LABELS, "labels")
    ),
    "packing": lambda docs: build_packing_plan(docs).where("piece = 0"),
    "fingerprints": lambda docs: docs.withColumn("sketch", sketch("text")),
    "substrings": remove_repeated_passages,
    "decontamination": lambda docs: remove_benchmark_passages(
        docs, make_corpus_df(docs.sparkSession, BENCHMARK, "benchmark")
    ),
    "lines": remove_repeated_lines,
}


def make_edge_case_documents(spark, rows) -> DataFrame:
    return make_corpus_df(spark, rows).withColumns(
        {name: F.create_map(F.lit("own"), F.lit(name)) for name in CONFLICTING_COLUMNS}
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(request, spark, name, rows):
    def check(name: str, rows: list) -> None:
        result_df = OPERATORS[name](make_edge_case_documents(spark, rows))
        assert len({column.lower() for column in result_df.columns}) == len(
            result_df.columns
        )
        assert_rows_equal(
            [(row.doc_id,) for row in result_df.collect()], [row[:1] for row in rows]
        )

    run_concurrently(request, check)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_columns(request, spark, tmp_path, name):
    def check(name: str) -> None:
        docs = make_edge_case_documents(spark, ROWS)
        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
        result_rows = result_df.collect()
        assert result_df.dtypes == docs.dtypes and LONG_TEXT in [
            row.text for row in result_rows
        ]
        assert all(
            row[column] == {"own": column}
            for row in result_rows
            for column in CONFLICTING_COLUMNS
        )

    corpus_dir = write_corpus(tmp_path, labels=LABELS, benchmark=BENCHMARK)
    run_concurrently(request, check)


@pytest.mark.parametrize("name", ["licences", "lines"])
def test_native_operators_do_not_use_python_udfs(spark, name):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        OPERATORS[name](make_corpus_df(spark, ROWS[:3])).explain()
    assert not re.search("Python|Pandas|Arrow", plan.getvalue())
