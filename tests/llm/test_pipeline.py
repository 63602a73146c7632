"""Tests that each stage catches the defects injected into a synthetic corpus and leaves clean documents unchanged."""

from pyspark.sql import functions as F

import corpus_pipeline
from flightlens.llm.__main__ import main
from flightlens.llm.decontamination import remove_benchmark_passages
from flightlens.plans.staging import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_corpus_df, random_text, write_corpus


def test_chained_stages_drop_and_modify_expected_documents(spark, tmp_path):
    clean = {doc_id: random_text(doc_id, 200) for doc_id in range(30)}
    low_quality = {
        100 + n: random_text(f"junk {n}", 200).upper().replace(" ", "!! ")
        for n in range(8)
    }
    block = "\n".join(random_text(f"line {n}", 9) for n in range(20))
    benchmark_text = random_text("item", 30)
    injected = {
        200: f"{random_text(200, 150)}\n{block}",
        201: f"{block}\n{random_text(201, 150)}",
        202: f"{random_text(200, 150)}\n{block}",
        300: f"{clean[0]} and more",
        301: clean[1],
        400: f"{random_text(400, 100)} {benchmark_text}",
        401: f"{benchmark_text} end",
    }
    labels = [
        *((doc_id, 1) for doc_id in range(15)),
        *((doc_id, 0) for doc_id in range(100, 104)),
    ]
    corpus_dir = write_corpus(tmp_path, labels=labels, benchmark=[(0, benchmark_text)])
    expected_by_stage = [
        (set(low_quality), set()),
        ({202}, {201}),
        ({300, 301}, set()),
        ({401}, {400}),
    ]

    texts = clean | low_quality | injected
    docs = make_corpus_df(spark, texts.items()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    for (name, stage), (dropped_ids, changed_ids) in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=False
    ):
        docs = materialize(stage(spark, docs, corpus_dir), name)
        rows = docs.collect()
        assert texts.keys() - {row.doc_id for row in rows} == dropped_ids, name
        assert {
            row.doc_id for row in rows if row.text != texts[row.doc_id]
        } == changed_ids, name
        assert all(row.n_chars == len(row.text) for row in rows)
        texts = {row.doc_id: row.text for row in rows}
    assert texts[400] == f"{random_text(400, 100)} "
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs, corpus_dir).collect()
    } == texts.keys()


def test_drops_document_when_passage_removal_creates_new_benchmark_match(
    spark, tmp_path
):
    clean = random_text("own", 80)
    head = random_text("head", 6)
    tail = random_text("tail", 6)
    inner = random_text("inner", 12)
    benchmark_rows = [(0, f"{head} {tail}"), (1, inner)]
    docs = make_corpus_df(
        spark,
        [
            (0, f"{clean} {head} {inner} {tail}"),
            (1, f"{clean} {head} {inner}"),
            (2, clean),
            (3, None),
        ],
    )

    benchmark = make_corpus_df(spark, benchmark_rows, "benchmark")
    second_pass_df = remove_benchmark_passages(
        remove_benchmark_passages(docs, benchmark), benchmark
    )
    assert_rows_equal(
        second_pass_df.where("n_hit > 0").select("doc_id", "n_hit"), [(0, 12)]
    )
    decontaminated_df = corpus_pipeline.decontaminate(
        spark, docs, write_corpus(tmp_path, benchmark=benchmark_rows)
    )
    assert_rows_equal(
        decontaminated_df, [(1, f"{clean} {head} "), (2, clean), (3, None)]
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=[], labels=[], benchmark=[])
    )
    assert packed.collect() == [] and packed.columns[-2:] == ["sequence_id", "offset"]


def test_cli_runs_query(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=[(1, "one\ntwo"), (2, "one\ntwo")])
    main(
        ["line_dedup", "--tables", corpus_dir, "--output", f"{corpus_dir}/cleaned"],
        spark,
    )
    assert sorted(spark.read.parquet(f"{corpus_dir}/cleaned").collect()) == [
        (1, 2, 0, "one\ntwo"),
        (2, 2, 2, ""),
    ]
