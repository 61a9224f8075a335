"""Tests that each corpus pipeline stage removes exactly the content it targets."""

import os
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetmend.sources.scratch import materialize
from tests.llm import corpus
from tests.support import make_dataframe

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files"
)

BENCHMARK_TEXT = corpus.generate_text(Random(0), 30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = make_dataframe(
        spark, "item_id long, text string", [(1, BENCHMARK_TEXT)]
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def make_labelled_documents(spark, rows):
    lang = F.when(F.col("doc_id") != 2, "en")
    columns = {
        "lang": lang,
        "n_chars": F.length("text").cast("long"),
        "score": F.lit("own"),
    }
    return corpus.make_documents(spark, rows).withColumns(columns)


def test_each_stage_produces_expected_output(spark, folder):
    rng = Random(1)
    first, second, long_text, footer = (
        corpus.generate_text(rng, size) for size in (80, 80, 20_000, 10)
    )
    rewrapped = "\n".join(" ".join(first.split()[i : i + 10]) for i in range(0, 80, 10))
    rows = [
        (1, first),
        (1, first),
        (2, f"{second}\n{footer}"),
        (3, f"{long_text}\n{footer}."),
    ]
    rows += [(4, None), (5, ""), (6, "1234 ..."), (7, second), (8, rewrapped)]
    rows += [
        (9, f"{corpus.generate_text(rng, 50)} {BENCHMARK_TEXT}"),
        (None, corpus.generate_text(rng, 30)),
    ]
    docs, ids_by_stage = make_labelled_documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = materialize(stage(spark, docs, folder))
        assert filtered_docs.dtypes == docs.dtypes
        docs = filtered_docs
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert ids_by_stage == [
        [0, 1, 1, 2, 3, 7, 8, 9],
        [0, 1, 1, 2, 3, 8, 9],
        [0, 1, 2, 3, 9],
        [0, 1, 2, 3],
    ]
    corpus.assert_extra_columns_kept(docs.collect())
    assert docs.filter("doc_id = 3")["text", "n_chars", "score"].first() == (
        long_text,
        len(long_text),
        "own",
    )
    pieces = corpus_pipeline.pack_documents(spark, docs, folder).collect()
    assert {piece.doc_id for piece in pieces} == {None, 1, 2, 3}
    assert all(
        len(piece.ids) == 4 * piece.length <= 4 * (2048 - piece.offset)
        for piece in pieces
    )


def test_language_filter_does_not_require_a_label(spark, folder):
    docs = make_labelled_documents(spark, [(2, "é"), (2, "1")])
    filtered_docs = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert [row.text for row in filtered_docs.collect()] == ["é"]


def test_empty_input_passes_through_all_stages(spark, folder):
    make_labelled_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
