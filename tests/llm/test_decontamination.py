"""Tests comparing winnowing-based contamination detection with a brute-force n-gram search."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from fleetmend.llm import decontamination, queries
from fleetmend.llm.definitions import BENCHMARK_CONTAMINATION_SQL
from tests.llm import corpus
from tests.support import assert_same_rows, get_physical_plan, settings, make_dataframe

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(re.findall("[0-9a-z\x80-\U0010ffff]+", corpus.ascii_lower(text)))


def reference_search(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - 12) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    widths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        hits = set()
        item_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in ngram_index:
                    hits.update(range(start, start + width))
                    item_ids |= ngram_index[words[start : start + width]] - {None}
        yield doc_id, len(words), len(hits), sorted(item_ids), bool(hits) and 20 * len(
            hits
        ) >= len(words)


@pytest.mark.parametrize("broadcast", [True, False])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast):
    monkeypatch.setattr(
        decontamination, "MAX_BROADCAST_FINGERPRINTS", 10**6 * broadcast
    )
    rng = Random(broadcast)
    texts = [
        corpus.generate_text(rng, size) for size in (1, 2, 3, 7, 12, 13, 14, 40, 40)
    ]
    texts += ["la " * 30, " ".join(rng.choices("ab", k=60)), "École d'été"]
    items = [*enumerate(texts), (8, texts[8]), (20, texts[7])]
    items += [(None, "no id"), (21, None), (22, "?")]

    def sample_excerpt():
        words = rng.choice(texts).split()
        start = rng.choice([0, rng.randrange(len(words))])
        excerpt = words[start : start + rng.choice([12, 13, 14, 99])]
        return rng.choice([" ", ", ", "_\n"]).join(excerpt)

    docs = [
        " ".join(
            rng.choice([sample_excerpt(), sample_excerpt().upper(), "plain"])
            for _ in range(i % 5)
        )
        for i in range(200)
    ]
    docs += [
        f"{texts[5]} {'x ' * size}" for size in (247, 248, 50_000)
    ] + corpus.EDGE_CASE_TEXTS
    docs += [" ".join(rng.choices("ab", k=3000)), "with no id"]
    rows = [*enumerate(docs), (4, docs[4]), (4, docs[9]), (None, texts[8])]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        inputs = corpus.make_documents(spark, rows), make_dataframe(
            spark, ITEM_SCHEMA, items
        )
        result = decontamination.find_contamination(*inputs).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in result
    ]
    assert_same_rows(actual, reference_search(rows, items))
    corpus.assert_extra_columns_kept(result)


def test_winnowing_keeps_a_quarter_of_positions_and_covers_every_window(spark):
    text_df = make_dataframe(
        spark, "text string", [(corpus.generate_text(Random(1), 4000),)]
    )
    fingerprints_df = decontamination.winnow(
        text_df.select(F.split("text", " ").alias("words")), 13
    )
    positions = [row.at for row in fingerprints_df.select("at").collect()]
    assert 900 < len(positions) < 1100 and "Python" not in get_physical_plan(
        fingerprints_df
    )
    assert all(
        0 < curr - prev <= 7 for prev, curr in zip([-1, *positions], [*positions, 3994])
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a"), (2, None)], [])]
)
def test_drops_nothing_when_either_input_is_empty(spark, rows, items):
    inputs = corpus.make_documents(spark, rows), make_dataframe(
        spark, ITEM_SCHEMA, items
    )
    assert_same_rows(
        [row[:2] for row in decontamination.drop_contaminated(*inputs).collect()], rows
    )


def test_report_matches_reference_sql(spark, sample_folder):
    result_df = queries.benchmark_contamination(spark, sample_folder)
    corpus.assert_equals_sql(result_df, sample_folder, BENCHMARK_CONTAMINATION_SQL)
