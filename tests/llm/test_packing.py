"""Tests for token ids against the tokenizers library, and packing against brute-force best fit."""

import os
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetmend.llm import packing
from fleetmend.llm.queries import VOCABULARY_FILE
from fleetmend.llm.tokens import Encoder, read_vocabulary
from tests.llm import corpus

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files"
)

FRAGMENTS = [*" \n\t\r\x00\x1c\x85\xa0   　é£—の\U0001f600'1.", " ", "  ", "s", "the"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(VOCABULARY_FILE)


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = read_vocabulary(request.param)
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


def test_special_token_in_input_is_encoded_as_plain_text(vocabulary):
    (ids,) = Encoder(vocabulary).encode(pa.array(["<|endoftext|>"]))
    assert (
        len(ids) > 1
        and Tokenizer.from_str(vocabulary).decode(ids.tolist()) == "<|endoftext|>"
    )


@settings(deadline=None)
@given(st.integers(1, 33), st.lists(st.integers(0, 100)))
def test_best_fit_selects_fullest_sequence_with_capacity(window, draws):
    lengths = [1 + draw % window for draw in draws]
    used_tokens = defaultdict(int)
    for length, (sequence_id, offset) in zip(
        lengths, packing.pack_best_fit(lengths, window)
    ):
        expected_offset = max(
            (used for used in used_tokens.values() if used + length <= window),
            default=0,
        )
        assert offset == used_tokens[sequence_id] == expected_offset
        used_tokens[sequence_id] += length


def test_documents_round_trip_through_densely_packed_sequences(spark, vocabulary):
    rng = Random(1)
    tokenizer = Tokenizer.from_str(vocabulary)
    texts = [corpus.generate_text(rng, rng.randint(1, 40)) for _ in range(300)]
    texts += [corpus.generate_text(rng, 20_000), " the" * 63, *corpus.EDGE_CASE_TEXTS]
    pieces = packing.tokenize_into_pieces(
        corpus.make_documents(spark, enumerate(texts)), vocabulary, 1, 64
    )
    sequences = packing.assemble_sequences(
        packing.pack_pieces(pieces, 3, 64), 64, pad_id=7
    ).collect()
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids, position = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == position and piece.start % 64 == 0
            position += piece.length
            pieces_by_doc[piece.doc_id][piece.start] = ids[piece.offset : position]
        assert position == sequence.n_tokens and ids[position:] == [7] * (64 - position)
    for doc_id, text in enumerate(texts):
        token_ids = [
            token_id
            for _, ids in sorted(pieces_by_doc[doc_id].items())
            for token_id in ids
        ]
        assert token_ids == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    assert sum(sequence.n_tokens for sequence in sequences) >= 0.98 * 64 * len(
        sequences
    )


def test_packs_duplicate_rows_and_null_ids_independently_of_partitioning(
    spark, vocabulary
):
    rows = [(None, "a b"), (None, None), (1, "a"), (1, "a"), (2, "a b c")]
    pieces = packing.tokenize_into_pieces(
        corpus.make_documents(spark, rows), vocabulary, 1, 4
    )
    for n_partitions in (1, 4):
        packed = packing.pack_pieces(pieces.repartition(n_partitions), 1, 4)
        placements = packed.select("sequence_id", "offset", "doc_id").collect()
        assert sorted(placements) == [
            (0, 0, 2),
            (1, 0, None),
            (1, 3, None),
            (2, 0, 1),
            (2, 2, 1),
        ]


def test_empty_input_returns_no_sequences(spark, vocabulary):
    docs = corpus.make_documents(spark, [])
    packed = packing.pack_pieces(
        packing.tokenize_into_pieces(docs, vocabulary, 1),
        packing.estimate_packing_groups(docs),
    )
    assert packing.assemble_sequences(packed).collect() == []
