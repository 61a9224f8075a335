"""Span-level language identification."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetmend.llm.arrays import (
    combined_hash,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
    slice_by_bytes,
)
from fleetmend.llm.frames import once, text_or_empty, unwrap_columns, wrap_columns
from fleetmend.llm.scripts import N_SCRIPTS, Words
from fleetmend.llm.viterbi import decode_spans

UNDETERMINED = "und"

# Character unigrams, bigrams, trigrams and whole words each hash into their own bucket range.
_BUCKET_BITS = 15
_KINDS, _BUCKETS = 4, 2**_BUCKET_BITS
_TRIGRAM_KIND = 2
_NUM_FEATURES = _KINDS * _BUCKETS

_UNSEEN_SHARE = 0.01
_MIN_SCRIPT_SHARE = 0.02
_WRONG_SCRIPT_LETTER_SCORE = -10.0
_BYTES_PER_BATCH = 2**18

# A language's profile is its most frequent trigrams. A span is penalized if it has less than this
# fraction of the expected profile hits. Each text is allowed a small shortfall to spare short ones.
_PROFILE_SIZE = 2048
_MIN_PROFILE_FRACTION = 0.3
_ALLOWED_SHORTFALL = 10

_SPAN_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]
)
_PREDICTION_TYPE = pa.struct(
    [("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(_SPAN_TYPE))]
)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes over hashed character n-grams and words, using under 1 MB per language."""

    languages: tuple[str, ...]  # sorted by amount of training text, descending
    writes: (
        np.ndarray
    )  # [language, script]: whether the language is written in the script
    log_chances: np.ndarray  # [language, feature]: log-probabilities
    shortfalls: np.ndarray  # [language, trigram]: contribution to the profile shortfall

    @classmethod
    def fit(cls, training_df: DataFrame, max_languages: int = 256) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns, ignoring rows where either is missing.

        Tasks count features, and only the totals are collected. To bound the model's size, more
        than ``max_languages`` distinct labels raise a ``ValueError``.
        """
        training_df = training_df.select(F.col("lang").cast("string"), "text").where(
            "lang IS NOT NULL"
        )
        if training_df.select("lang").distinct().count() > max_languages:
            raise ValueError(
                f"the column lang has more than {max_languages} different values"
            )
        sums = (
            training_df.mapInArrow(_count_features, "lang string, feature long, n long")
            .groupBy("lang", "feature")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        languages = sorted(sums["lang"].unique().to_pylist())
        rows = pc.index_in(sums["lang"], pa.array(languages, pa.string())).to_numpy()
        counts = np.zeros((len(languages), _NUM_FEATURES + N_SCRIPTS), np.float32)
        counts[rows, sums["feature"].to_numpy()] = sums["n"].to_numpy()
        order = np.argsort(-counts[:, _NUM_FEATURES:].sum(axis=1), kind="stable")
        feature_counts = counts[order, :_NUM_FEATURES].reshape(-1, _KINDS, _BUCKETS)
        script_counts = counts[order, _NUM_FEATURES:]
        frequencies = feature_counts / feature_counts.sum(axis=2, keepdims=True)
        return cls(
            tuple(languages[row] for row in order),
            script_counts
            >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
            # All feature kinds cover the same letters, so together they count as one observation.
            np.log(frequencies + _UNSEEN_SHARE / _BUCKETS).reshape(-1, _NUM_FEATURES)
            / _KINDS,
            _profile_shortfalls(frequencies[:, _TRIGRAM_KIND]),
        )

    def label(self, texts: Sequence[str], switch_penalty: float) -> Iterator[tuple]:
        """Yield each text's main language, its score and its spans."""
        words = Words.of(texts)
        script_mask = self.writes[:, words.scripts]
        scores, shortfalls = self._word_scores(words, script_mask)
        word_offsets = np.searchsorted(words.starts, words.text_starts).tolist()
        for text_start, (start, end) in zip(words.text_starts, pairwise(word_offsets)):
            word_slice = slice(start, end)
            if start == end or not self.languages:
                yield UNDETERMINED, 0.0, []
            else:
                word_extents = (
                    words.starts[word_slice] - text_start,
                    words.lengths[word_slice],
                )
                word_stats = (
                    scores[:, word_slice],
                    shortfalls[:, word_slice],
                    script_mask[:, word_slice],
                )
                yield self._verdict(*word_stats, *word_extents, switch_penalty)

    def _word_scores(
        self, words: Words, script_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return scores and shortfalls as two ``[language, word]`` matrices.

        Scores are log-likelihoods relative to the word's best language. Shortfalls measure how far
        the word is below the required number of trigrams from the language's profile.
        """
        scores, shortfalls = np.zeros((2, *script_mask.shape), np.float32)
        for chunk, char_features, word_features in _extract_features(words):
            letter_offsets = lengths_to_offsets(words.lengths[chunk])[:-1]
            for language in np.flatnonzero(script_mask[:, chunk].any(axis=1)):
                weights = self.log_chances[language]
                ngram_scores = np.add.reduceat(
                    weights.take(char_features).sum(axis=0), letter_offsets
                )
                scores[language, chunk] = ngram_scores + weights.take(word_features)
                trigram_shortfalls = self.shortfalls[language].take(
                    char_features[_TRIGRAM_KIND] - _TRIGRAM_KIND * _BUCKETS
                )
                shortfalls[language, chunk] = np.add.reduceat(
                    trigram_shortfalls, letter_offsets
                )
        best_scores = scores.max(axis=0, where=script_mask, initial=-np.inf)
        return (
            np.where(
                script_mask,
                scores - best_scores,
                _WRONG_SCRIPT_LETTER_SCORE * words.lengths,
            ),
            np.where(script_mask, shortfalls, 0),
        )

    def _verdict(
        self,
        scores: np.ndarray,
        shortfalls: np.ndarray,
        script_mask: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        switch_penalty: float,
    ) -> tuple:
        candidates = np.flatnonzero(script_mask.any(axis=1))
        if not len(candidates):
            return self.languages[0], 0.0, []
        scores = scores[candidates]
        n_letters = lengths.sum()
        spans, (letter_counts, penalized_counts) = [], np.zeros(
            (2, len(self.languages))
        )
        for start, end, candidate in decode_spans(scores, switch_penalty):
            language = candidates[candidate]
            span_scores = scores[:, start:end].sum(axis=1)
            likelihoods = np.exp(span_scores - span_scores.max())
            n_script_letters = lengths[start:end].sum(
                where=script_mask[language, start:end]
            )
            weighted_count = (
                n_script_letters * likelihoods[candidate] / likelihoods.sum()
            )
            allowed_shortfall = _ALLOWED_SHORTFALL * n_script_letters / n_letters
            excess_shortfall = shortfalls[language, start:end].sum() - allowed_shortfall
            letter_counts[language] += weighted_count
            penalized_counts[language] += weighted_count * np.exp(
                -max(0, excess_shortfall)
            )
            span_end = starts[end - 1] + lengths[end - 1]
            spans.append((starts[start], span_end, self.languages[language]))
        main_idx = letter_counts.argmax()
        return (
            self.languages[main_idx],
            min(1.0, penalized_counts[main_idx] / n_letters),
            spans,
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to every row, based only on its ``text``.

    The scripts in a text determine its candidate languages. Each word is scored for each candidate,
    and Viterbi decoding with a ``switch_penalty`` (in nats) per language change produces ``spans``:
    ``start`` and exclusive ``end`` in code points, and ``lang``. ``lang_pred`` is the language
    covering the most letters; ``score`` is the fraction it covers, weighted by span confidence.
    Spans that poorly match their language's trigram profile do not count, so noise and languages
    unlike any seen in training get the nearest language with a score near 0.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    is empty. A text entirely in scripts that no trained language uses gets the most common
    language, score 0 and no spans. Ties also resolve to the more common language.
    """
    return unwrap_columns(
        _with_language_predictions(docs, model, switch_penalty),
        lang_pred=F.col("verdict.lang"),
        score=F.col("verdict.score"),
        spans=F.col("verdict.spans"),
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.25,
    switch_penalty: float = 15.0,
) -> DataFrame:
    """Return, unchanged, the rows with an identified language scoring at least ``min_score``."""
    is_accepted = (F.col("verdict.lang") != UNDETERMINED) & (
        F.col("verdict.score") >= min_score
    )
    return unwrap_columns(
        _with_language_predictions(docs, model, switch_penalty).where(is_accepted)
    )


def _with_language_predictions(
    docs: DataFrame, model: LanguageModel, switch_penalty: float
) -> DataFrame:
    if switch_penalty < 0:
        raise ValueError("switch_penalty must not be negative")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict_languages(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        chunks = (
            texts[chunk].to_pylist()
            for chunk in slice_by_bytes(texts, _BYTES_PER_BATCH)
        )
        predictions = [
            pred
            for chunk in chunks
            for pred in local_model.label(chunk, switch_penalty)
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    return wrap_columns(docs, verdict=once(predict_languages(text_or_empty())))


def _profile_shortfalls(frequencies: np.ndarray) -> np.ndarray:
    """Return each trigram's shortfall: the required profile coverage, minus 1 if in the profile.

    Profiles are rank-based, so they are robust to heavily duplicated text. A profile that is
    incomplete for lack of training data covers less of any new text, so less coverage is required.
    """
    cutoff = np.sort(frequencies, axis=1)[:, -_PROFILE_SIZE, None]
    in_profile = (frequencies >= cutoff) & (frequencies > 0)
    coverage = frequencies.sum(axis=1, where=in_profile, keepdims=True)
    fill_ratio = np.minimum(1, in_profile.sum(axis=1, keepdims=True) / _PROFILE_SIZE)
    return (_MIN_PROFILE_FRACTION * coverage * np.sqrt(fill_ratio) - in_profile).astype(
        np.float32
    )


def _extract_features(words: Words) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield hashed features in chunks of words: three n-grams per letter and one hash per word."""

    def to_bucket(kind: int, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64) + kind * _BUCKETS

    for chunk in slice_by_weight(words.lengths, _BYTES_PER_BATCH):
        positions = concat_ranges(words.starts[chunk], words.lengths[chunk])
        prev_char, char, next_char = (
            words.characters[positions + shift] for shift in (-1, 0, 1)
        )
        bigrams = combined_hash(char, prev_char)
        trigrams = combined_hash(char, prev_char, next_char)
        char_features = np.stack(
            [char % _BUCKETS, to_bucket(1, bigrams), to_bucket(2, trigrams)]
        )
        word_hashes = np.add.reduceat(
            trigrams, lengths_to_offsets(words.lengths[chunk])[:-1]
        )
        yield chunk, char_features, to_bucket(3, word_hashes)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each language's feature counts, followed by its letter counts per script."""
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_NUM_FEATURES + N_SCRIPTS, np.int64)
    )
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language)).drop_null()
            lang_counts = counts[language.as_py()]
            for chunk in slice_by_bytes(texts, _BYTES_PER_BATCH):
                words = Words.of(texts[chunk].to_pylist())
                for _, char_features, word_features in _extract_features(words):
                    lang_counts += np.bincount(
                        np.append(char_features, word_features),
                        minlength=len(lang_counts),
                    )
                np.add.at(lang_counts[_NUM_FEATURES:], words.scripts, words.lengths)
    for language, lang_counts in counts.items():
        feature_ids = np.flatnonzero(lang_counts)
        labels = pa.repeat(language, len(feature_ids))
        yield pa.record_batch(
            {"lang": labels, "feature": feature_ids, "n": lang_counts[feature_ids]}
        )
