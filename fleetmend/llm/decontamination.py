"""Detect benchmark contamination in training documents by winnowing, using only the DataFrame API."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmend.llm.frames import (
    document_key,
    once,
    split_by_hash_filter,
    text_or_empty,
    unwrap_columns,
    wrap_columns,
)
from fleetmend.llm.spans import total_span_length, merge_spans
from fleetmend.sources.scratch import materialize

# A word is a run of ASCII alphanumeric or non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

# Above this count, benchmark fingerprints use a shuffle join. Each takes about 32 bytes.
MAX_BROADCAST_FINGERPRINTS = 4_000_000

_POSITION_MASK = 2**32 - 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20
) -> DataFrame:
    """Flag document words covered by an n-gram of ``window`` words shared with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching ignores ASCII case and punctuation.
    Items shorter than ``window`` must match in full; items with no words never match.

    Every row is returned with ``n_words``, ``n_hit``, ``hits`` (spans of word positions), ``items``
    (sorted ids of matching items) and ``contaminated`` (at least one in ``words_per_hit`` words
    matches). Items with a null id produce hits but are not listed, and ids are deduplicated.
    Null or empty texts have no words and are clean, as are all texts if the benchmark is empty.
    Duplicate rows are preserved, and output columns replace input columns of the same name.
    """
    hits = F.coalesce("spans", F.array())
    docs_with_hits = _with_hits(docs, benchmark, window).withColumn(
        "n_words", once(_count_words())
    )
    return unwrap_columns(
        docs_with_hits,
        n_words=F.col("n_words"),
        n_hit=total_span_length(hits),
        hits=hits,
        items=F.coalesce("items", F.array()),
        contaminated=_is_contaminated(F.col("n_words"), words_per_hit),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20
) -> DataFrame:
    """Drop rows that ``find_contamination`` flags as contaminated, leaving the rest unchanged."""
    docs_with_hits = _with_hits(docs, benchmark, window)
    return unwrap_columns(
        docs_with_hits.filter(~_is_contaminated(_count_words(), words_per_hit))
    )


def find_shared_passages(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``, ``item_id``) covering every matching window.

    Both sides are winnowed, so any shared window has a common fingerprint, called a seed. Only
    documents with a seed are shuffled, and each seed is extended word by word in both directions.
    Items shorter than ``window`` use a smaller guarantee threshold, rounded down to a power of two.
    """
    if window < 1:
        raise ValueError("window must be positive")
    n_words = F.size("words")
    item_threshold = F.when(n_words >= window, window).otherwise(
        F.pow(2, F.length(F.bin(n_words)) - 1)
    )
    items = (
        benchmark.select("item_id", _tokenize_words("text"))
        .filter(n_words > 0)
        .withColumns(
            {
                "needed": F.least(n_words, F.lit(window)),
                "span": item_threshold.cast("int"),
            }
        )
    )
    thresholds = sorted(
        row.span for row in items.select("span").distinct().collect()
    ) or [window]
    item_seeds = materialize(
        _union(
            [
                winnow(items.filter(F.col("span") == threshold), threshold)
                for threshold in thresholds
            ]
        ).select(
            "fingerprint", "item_id", "needed", _seed_context(window).alias("in_item")
        )
    )
    benchmark_fingerprints = item_seeds.select("fingerprint").distinct()
    if item_seeds.count() <= MAX_BROADCAST_FINGERPRINTS:
        benchmark_fingerprints = F.broadcast(benchmark_fingerprints)

    texts = docs.select(document_key().alias("key"), "text")
    words = texts.select("key", _tokenize_words("text"))
    doc_seeds = materialize(
        _union(
            [
                winnow(words, threshold).select("key", "at", "fingerprint")
                for threshold in thresholds
            ]
        )
        .join(benchmark_fingerprints, "fingerprint", "left_semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("at", "fingerprint")).alias("seeds"))
    )
    candidate_docs, _ = split_by_hash_filter(texts, doc_seeds)
    return (
        candidate_docs.join(doc_seeds, "key")
        .select("key", "seeds", _tokenize_words("text"))
        .select("key", "words", F.inline("seeds"))
        .select("key", "at", "fingerprint", _seed_context(window).alias("in_doc"))
        .join(item_seeds, "fingerprint")
        .select(
            "key",
            "item_id",
            "needed",
            (F.col("at") - _count_matching_words("before")).alias("start"),
            (F.col("at") + _count_matching_words("after")).alias("end"),
        )
        .filter(F.col("end") - F.col("start") >= F.col("needed"))
        .drop("needed")
    )


def winnow(rows: DataFrame, guarantee_threshold: int) -> DataFrame:
    """Explode each row into one row per ``fingerprint`` of its ``words``, with position ``at``.

    Keeps the leftmost minimum in each sliding window of k-gram hashes. Each window covers
    ``guarantee_threshold`` words, so texts sharing a passage that long share a fingerprint in it.
    """
    k = guarantee_threshold // 2 + 1
    hashed = _with_sliding_aggregate(
        rows.filter(F.size("words") >= guarantee_threshold),
        "words",
        k,
        F.xxhash64,
        "hashes",
    )
    # Pack the position into the hash's low 32 bits so one minimum both selects and locates the k-gram.
    ranks = F.transform(
        "hashes",
        lambda kgram_hash, pos: F.xxhash64(kgram_hash).bitwiseAND(~_POSITION_MASK)
        + pos,
    )
    ranked = hashed.withColumn("ranks", once(ranks))
    return (
        _with_sliding_aggregate(
            ranked, "ranks", guarantee_threshold - k + 1, F.least, "ranks"
        )
        .withColumn("at", F.explode(F.array_distinct("ranks")))
        .withColumn("at", F.col("at").bitwiseAND(_POSITION_MASK).cast("int"))
        .withColumn("fingerprint", F.xxhash64(F.get("hashes", "at")))
        .drop("hashes", "ranks")
    )


def _with_sliding_aggregate(
    rows: DataFrame, array_col: str, length: int, combine: Callable, name: str
) -> DataFrame:
    """Add an array column aggregating each sliding window of ``length`` items by repeated doubling."""
    rows = rows.withColumn(name, F.col(array_col))
    width = 1
    while width < length:
        step = min(width, length - width)
        left, right = (
            F.slice(name, start, F.size(name) - step) for start in (1, step + 1)
        )
        rows = rows.withColumn(
            name, once(F.zip_with(left, right, lambda a, b: combine(a, b)))
        )
        width += step
    return rows


def _with_hits(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    item_ids = F.sort_array(F.collect_set("item_id")).alias("items")
    hits = materialize(
        merge_spans(find_shared_passages(docs, benchmark, window), item_ids)
    )
    candidate_docs, clean_docs = split_by_hash_filter(
        wrap_columns(docs, key=document_key()), hits
    )
    return candidate_docs.join(hits, "key", "left").unionByName(
        clean_docs, allowMissingColumns=True
    )


def _is_contaminated(n_words: Column, words_per_hit: int) -> Column:
    return F.when(F.col("spans").isNull(), False).otherwise(
        words_per_hit * total_span_length(F.col("spans")) >= n_words
    )


def _tokenize_words(name: str) -> Column:
    lowercased = F.translate(text_or_empty(name), ascii_uppercase, ascii_lowercase)
    return once(F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)).alias("words")


def _count_words() -> Column:
    return F.regexp_count(text_or_empty("row.text"), F.lit(WORD_PATTERN)).cast("long")


def _seed_context(window: int) -> Column:
    """Return a struct of the words before a seed, in reverse order, and the words starting at it."""
    lookback = F.least("at", F.lit(window - 1))
    return F.struct(
        F.reverse(F.slice("words", F.col("at") - lookback + 1, lookback)).alias(
            "before"
        ),
        F.slice("words", F.col("at") + 1, window).alias("after"),
    )


def _count_matching_words(side: str) -> Column:
    """Count the consecutive words that match between document and item on one side of the seed."""
    matches = F.zip_with(
        f"in_doc.{side}", f"in_item.{side}", lambda a, b: a.eqNullSafe(b)
    )
    return F.array_position(F.array_append(matches, False), False).cast("int") - 1


def _union(dfs: list[DataFrame]) -> DataFrame:
    return dfs[0] if len(dfs) == 1 else dfs[0].union(_union(dfs[1:]))
