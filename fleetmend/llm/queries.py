"""Report queries that run each operator on full tables with its production settings.

Each query takes a Spark session and a directory that stores each table as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmend.llm import (
    chat,
    decontamination,
    embeddings,
    extraction,
    language,
    lines,
    packing,
    sharding,
    simhash,
    substrings,
)
from fleetmend.llm.frames import text_or_empty
from fleetmend.llm.tokens import read_vocabulary
from fleetmend.sources.scratch import output_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return lines.dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and label all of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_languages(
        docs, language.LanguageModel.fit(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Tokenize and pack the documents, returning the sequence id and offset of each piece."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = read_vocabulary(VOCABULARY_FILE, tokenizers)
    pieces = packing.tokenize_into_pieces(docs, vocabulary, END_OF_DOCUMENT_ID).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(pieces, packing.estimate_packing_groups(docs))


def balanced_shards(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rebalance the map in ``out/shard_map`` and assign each document a shard and position."""
    docs = read_table(spark, data_dir, "documents")
    map_dir = f"{output_folder(spark, out)}/shard_map"
    current_map = sharding.ShardMap.load(
        spark, map_dir
    ) or sharding.ShardMap.round_robin(SHARDS)
    shard_map = sharding.rebalance_shards(current_map, docs, SHARDS)
    shard_map.save(spark, map_dir)
    digests = sharding.assign_shards(docs, shard_map).select(
        "doc_id",
        sharding.stored_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    return sharding.with_positions(digests).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the output's turns and the text selected by its loss mask."""
    formatted = F.col("formatted")
    serialized_turns = F.transform(
        chat.parse_turns(formatted),
        lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit("")),
    )
    loss_text = F.array_join(
        chat.extract_masked_texts(formatted, F.col("loss_mask")), ""
    )
    return (
        chat.format_turns(turns)
        .withColumns({"written": serialized_turns, "trained": loss_text})
        .select(
            "conv_id",
            F.size("written").cast("long").alias("n_turns"),
            _sha256(F.array_join("written", "")).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            _sha256(F.col("trained")).alias("loss_sha256"),
            F.length(formatted).cast("long").alias("formatted_chars"),
        )
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vector's neighbours with cosine similarity >= 0.9 and keep one per cluster."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extraction.extract_articles(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, count the removed words and hash the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), r"\s\s+|[\t-\r]", " "))
    return substrings.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matching items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination = decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    item_list = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(item_list).alias("items_sha256"),
        "contaminated",
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
