"""Turn raw documents into packed training sequences using five ``fleetmend.llm`` stages.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, including extra ones. Every stage accepts
an empty table, and texts are never truncated. Deduplication keeps the document with the smallest
id, with nulls sorted last. Rows with the same id and text are kept or dropped together until the
SimHash stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmend.llm import decontamination, language, lines, packing, simhash
from fleetmend.llm.queries import END_OF_DOCUMENT_ID, VOCABULARY_FILE, read_table
from fleetmend.llm.tokens import read_vocabulary
from fleetmend.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts in unknown languages.

    Drops texts that are null, contain no letters or match no learned language. A null ``lang``
    alone does not drop a row. If no document is labelled, all texts containing letters are kept.
    """
    model = language.LanguageModel.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return language.filter_by_language_score(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first; drop emptied documents and update ``n_chars``."""
    return lines.drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near-duplicates, using a SimHash Hamming distance of at most 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which passages from the ``benchmark`` table cover at least 5% of words."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each a position in a 2048-token sequence."""
    pieces = packing.tokenize_into_pieces(
        docs, read_vocabulary(VOCABULARY_FILE), END_OF_DOCUMENT_ID
    )
    packed = packing.pack_pieces(pieces, packing.estimate_packing_groups(docs))
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
