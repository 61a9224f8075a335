"""Small test corpora and reference implementations. All texts are synthetic."""

import re
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ung keit ein ver ü ä ber ge zu pf tz".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row key node line lines words verdict one kept staying _slice a.b".split()
)

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\n\r\x0b\x0c",
    "!?",
    "É É \U0001f600 İ",
    "a",
    "A",
]


def generate_text(rng: Random, n_words: int, language: str = "en") -> str:
    """Generate a text of random words, each with two to four syllables."""
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(2, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def replace_words(rng: Random, text: str, n_replacements: int = 1) -> str:
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and ``CLASHING_COLUMNS``."""
    docs_df = make_dataframe(spark, "doc_id long, text string", rows).repartition(3)
    return docs_df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_extra_columns_kept(rows: Sequence) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def least_reachable(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def assert_equals_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the columns and rows match a DuckDB query over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df.collect(), expected.fetchall())
