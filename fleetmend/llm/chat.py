"""Format conversations as ChatML training text with a loss mask, using only the DataFrame API.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. To prevent special token
injection, a backslash is inserted between every ``<`` and ``|`` separated by zero or more
backslashes, and roles are URL-encoded. Parsing reverses both losslessly.
"""

import codecs
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmend.llm.frames import text_or_empty
from fleetmend.llm.reply_trees import (
    build_reply_chains,
    select_best_paths,
    rank_paths,
    with_messages,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_UTF32_WIDTH, _UTF32_MARK = 4, codecs.BOM_UTF32_BE


def format_conversations(
    messages: DataFrame, paths_per_tree: int | None = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format each reply tree path chosen by ``select_best_paths`` as one conversation.

    Returns ``conv_id``, ``branch``, ``path_score``, ``n_turns``, ``formatted`` and ``loss_mask``.
    The mask holds the zero-based ``start`` and ``length``, in code points, of each ``trained_role``
    message. A null role or text is rendered as an empty string. Texts are never truncated.
    """
    return format_paths(select_best_paths(messages, paths_per_tree), trained_role)


def format_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` like ``format_conversations``.

    A reply chain's structure is independent of its content, so paths are computed without the text.
    """
    paths = rank_paths(build_reply_chains(turns.withColumn("text", F.lit(""))))
    return format_paths(with_messages(paths, build_reply_chains(turns)), trained_role)


def format_paths(
    path_messages: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Aggregate ``select_best_paths`` output into one ``format_conversations`` row per path."""
    path_keys = ("conv_id", "branch")
    header = F.concat(
        F.lit(TURN_START), F.url_encode(text_or_empty("role")), F.lit("\n")
    )
    running_window = (
        Window.partitionBy(*path_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    body_start = F.col("end") - len(TURN_END) - F.length("body")
    mask_span = F.struct(
        body_start.cast("int").alias("start"), F.length("body").alias("length")
    )
    turns = F.sort_array(F.collect_list(F.struct("position", "turn")))
    return (
        path_messages.withColumns(
            {"head": header, "body": _escape_special_tokens(text_or_empty())}
        )
        .withColumn(
            "end",
            F.sum(F.length("head") + F.length("body") + len(TURN_END)).over(
                running_window
            ),
        )
        .withColumn("turn", F.concat("head", "body", F.lit(TURN_END)))
        .withColumn("masked", F.when(F.col("role") == trained_role, mask_span))
        .groupBy(*path_keys, "path_score")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(turns["turn"], "").alias("formatted"),
            F.sort_array(F.collect_list("masked")).alias("loss_mask"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"),
            _unescape_special_tokens(parts[1]).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Extract the original text of each span in a loss mask.

    The conversation is encoded once as UTF-32, since each UTF-8 substring would scan from the start.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substr(
            utf32, _UTF32_WIDTH * span.start + 1, _UTF32_WIDTH * span.length
        )
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
        return _unescape_special_tokens(
            F.decode(F.concat(F.lit(_UTF32_MARK), span_bytes), "UTF-32")
        )

    encoded = F.array(F.encode(formatted, "UTF-32"))
    return F.transform(
        encoded,
        lambda utf32: F.transform(loss_mask, lambda span: extract_span(utf32, span)),
    )[0]


def _escape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")
