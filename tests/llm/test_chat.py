"""Tests for reply tree paths and the chat template. All turns are synthetic."""

from random import Random

from pyspark.sql import functions as F

from fleetmend.llm import chat
from fleetmend.llm.reply_trees import (
    build_reply_chains,
    select_best_paths,
    rank_paths,
    with_messages,
)
from tests.support import assert_same_rows, get_physical_plan, make_dataframe

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def make_messages(spark, rows):
    """Create a messages DataFrame from ``(conv_id, message_id, parent_id, score)`` tuples."""
    full_rows = [(*ids, "user", f"text {ids[1]}", score) for *ids, score in rows]
    return make_dataframe(spark, MESSAGE_SCHEMA, full_rows).withColumns(
        {"node": F.lit(1), "above": F.lit(2)}
    )


def test_branch_ranking_matches_brute_force(spark):
    rng, rows, expected = Random(1), [], []
    for conv_id, size in enumerate([1, 2, 9, 60]):
        paths, scores = {}, {}
        for message_id in rng.sample(range(100), size):
            parent_id = rng.choice(list(paths)[-3:]) if paths else None
            paths[message_id] = [*paths.get(parent_id, []), message_id]
            scores[message_id] = rng.randint(0, 2)
            rows.append((conv_id, message_id, parent_id, scores[message_id]))
        internal_nodes = {
            message_id for path in paths.values() for message_id in path[:-1]
        }
        ranked = sorted(
            (-sum(map(scores.get, path)) / len(path), -len(path), leaf)
            for leaf, path in paths.items()
            if leaf not in internal_nodes
        )
        for branch, (*_, leaf) in enumerate(ranked[:3], 1):
            expected += [(conv_id, branch, *step) for step in enumerate(paths[leaf])]
    result_df = select_best_paths(make_messages(spark, rows), paths_per_tree=3)
    assert_same_rows(
        result_df["conv_id", "branch", "position", "message_id"].collect(), expected
    )


def test_orphans_become_roots_and_cycles_are_dropped(spark):
    rows = [
        (1, 5, 99, None),
        (1, 6, 5, 1),
        (1, 6, 5, 3),
        (1, 7, 6, 3),
        (None, None, None, 1),
    ]
    rows += [(2, 1, 2, 0), (2, 2, 1, 0), (2, 3, 2, 0), (2, 4, 4, 0), (2, 8, None, 4)]
    result_df = select_best_paths(make_messages(spark, rows), paths_per_tree=None)
    assert_same_rows(
        result_df["conv_id", "path_score", "position", "message_id"].collect(),
        [
            (1, 2.0, 0, 5),
            (1, 2.0, 1, 6),
            (1, 2.0, 2, 7),
            (2, 4.0, 0, 8),
            (None, 1.0, 0, None),
        ],
    )


def test_prefiltering_large_trees_returns_same_messages(spark):
    rows = [
        (conv_id, i, i // 3 if i else None, i % 7)
        for conv_id in (1, None)
        for i in range(30)
    ]
    messages_df = make_messages(
        spark, [*rows, *rows[:9], (2, 1, None, 0), (2, None, 1, 0)]
    )
    paths_df = rank_paths(messages_df, paths_per_tree=2)
    expected = [
        (*step, "user", f"text {step.message_id}") for step in paths_df.collect()
    ]
    for size_threshold in (1, 10, 100):
        assert_same_rows(
            with_messages(paths_df, messages_df, size_threshold).collect(), expected
        )


def test_format_turns_matches_chain_formatting_and_preserves_bom(spark):
    texts = ["\ufeffa\U0001f600", None, "\ufffe", "b", "b"]
    rows = [
        (conv_id, i // 2, "assistant", text)
        for conv_id in (1, None)
        for i, text in enumerate(texts)
    ]
    turns_df = make_dataframe(spark, TURN_SCHEMA, rows)
    formatted_df = chat.format_turns(turns_df)
    masked = chat.extract_masked_texts(F.col("formatted"), F.col("loss_mask"))
    chains = chat.format_conversations(build_reply_chains(turns_df)).collect()
    assert {
        row[0]: row[1:]
        for row in formatted_df["conv_id", "formatted", masked].collect()
    } == {
        row.conv_id: (row.formatted, [texts[0], "", "b", "\ufffe", "b"])
        for row in chains
    }


def test_template_delimits_turns_and_masks_assistant_text(spark):
    turns_df = make_dataframe(
        spark, TURN_SCHEMA, [(1, 0, "user", "\U0001f600?"), (1, 1, "assistant", "<|x")]
    )
    formatted_df = chat.format_conversations(build_reply_chains(turns_df))
    (row,) = formatted_df.collect()
    assert row.formatted == (
        "<|im_start|>user\n\U0001f600?<|im_end|>\n<|im_start|>assistant\n<\\|x<|im_end|>\n"
    )
    assert row.loss_mask == [(52, 4)] and "Python" not in get_physical_plan(
        formatted_df
    )


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = Random(2)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        ">",
        "$1",
        "%",
        "+ ",
        "é",
        chat.TURN_START,
        chat.TURN_END,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(300)]
    roles = ["user", "assistant", "assistant", None, *texts[:3]]
    rows = [
        (i % 60, rng.choice([0, 1, 2, None]), rng.choice(roles), text)
        for i, text in enumerate([*texts, None, None, "long " * 100_000])
    ]
    rows += rows[:5]
    turns_df = make_dataframe(spark, TURN_SCHEMA, rows).withColumn(
        "message_id", F.lit("clashes")
    )
    formatted = F.col("formatted")
    result = chat.format_conversations(build_reply_chains(turns_df)).select(
        "conv_id",
        chat.parse_turns(formatted),
        chat.extract_masked_texts(formatted, F.col("loss_mask")),
    )
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    result = result.collect()
    assert len(result) == 60
    for conv_id, parsed, masked in result:
        expected = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert parsed == expected and masked == [
            text for role, text in expected if role == "assistant"
        ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        chat.format_conversations(
            build_reply_chains(make_dataframe(spark, TURN_SCHEMA, []))
        ).collect()
        == []
    )
