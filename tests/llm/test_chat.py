"""Tests for reply trees and chat template formatting. All messages are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from ebbline.llm.chat_template import (
    format_branches,
    format_reply_trees,
    extract_loss_texts,
    parse_turns,
)
from ebbline.llm.reply_trees import select_best_branches, build_linear_branches
from ebbline.runtime import create_local_dataframe
from tests.comparing import physical_plan
from tests.llm.corpora import with_conflicting_columns

MESSAGE_FIELDS = {"role": "string", "text": "string"}


def make_messages_df(spark, rows):
    id_fields = dict.fromkeys(["conv_id", "message_id", "parent_id"], "bigint")
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, {**id_fields, **MESSAGE_FIELDS, "score": "double"}
        )
    )


def random_tree(conv_id: int, size: int) -> list[tuple]:
    rng = random.Random(conv_id)
    parents = [
        None,
        *(rng.randrange(max(node - 4, 0), node) for node in range(1, size)),
    ]
    return [
        (conv_id, node, parent, "user", str(node), float(rng.randint(0, 2)))
        for node, parent in enumerate(parents)
    ]


def ranked_paths(tree: list[tuple]) -> list[list[int]]:
    def get_path(node: int | None) -> list[int]:
        return [] if node is None else [*get_path(tree[node][2]), node]

    paths = [get_path(leaf) for leaf in {*range(len(tree))} - {row[2] for row in tree}]
    return sorted(
        paths, key=lambda p: (-sum(tree[n][-1] for n in p) / len(p), -len(p), p[-1])
    )


@pytest.mark.parametrize("per_tree", [2, None])
def test_best_branches_match_recursive_traversal(spark_at_scale, per_tree):
    trees = [
        random_tree(conv_id, size) for conv_id, size in enumerate([1, 2, 3, 9, 20, 30])
    ]
    expected = [
        (conv_id, branch, turn, str(node))
        for conv_id, tree in enumerate(trees)
        for branch, path in enumerate(ranked_paths(tree)[:per_tree], 1)
        for turn, node in enumerate(path)
    ]
    actual_df = select_best_branches(
        make_messages_df(spark_at_scale, sum(trees, [])), per_tree
    )
    assert (
        sorted(actual_df.select("conv_id", "branch", "turn", "text").collect())
        == expected
    )


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 2, 1, "assistant", "better", 4.0),
        (1, None, 2, "user", "nameless", 9.0),
        *(
            (2, node, parent, "user", "circling", 1.0)
            for node, parent in [(1, 2), (2, 1), (3, 2)]
        ),
        (3, 1, 1, "user", "its own parent", 1.0),
        *[(None, 1, None, None, None, float("nan"))] * 2,
    ]
    assert Counter(select_best_branches(make_messages_df(spark, rows)).collect()) == {
        (1, 1, 2.0, 0, "user", "orphan"): 1,
        (1, 1, 2.0, 1, "assistant", "better"): 1,
        (None, 1, 0.0, 0, "", ""): 1,
    }
    assert format_reply_trees(make_messages_df(spark, rows).limit(0)).collect() == []


def test_formats_best_reply_with_loss_mask(spark):
    rows = [
        (1, 1, None, "user", "h\N{LATIN SMALL LETTER I WITH ACUTE}", 0.0),
        (1, 2, 1, "assistant", "go away", -1.0),
        (1, 3, 1, "assistant", "a<|b", 1.0),
    ]
    formatted_df = format_reply_trees(make_messages_df(spark, rows))
    [row] = formatted_df.collect()
    assert row.text == (
        "<|im_start|>user\nh\N{LATIN SMALL LETTER I WITH ACUTE}<|im_end|>\n"
        "<|im_start|>assistant\na<\\|b<|im_end|>\n"
    )
    assert [row.text.encode()[start:end] for start, end in row.loss_spans] == [
        b"a<\\|b"
    ]
    assert not re.search("Python|Pandas|Arrow|Cartesian", physical_plan(formatted_df))


def test_message_text_is_shuffled_exactly_twice(spark_at_scale):
    rows = [(1, 1, None, "user", "hello", 0.0), (2, 1, None, "user", "goodbye", 0.0)]
    plan = physical_plan(format_reply_trees(make_messages_df(spark_at_scale, rows)))
    exchange_inputs = re.findall(r"\) Exchange\nInput(.*)", plan)
    assert (
        sum(bool(re.search("text#|max#|best#", columns)) for columns in exchange_inputs)
        == 2
    )


def test_adversarial_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        *"<|\\\nn> $",
        "\N{GRINNING FACE}",
    ]

    def generate_random_text() -> str | None:
        return rng.choice(
            [None, *("".join(rng.choices(fragments, k=size)) for size in range(7))]
        )

    rows = [
        (
            conv_id,
            rng.choice([None, *range(5)]),
            rng.choice(["assistant", generate_random_text()]),
            generate_random_text(),
        )
        for conv_id in range(80)
        for _ in range(rng.randint(1, 7))
    ]
    rows += [rows[0], (80, 0, "assistant", "<|" * 200_000)]
    turns_df = create_local_dataframe(
        spark, rows, {"conv_id": "bigint", "turn": "bigint", **MESSAGE_FIELDS}
    )
    text_col = col("text")
    spans_col = col("loss_spans")
    formatted_df = format_branches(
        build_linear_branches(with_conflicting_columns(turns_df))
    )
    parsed_df = formatted_df.select(
        "conv_id",
        text_col,
        parse_turns(text_col),
        extract_loss_texts(text_col, spans_col),
    )

    normalized_rows = sorted(
        (conv_id, 9 if turn is None else turn, role or "", content or "")
        for conv_id, turn, role, content in rows
    )
    assert len(conversations := parsed_df.collect()) == 81
    for conv_id, formatted_text, parsed_turns, loss_texts in conversations:
        expected_turns = [row[2:] for row in normalized_rows if row[0] == conv_id]
        assert parsed_turns == expected_turns and formatted_text.count("<|") == 2 * len(
            expected_turns
        )
        assert loss_texts == [
            content for role, content in expected_turns if role == "assistant"
        ]
