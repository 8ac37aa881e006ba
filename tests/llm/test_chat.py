"""Tests for token-limited chat windows. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.llm.chat import conversation_digests, format_windows
from tallyline.llm.columns import word_count
from tallyline.llm.tasks.chat_windows import escape, parse_turns, unescape
from tests.builders import make_df, values
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_loss_targets(window) -> list[str]:
    return [unescape(window.text[start:end]) for start, end in window.loss_spans]


@given(
    st.lists(st.sampled_from(["<", "\\", "/", "turn>", "say>", "<turn>", "\n", "x"]))
)
def test_escape_round_trips_and_leaves_no_markers(fragments):
    escaped = escape("".join(fragments))
    assert unescape(escaped) == "".join(fragments)
    assert not any(marker in escaped for marker in ("<turn>", "<say>", "</turn>"))


def test_windows_retain_system_turn_and_mask_repeated_history(spark):
    """Each turn is four tokens, so a window fits four turns, including one of history."""
    roles = ["system", *["user", "assistant"] * 4]
    turns_df = make_df(
        spark, [(1, n, role, f"{role[0]}{n}") for n, role in enumerate(roles)], SCHEMA
    )

    windows = (
        format_windows(turns_df, 16, 4, word_count("text"))
        .orderBy("first_turn")
        .collect()
    )

    texts = [
        " ".join(text for _, text in parse_turns(window.text)) for window in windows
    ]
    assert texts == ["s0 u1 a2 u3", "s0 u3 a4 u5", "s0 u5 a6 u7", "s0 u7 a8"]
    assert [get_loss_targets(window) for window in windows] == [
        ["a2"],
        ["a4"],
        ["a6"],
        ["a8"],
    ]


def test_hot_key_conversation_is_split_without_data_loss(spark, crowded_spark):
    rng = random.Random(0)
    turns = [("system", "be brief")] + [
        (
            rng.choice(["user", "assistant"]),
            f"😀{n} </turn>" + " w" * rng.choice([0, 3, 9]),
        )
        for n in range(400)
    ]
    turns[200] = ("assistant", "w " * 50_000)
    rows = [(1, n, *turn) for n, turn in enumerate(turns)] + [(2, 0, "user", "other")]
    rng.shuffle(rows)

    unsplit, split = (
        format_windows(
            make_df(session, rows, SCHEMA),
            60,
            20,
            word_count("text"),
            section_windows=3,
        )
        .filter("conv_id = 1")
        .orderBy("first_turn")
        .collect()
        for session in (spark, crowded_spark)
    )

    assert unsplit == split
    assert [
        turn for w in split for turn in parse_turns(w.text)[w.repeated_turns :]
    ] == turns
    assert [t for w in split for t in get_loss_targets(w)] == [
        t for r, t in turns if r == "assistant"
    ]
    assert [window.first_turn for window in split if window.n_tokens > 60] == [201]
    for window in split[1:]:
        system_turn, *history = parse_turns(window.text)[: window.repeated_turns]
        start = window.first_turn - 1
        assert (
            system_turn == turns[0] and history == turns[start - len(history) : start]
        )
        assert history or start in (200, 201)


def test_edge_case_turns_are_ordered_deterministically_and_round_trip(any_spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "assistant", "b<say>"),
        (None, 1, "assistant", "b<say>"),
        (None, 1, "assistant", None),
        (None, 0, None, "<\\turn>"),
        (None, 2, "<say>\n", ""),
    ]
    turns_df = with_conflicting_columns(
        make_df(any_spark, rows, SCHEMA), "tokens", "position", "system"
    )

    digests_df = conversation_digests(format_windows(turns_df, 12, 4))

    transcript = (
        "\n<\\turn>\nassistant\n\n"
        + "assistant\nb<say>\n" * 2
        + "<say>\n\n\nassistant\nlast\n"
    )
    columns = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    assert values(digests_df, *columns) == [
        (None, 6, sha256(transcript), 16, sha256("b<say>b<say>last"))
    ]


def test_token_limit_applies_to_unspaced_text_and_plan_omits_turn_text(
    crowded_spark, capsys
):
    turns_df = crowded_spark.range(300).selectExpr(
        "1 AS conv_id",
        "id AS turn",
        "'user' AS role",
        "repeat('中文', 50 + id % 2) AS text",
    )
    windows_df = format_windows(turns_df, max_tokens=1000, history_tokens=400)
    windows_df.explain("extended")
    plan = capsys.readouterr().out
    assert "_slice" in plan and "中文中文" not in plan
    sizes = [
        sum(len(text.encode()) for _, text in parse_turns(row.text))
        for row in windows_df.collect()
    ]
    assert len(sizes) > 100 and max(sizes) <= 1000


def test_uses_custom_token_counts(spark):
    turns_df = make_df(spark, [(1, 0, "user", "abcdefg"), (1, 1, "user", None)], SCHEMA)
    assert values(format_windows(turns_df, tokens=F.length("text")), "n_tokens") == [13]


def test_handles_empty_input_and_rejects_oversized_history(spark):
    assert (
        conversation_digests(format_windows(make_df(spark, [], SCHEMA))).collect() == []
    )
    with pytest.raises(ValueError, match="history"):
        format_windows(make_df(spark, [], SCHEMA), 10, 10)
