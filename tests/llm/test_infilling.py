"""Tests for fill-in-the-middle against a string-slicing reference. All texts are synthetic."""

import hashlib
import io
import re

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from tallyline.llm.infilling import FillInMiddle
from tallyline.llm.tasks.frames import FrameCodec
from tests.builders import make_df, values
from tests.llm.corpus import (
    make_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

TEXTS = [
    *(
        None,
        "",
        "\n",
        "\n\n\n",
        "one line",
        "a <S> in it\nand more\n",
        "ends in <\nS>\n<",
    ),
    *["é😀\r\nzwei\n\n日本語 drei\nvier"] * 12,
    *["x" * 50_000 + "\n" + "😀" * 20_000] * 3,
    *(
        "\n".join(generate_text(seed, 9) for seed in range(num_lines))
        for num_lines in (2, 30, 3_000)
    ),
]


def split_lines(text: str) -> list[str]:
    return re.findall(r"[^\n]*\n|[^\n]+", text)


def reference_example(infilling: FillInMiddle, doc_id: int | None, text: str) -> tuple:
    digest = hashlib.sha256(
        f"{infilling.seed}:{'' if doc_id is None else doc_id}".encode()
    )
    draws = [int(digest.hexdigest()[start : start + 8], 16) for start in (0, 8, 16, 24)]
    lines = split_lines(text)
    has_sentinel = any(sentinel in text for sentinel in infilling.sentinels)
    if not text or has_sentinel or draws[2] % 100 >= infilling.fim_percent:
        return len(lines), "plain", None, None, text
    low, high = sorted(draw % (len(lines) + 1) for draw in draws[:2])
    parts = ["".join(part) for part in (lines[:low], lines[low:high], lines[high:])]
    prefix, middle, suffix = map(str.__add__, infilling.sentinels, parts)
    if draws[3] % 100 < infilling.spm_percent:
        return len(lines), "spm", len(parts[0]), len(parts[1]), suffix + prefix + middle
    return len(lines), "psm", len(parts[0]), len(parts[1]), prefix + suffix + middle


@pytest.mark.parametrize(
    "infilling",
    [
        FillInMiddle(),
        FillInMiddle(frame_bytes=5),
        FillInMiddle(
            seed=3, fim_percent=60, spm_percent=20, sentinels=("«p»", "«m»", "«s»")
        ),
    ],
)
def test_examples_match_reference_and_round_trip(spark, infilling):
    rows = [*enumerate(TEXTS), (None, "no\nid\n"), (9, TEXTS[9])]
    docs_df = make_df(spark, rows, "doc_id bigint, text string").selectExpr(
        "*", "text AS original"
    )

    examples_df = infilling.transform(infilling.store(docs_df))
    result_df = examples_df.withColumns(
        {"texts": infilling.texts(), "sha256": infilling.digests()}
    )

    assert len(results := result_df.collect()) == len(rows)
    for row in results:
        text = row.original or ""
        example = (
            row.n_lines,
            row.form,
            row.prefix_chars,
            row.middle_chars,
            row.texts.output,
        )
        assert example == reference_example(infilling, row.doc_id, text)
        assert row.texts.restored == text
        assert list(row.sha256) == [
            hashlib.sha256(t.encode()).hexdigest() for t in row.texts
        ]
        with zstandard.open(io.BytesIO(b"".join(row.output))) as stream:
            assert stream.read().decode() == row.texts.output


def test_direct_examples_match_store_then_transform(spark, capsys):
    infilling = FillInMiddle()
    docs_df = with_conflicting_columns(make_documents(spark, TEXTS), "form", "output")
    direct_df = infilling.examples(docs_df)
    assert values(direct_df) == values(infilling.transform(infilling.store(docs_df)))
    hashed_df = direct_df.withColumn("sha256", infilling.digests())
    hashed_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 2
    assert infilling.examples(docs_df.limit(0)).collect() == []


@given(st.text("ab\né😀", max_size=40), st.integers(1, 9), st.data())
def test_splits_at_line_boundaries_for_any_frame_size(text, frame_bytes, data):
    codec, lines = FrameCodec(1), split_lines(text)
    low, high = sorted(data.draw(st.integers(0, len(lines))) for _ in range(2))
    expected = ["".join(part) for part in (lines[:low], lines[low:high], lines[high:])]

    parts, char_offsets = codec.cut(codec.pack(text.encode(), frame_bytes), [low, high])

    assert [b"".join(codec.stream(part)).decode() for part in parts] == expected
    assert char_offsets == [len(expected[0]), len(expected[0] + expected[1])]


def test_decompresses_only_frames_containing_split_points():
    codec, decompressed_frames = FrameCodec(1), []
    packed = codec.pack(
        b"".join(b"line %04d\n" % line_no for line_no in range(1000)), 100
    )
    decompress = codec.decompress
    codec.decompress = lambda frame: decompressed_frames.append(frame) or decompress(
        frame
    )

    parts, _ = codec.cut(packed, [255, 705])

    assert decompressed_frames == [packed["frames"][25], packed["frames"][70]]
    assert parts[1][1:-1] == packed["frames"][26:70]


def test_finds_sentinels_across_frame_boundaries():
    codec = FrameCodec(1)
    frames = codec.pack(b"<P>a<<S><M>bc", 2)["frames"]
    ranges = codec.ranges_after(frames, [b"<P>", b"<S>", b"<M>"])
    assert [b"".join(codec.stream_range(frames, *span)) for span in ranges] == [
        b"a<",
        b"",
        b"bc",
    ]
    with pytest.raises(ValueError, match="lacks"):
        codec.ranges_after(frames, [b"<S>", b"<P>"])


def test_stored_corpus_is_split_differently_per_seed(spark, output):
    text = "".join(f"line {line_no}\n" for line_no in range(500))
    FillInMiddle().store(make_documents(spark, [text])).write.parquet(output)
    epochs = (FillInMiddle(seed) for seed in (1, 2))
    first, second = (
        epoch.transform(spark.read.parquet(output)).select(epoch.texts()).first()[0]
        for epoch in epochs
    )
    assert first.output != second.output and first.restored == second.restored == text


def test_handles_column_name_collisions_and_empty_input(spark, capsys):
    infilling = FillInMiddle()
    docs_df = with_conflicting_columns(
        make_documents(spark, ["a\nb"]), "framed", "form", "output", "frames", "lines"
    )
    examples_df = infilling.transform(infilling.store(docs_df)).withColumn(
        "texts", infilling.texts()
    )
    assert values(examples_df, "texts.restored", "frames", "`a.b`") == [
        ("a\nb", "extra", "extra")
    ]
    assert "Exchange" not in get_physical_plan(examples_df, capsys)
    assert infilling.transform(infilling.store(docs_df.limit(0))).collect() == []


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("<a", "a>", "m"), ("##", "p", "s")]
)
def test_rejects_overlapping_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        FillInMiddle(sentinels=sentinels)
