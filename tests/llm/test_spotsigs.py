"""Test SpotSigs signatures and similarities against a pure-Python reference implementation."""

import random
import re
import zlib
from itertools import combinations

import pytest

from tallyline.llm.spotsigs import STOP_WORDS, SpotSigs
from tests.builders import make_df, values
from tests.llm.corpus import (
    make_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.task_metrics import make_no_broadcast_session, measure_shuffle


def spots(text: str, spot_distance: int = 1) -> set[tuple[str, ...]]:
    """Return the reference spot signatures: each anchor word with its chain of content words.

    Anchors are stop words, the first content word, a hash-sampled third of all words,
    and words with no stop word in the six preceding positions.
    """
    words = text.split()
    first_content_pos = next(
        (pos for pos, word in enumerate(words) if word not in STOP_WORDS), None
    )
    signatures = set()
    for pos, word in enumerate(words):
        no_recent_stop_word = set(words[max(pos - 6, 0) : pos]).isdisjoint(STOP_WORDS)
        if (
            word in STOP_WORDS
            or pos == first_content_pos
            or zlib.crc32(word.encode()) % 3 == 0
            or no_recent_stop_word
        ):
            content_words = [
                token for token in words[pos + 1 :] if token not in STOP_WORDS
            ]
            signatures.add(
                (word, *content_words[spot_distance - 1 :: spot_distance][:2])
            )
    return signatures


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def likeness(spark, spotsigs: SpotSigs, *pairs) -> list[float]:
    pairs_df = make_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    signatures_df = pairs_df.withColumns(
        {side: spotsigs.signatures(side) for side in "ab"}
    )
    return [
        score
        for _, score in values(
            signatures_df.select(
                "n", spotsigs.likeness(signatures_df.a, signatures_df.b)
            )
        )
    ]


@pytest.mark.parametrize("spot_distance", [1, 2])
def test_similarity_equals_jaccard_index_of_signatures(spark, spot_distance):
    pairs = [
        (generate_text(n, 90), f"{generate_text(n, 60)} {generate_text(n + 1, 30)}")
        for n in range(5)
    ]
    similarities = likeness(spark, SpotSigs(0.1, spot_distance=spot_distance), *pairs)
    assert similarities == [
        jaccard(*(spots(text, spot_distance) for text in pair)) for pair in pairs
    ]


def test_similarity_ignores_case_and_punctuation_and_tolerates_boilerplate(spark):
    article = generate_text(1, 60) + " last words"
    expected_by_pair = {
        (article, article.upper().replace(" ", ",\n")): 1.0,
        (f"{article} Home | News", f"{article} Login | Cart | Help"): pytest.approx(
            1, abs=0.15
        ),
        (None, "?!"): 1.0,
        ("", "word"): 0.0,
        ("red green blue black", "red green blue white"): 1 / 7,
    }
    assert likeness(spark, SpotSigs(0.1), *expected_by_pair) == list(
        expected_by_pair.values()
    )


def test_list_stays_similar_after_inserting_one_word_at_any_position(spark):
    items = [f"item{n}" for n in range(40)]
    pairs = [
        (" ".join(items[:size]), " ".join([*items[:pos], word, *items[pos:size]]))
        for size in (19, 20, 40)
        for pos in range(size + 1)
        for word in ("the", "extra")
    ]
    similarities = likeness(spark, SpotSigs(0.1), *pairs)
    assert similarities == [jaccard(*map(spots, pair)) for pair in pairs]
    assert min(similarities) >= 0.5 and sum(similarities) / len(similarities) > 0.8


def test_texts_matching_only_right_after_stop_words_have_low_similarity(spark):
    def make_text(filler: str) -> str:
        runs = (" ".join(f"{filler}{run}x{n}" for n in range(17)) for run in range(20))
        return " ".join(f"the first{n} second{n} {run}" for n, run in enumerate(runs))

    assert likeness(spark, SpotSigs(0.02), (make_text("a"), make_text("b"))) < [0.2]


def test_next_document_is_deterministic_for_null_and_duplicate_ids(spark):
    rows = [(None, "no id"), (3, None), (5, "five"), (5, "also five"), (9, "nine")]
    dfs = (
        make_df(spark, input_rows, "doc_id long, text string")
        for input_rows in (rows, rows[::-1])
    )
    actual, actual_reversed = (
        values(SpotSigs().beside_next(df), "text", "next_text") for df in dfs
    )
    next_by_text = dict(actual)
    assert actual == actual_reversed and sorted(next_by_text) == sorted(
        next_by_text.values()
    )
    assert (next_by_text["no id"], next_by_text[""]) == ("nine", "no id")


def test_each_document_is_compared_with_the_next_smaller_id(spark):
    texts = [
        f"{generate_text(n // 2, 30)} {generate_text(n + 500, 10)}" for n in range(300)
    ]
    actual = values(
        SpotSigs(0.02).beside_next(make_documents(spark, texts)), "doc_id", "near_next"
    )
    assert actual == [
        (n, jaccard(spots(texts[n]), spots(texts[n - 1]))) for n in range(300)
    ]


def test_list_stays_similar_after_adding_prose_or_one_stop_word(spark):
    items = [f"item{n}" for n in range(100)]
    long_list = " ".join(items)
    short_list = " ".join(items[:19])
    pairs = [
        (long_list, f"{long_list} {generate_text(1, 40)}"),
        (long_list, f"{generate_text(1, 40)} {long_list}"),
        (short_list, f"{short_list} the"),
    ]
    similarities = likeness(spark, SpotSigs(0.1), *pairs)
    assert min(similarities) > 0.7
    assert similarities == [jaccard(*map(spots, pair)) for pair in pairs]


def test_list_with_appended_prose_is_grouped_as_near_duplicate(spark):
    list_text = " ".join(f"item{n}" for n in range(100))
    texts = [
        list_text,
        f"{list_text} this is the end of the list and of the page",
        "of the",
    ]
    assert values(SpotSigs().groups(make_documents(spark, texts)), "component_id") == [
        0,
        0,
        2,
    ]


def test_length_filter_prunes_signature_sets_of_dissimilar_size(spark):
    pair = (generate_text(1, 100), generate_text(1, 300))
    assert likeness(spark, SpotSigs(0.1), pair) > [0.2]
    assert likeness(spark, SpotSigs(0.8), pair) == [0.0]


def test_groups_match_brute_force_pairwise_comparison(any_spark):
    rng = random.Random(0)
    texts = [generate_text(seed % 6, rng.randint(60, 110)) for seed in range(48)] + [
        generate_text(0, 80)
    ] * 30
    component_ids, signature_sets = list(range(len(texts))), list(map(spots, texts))
    for i, j in combinations(range(len(texts)), 2):
        if jaccard(signature_sets[i], signature_sets[j]) >= 0.8:
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]

    docs = with_conflicting_columns(
        make_documents(any_spark, [*texts, None, ""]), "node", "leader", "signatures"
    )
    actual = values(SpotSigs().groups(docs), "doc_id", "component_id")

    assert actual == list(enumerate([*component_ids, len(texts), len(texts)]))
    assert 6 <= len(set(component_ids)) < 20


def test_fingerprint_covers_entire_long_text_without_python_udfs(spark, capsys):
    long_text = generate_text(1, 100_000)
    texts = [long_text, long_text, f"{long_text} the very end"]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "signatures", "fingerprint"
    )
    fingerprints = SpotSigs().fingerprints(docs.repartition(2))
    original, duplicate, extended = (
        fingerprint for _, fingerprint in values(fingerprints, "doc_id", "fingerprint")
    )
    assert original == duplicate != extended and fingerprints.columns == docs.columns
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(fingerprints, capsys))


def test_empty_input_has_no_matches(spark):
    docs = make_documents(spark, [])
    assert (
        SpotSigs().groups(docs).collect()
        == SpotSigs().beside_next(docs).collect()
        == []
    )


def test_signatures_of_unrelated_texts_are_shuffled_only_once(spark):
    texts = [
        " ".join(f"w{doc_id}x{pos}" for pos in range(1_000)) for doc_id in range(200)
    ]
    duplicates = [texts[0], f"{texts[1]} more"]
    docs = make_df(
        make_no_broadcast_session(spark),
        enumerate(texts + duplicates),
        "doc_id bigint, text string",
    )

    metrics = measure_shuffle(
        spark, lambda: values(SpotSigs().groups(docs), "doc_id", "component_id")
    )

    assert [component_id for _, component_id in metrics.result] == [*range(200), 0, 1]
    assert metrics.size < 25 * 200 * 1_000
