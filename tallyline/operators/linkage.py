"""Record linkage: find and compare customer accounts that may belong to the same person.

Candidate pairs come from the sorted neighbourhood method (Hernández and Stolfo, 1995). Each pass
sorts the accounts that share a blocking key and pairs them within a sliding window. The pair count
is therefore linear rather than quadratic in block size, and skewed blocks are numbered in parallel.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyline.functions.sql import case_when, literal, literals, named_exprs
from tallyline.functions.text import fold_case, strip_accents
from tallyline.operators.groups import SkewAwareGroups, row_number, group_aggregate
from tallyline.operators.namesakes import normalize_person_name
from tallyline.storage import materialize

ACCOUNT_DETAILS = (
    "customer_name",
    "zone_code",
    "town",
    "practice",
    "speciality",
    "phone",
)
PAIR_KEYS = ["account_id", "other_account_id"]

# Stop words for practice names: they describe the type of practice but do not identify it.
PRACTICE_KINDS = (
    *("center", "centre", "cl", "clinic", "ctr", "home", "hosp", "hospital"),
    *("med", "medical", "nursing", "practice", "surgery", "the"),
)

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_PHONE_DIGITS, _MIN_PHONE_DIGITS = 10, 5
_FIELDS = ("zone", "town", "practice", "speciality", "phone")
_STRETCH_ROWS = 1_000
# Floating-point tolerance for summed weights, so borderline pairs are still compared.
_EPSILON = 1e-9

# Each pass is (blocking keys, sort keys); sorting places likely matches close together in a block.
# `word` is any token of the name, so one misspelt token does not prevent a match.
_BLOCKING_PASSES = (
    (("phone",), ("name", "town")),
    (("zone", "name"), ("speciality", "town", "practice")),
    (("zone", "practice"), ("town", "speciality", "name")),
    (("zone", "word"), ("speciality", "practice", "name")),
    (("town", "word"), ("zone", "name", "practice")),
)


def normalize_accounts(accounts: DataFrame) -> DataFrame:
    """Case-fold account fields and strip accents, padding, titles and practice stop words.

    The name is split into sorted `words` and `initials`. Missing values are null.
    """

    def tokenize(text: str) -> str:
        normalized = strip_accents(fold_case(text))
        return f"regexp_extract_all({normalized}, {literal(_WORD_PATTERN)}, 0)"

    def join_tokens(tokens: str) -> str:
        return f"nullif(array_join({tokens}, ' '), '')"

    token_filter = (
        f"word -> length(word) > 1 AND word NOT IN ({literals(PRACTICE_KINDS)})"
    )
    practice_tokens = f"filter({tokenize('practice')}, {token_filter})"
    phone_digits = (
        f"right(ltrim('0', regexp_replace(phone, '[^0-9]', '')), {_PHONE_DIGITS})"
    )
    cleaned = accounts.selectExpr(
        "account_id",
        f"split(coalesce({normalize_person_name('customer_name')}, ''), ' ') AS parts",
        f"{join_tokens(tokenize('zone_code'))} AS zone",
        f"{join_tokens(tokenize('town'))} AS town",
        f"{join_tokens(practice_tokens)} AS practice",
        f"{join_tokens(tokenize('speciality'))} AS speciality",
        f"{phone_digits} AS phone",
    )
    return cleaned.withColumns(
        named_exprs(
            words="array_sort(filter(parts, part -> length(part) > 1))",
            initials="filter(parts, part -> length(part) = 1)",
            phone=f"IF(length(phone) >= {_MIN_PHONE_DIGITS}, phone, NULL)",
        )
    ).selectExpr("* EXCEPT (parts)", f"{join_tokens('words')} AS name")


def generate_candidate_pairs(
    profiles: DataFrame, window: int = 8, condition: str = "true"
) -> DataFrame:
    """Return distinct pairs of accounts at most `window` positions apart in any blocking pass.

    `condition` is a SQL predicate over the non-name fields of the account structs `one` and
    `other`. It is applied as pairs are generated, so rejected pairs are never shuffled.
    """

    def block_entries_expr(
        pass_index: int, blocking_keys: tuple[str, ...], sort_keys: tuple[str, ...]
    ) -> str:
        # The block key is null if any of its components is null.
        block_key = " || '|' || ".join([f"'{pass_index}'", *blocking_keys])
        entry = f"struct({block_key} AS block, concat_ws('|', {', '.join(sort_keys)}) AS sort_key)"
        token_entries = f"transform(array_distinct(words), word -> {entry})"
        return token_entries if "word" in blocking_keys else f"array({entry})"

    entry_arrays = ", ".join(
        block_entries_expr(i, *keys) for i, keys in enumerate(_BLOCKING_PASSES)
    )
    exploded = profiles.selectExpr(
        "account_id", *_FIELDS, f"inline(concat({entry_arrays}))"
    )
    block_entries = materialize(exploded.dropna(subset=["account_id", "block"]))
    numbered = SkewAwareGroups(
        block_entries, ["block"], ["sort_key", "account_id"]
    ).with_columns(block_entries, place=row_number(), size=group_aggregate("sum", "1L"))
    # Split each block into overlapping chunks so pairs that cross a chunk boundary are kept.
    primary_chunk = f"place DIV {_STRETCH_ROWS}"
    first_chunk = f"greatest(place - {window}, 0) DIV {_STRETCH_ROWS}"
    chunked = numbered.filter("size > 1").selectExpr(
        *("block", "place", f"struct(account_id, {', '.join(_FIELDS)}) AS one"),
        f"explode(sequence({first_chunk}, {primary_chunk})) AS stretch",
    )
    chunk_window = "OVER (PARTITION BY block, stretch ORDER BY place)"
    lead_exprs = ", ".join(
        f"lead(one, {offset}) {chunk_window}" for offset in range(1, window + 1)
    )
    with_neighbours = chunked.selectExpr("*", f"array({lead_exprs}) AS others").filter(
        f"stretch = {primary_chunk}"
    )
    candidates = with_neighbours.selectExpr("one", "explode(others) AS other").filter(
        "other IS NOT NULL"
    )
    ids = "one.account_id, other.account_id"
    pairs = candidates.filter(condition).selectExpr(f"least({ids})", f"greatest({ids})")
    return pairs.toDF(*PAIR_KEYS).distinct()


def can_exceed_threshold(weights: Mapping[str, float], threshold: float) -> str:
    """Build a pruning condition for `generate_candidate_pairs`.

    It keeps pairs whose score would exceed `threshold` given the highest name weight.
    """
    max_name_weight = max(
        (weights[level] for level in weights if level.startswith("name:")), default=0
    )

    def weight_expr(field: str) -> str:
        conditions = _field_match_conditions(field, "one", "other")
        when_clauses = (
            f"WHEN {conditions[level]} THEN {weights.get(f'{field}:{level}', 0)}D"
            for level in conditions
        )
        return f"CASE {' '.join(when_clauses)} ELSE 0D END"

    return f"{' + '.join(map(weight_expr, _FIELDS))} > {threshold - max_name_weight - _EPSILON}D"


def compare_accounts(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner-join pairs to their profiles and add `evidence`: a 'field:level' per non-null field."""
    for join_key, side in zip(PAIR_KEYS, ("one", "other")):
        side_profiles = profiles.selectExpr(
            f"account_id AS {join_key}", f"struct(*) AS {side}"
        )
        pairs = pairs.join(side_profiles, join_key)
    is_shorter = "(size(one.words), one.name) <= (size(other.words), other.name)"
    ordered_pairs = pairs.selectExpr(
        "* EXCEPT (one, other)",
        f"IF({is_shorter}, one, other) AS short",
        f"IF({is_shorter}, other, one) AS long",
    )
    levels = {"name": _name_match_level()}
    levels |= {
        field: case_when(_field_match_conditions(field, "short", "long"))
        for field in _FIELDS
    }
    evidence = ", ".join(f"'{field}:' || {level}" for field, level in levels.items())
    return ordered_pairs.selectExpr(
        "*", f"{_align_name_tokens()} AS aligned"
    ).selectExpr(
        "* EXCEPT (short, long, aligned)",
        f"array_compact(array({evidence})) AS evidence",
    )


def _field_match_conditions(field: str, account: str, other: str) -> dict[str, str]:
    """Map each match level of a field to its SQL condition. The first true condition applies."""
    left_col = f"{account}.{field}"
    right_col = f"{other}.{field}"
    fuzzy_match = (
        {"close": f"{_edit_distance(left_col, right_col)} = 1"}
        if field == "practice"
        else {}
    )
    return {
        "same": f"{left_col} = {right_col}",
        **fuzzy_match,
        "other": f"{left_col} <> {right_col}",
    }


def _edit_distance(text: str, other: str) -> str:
    """Build SQL for the Levenshtein distance, counting a lone transposition as one edit."""
    distance = f"levenshtein({text}, {other})"
    is_anagram = f"sort_array(split({text}, '')) = sort_array(split({other}, ''))"
    return f"IF({distance} = 2 AND {is_anagram}, 1, {distance})"


def _align_name_tokens() -> str:
    """Build SQL that greedily matches the shorter name's tokens, lowest edit distance first.

    The result holds the distances in `edits` and the longer name's unmatched tokens in `spare`.
    """
    pair = f"struct({_edit_distance('mine', 'theirs')} AS edits, at, to)"
    pairs = f"transform(state.open, (mine, at) -> transform(state.spare, (theirs, to) -> {pair}))"
    next_state = (
        "struct(filter(state.open, (word, place) -> place <> best.at) AS open,"
        " filter(state.spare, (word, place) -> place <> best.to) AS spare,"
        " array_append(state.edits, best.edits) AS edits)"
    )
    initial_state = (
        "struct(short.words AS open, long.words AS spare, array()::ARRAY<INT> AS edits)"
    )
    merge_expr = (
        f"transform(array(array_min(flatten({pairs}))), best -> {next_state})[0]"
    )
    return f"aggregate(short.words, {initial_state}, (state, turn) -> {merge_expr})"


def _name_match_level() -> str:
    """Build SQL for the name match level. A one-token name with initials must also match on one."""
    total_edits = "aggregate(aligned.edits, 0, (total, edits) -> total + edits)"
    is_full_name_match = "size(short.words) > 1 AND array_max(aligned.edits) <= 2"
    unmatched_tokens = "IF(size(aligned.spare) > 0, aligned.spare, long.initials)"
    initials_match = f"arrays_overlap(short.initials, transform({unmatched_tokens}, word -> left(word, 1)))"
    return case_when(
        {
            "unknown": "size(short.words) = 0",
            "same": f"{is_full_name_match} AND {total_edits} = 0",
            "close": f"{is_full_name_match} AND {total_edits} = 1",
            "similar": f"{is_full_name_match} AND array_max(aligned.edits) = 1",
            "loose": is_full_name_match,
            "initial": f"size(short.words) = 1 AND {total_edits} <= 1 AND {initials_match}",
            "one_word": f"size(short.words) = 1 AND {total_edits} <= 1 AND size(short.initials) = 0",
        },
        "other",
    )
