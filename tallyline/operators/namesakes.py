"""Find likely duplicate customers by fuzzy name matching within a territory."""

from pyspark.sql import DataFrame

from tallyline.functions.sql import exprs, literal, literals
from tallyline.functions.text import (
    fold_case,
    is_blank,
    is_usable,
    strip,
    strip_accents,
)
from tallyline.operators.components import linked_groups
from tallyline.operators.groups import SkewAwareGroups, group_aggregate
from tallyline.operators.identities import customer_identity_groups
from tallyline.session import run_concurrently
from tallyline.storage import materialize

# Honorifics and degrees, ignored because they do not identify a person.
TITLES = (
    "dr",
    "doctor",
    "prof",
    "professor",
    "mr",
    "mrs",
    "ms",
    "miss",
    "md",
    "mbbs",
    "phd",
)

# Keywords that mark a comma- or newline-delimited segment of an account name as a location.
PLACE_WORDS = (
    "c/o",
    "block",
    "center",
    "centre",
    "clinic",
    "floor",
    "hospital",
    "road",
    "street",
)

_PART_DELIMITER_PATTERN = literal(r"[,\n\r]")
_PLACE_PATTERN = literal(rf"\b({'|'.join(PLACE_WORDS)})\b")
_NON_WORD_PATTERN = literal(r"[^\p{L}\p{M}\p{N}]+")
_TERRITORY_DIGITS = 32


def normalize_person_name(account_name: str) -> str:
    """Return SQL that extracts a normalized person name from a full account name.

    The result is lower-cased, without titles or accents. Segments after the first are dropped
    if they describe a location.
    """
    segments = (
        f"split({strip_accents(fold_case(account_name))}, {_PART_DELIMITER_PATTERN})"
    )
    is_name_segment = f"(part, number) -> number = 0 OR part NOT RLIKE {_PLACE_PATTERN}"
    person_name = f"array_join(filter({segments}, {is_name_segment}), ' ')"
    tokens = f"filter(split({person_name}, {_NON_WORD_PATTERN}), word -> word NOT IN ('', {literals(TITLES)}))"
    return f"array_join({tokens}, ' ')"


def customer_name_matches(
    lines: DataFrame, territory_column: str = "zone_code"
) -> DataFrame:
    """Return groups of likely duplicate customers with unrelated codes in the same territory.

    Two normalized names match if their edit distance is at most one, in original or sorted token
    order. Each group is a connected component of these matches, and `group_code` is its smallest
    customer code. Groups whose codes already resolve to a single identity are excluded.
    """
    valid_customers = lines.filter(
        f"{is_usable('customer_code')} AND NOT {is_blank(territory_column)}"
    ).selectExpr(
        f"{strip(territory_column)} AS {territory_column}",
        f"{strip('customer_code')} AS customer_code",
        "customer_name",
    )
    member_expr = f"md5({territory_column}) || customer_code AS member"
    names = materialize(
        valid_customers.groupBy(*valid_customers.columns)
        .count()
        .selectExpr("*", member_expr)
    )
    components, identities = run_concurrently(
        lines.sparkSession,
        lambda: linked_groups(
            materialize(_wildcard_blocking_keys(names, territory_column))
        ),
        lambda: customer_identity_groups(lines).select(
            "customer_code", "identity_code"
        ),
    )
    most_frequent_name = (
        "max_by(customer_name, struct(count, customer_name)) AS customer_name"
    )
    customers = names.groupBy("member", territory_column, "customer_code").agg(
        *exprs(most_frequent_name)
    )
    candidates = materialize(
        SkewAwareGroups(names, ["customer_code"], [territory_column]).join(
            customers.join(components.filter("group_size > 1"), "member"), identities
        )
    )
    with_identity_bounds = SkewAwareGroups(
        candidates, ["group_code"], ["member"]
    ).with_columns(
        candidates,
        low=group_aggregate("min", "identity_code"),
        high=group_aggregate("max", "identity_code"),
    )
    group_code = f"substring(group_code, {_TERRITORY_DIGITS + 1}) AS group_code"
    return with_identity_bounds.filter("low <> high").selectExpr(
        territory_column, "customer_code", "customer_name", group_code, "group_size"
    )


def _wildcard_blocking_keys(names: DataFrame, territory_column: str) -> DataFrame:
    """Return enough (`member`, `link`) pairs to connect all names within edit distance one.

    `link` is a blocking key: the hash of a spelling, either unchanged or with one wildcard
    substituted or inserted. Wildcard keys are generated only for the smallest member of each
    spelling, and kept only if another spelling shares them.
    """

    def blocking_key(text_expr: str) -> str:
        fields = f"hash({territory_column}) AS territory, xxhash64({territory_column}, {text_expr}) AS name"
        return f"struct({fields}) AS link"

    token_sorted_name = "array_join(array_sort(split(person, ' ')), ' ')"
    variants_expr = f"array_except(array(person, {token_sorted_name}), array('', NULL))"
    normalized = names.selectExpr(
        "*", f"{normalize_person_name('customer_name')} AS person"
    )
    spelling_expr = f"explode({variants_expr}) AS spelling"
    spellings = materialize(
        normalized.selectExpr("member", territory_column, spelling_expr)
    )
    deduplicated = materialize(
        spellings.groupBy(territory_column, "spelling").agg(
            *exprs("min(member) AS member")
        )
    )
    positions = _candidate_wildcard_ranges(deduplicated, territory_column).selectExpr(
        "*", "explode(sequence(low, high)) AS at"
    )
    wildcard_key = blocking_key("overlay(spelling PLACING '*' FROM at FOR covered)")
    block_size = "count(*) OVER (PARTITION BY half, link) AS holders"
    patterns = positions.selectExpr("member", "half", wildcard_key).selectExpr(
        "member", "link", block_size
    )
    shared_patterns = patterns.filter("holders > 1").drop("holders")
    return spellings.selectExpr("member", blocking_key("spelling")).union(
        shared_patterns
    )


def _candidate_wildcard_ranges(
    spellings: DataFrame, territory_column: str
) -> DataFrame:
    """Return position ranges (`low` to `high`) where a wildcard could produce a match.

    The wildcard replaces `covered` characters and leaves the other half of its pattern unchanged.
    A range can therefore be pruned unless another spelling in the territory shares that half in a
    pattern of the same length.
    """

    def half_range_exprs(replaced_chars: int) -> str:
        length = f"(length(spelling) + {1 - replaced_chars})"
        midpoint = f"int({length} DIV 2)"
        first_half = f"{replaced_chars}, {length}, 1, {midpoint}, right(spelling, {length} - {midpoint})"
        return f"{first_half}, {replaced_chars}, {length}, {midpoint} + 1, {length}, left(spelling, {midpoint})"

    stack_expr = f"stack(4, {half_range_exprs(1)}, {half_range_exprs(0)}) AS (covered, size, low, high, intact)"
    half_hash = f"xxhash64({territory_column}, size, low, intact) AS half"
    ranges = spellings.selectExpr("*", stack_expr).filter("low <= high")
    hashed = ranges.selectExpr("* EXCEPT (size, intact)", half_hash)
    groups = SkewAwareGroups(hashed, ["half"], ["spelling"])
    return groups.with_columns(hashed, sharers=group_aggregate("sum", "1L")).filter(
        "sharers > 1"
    )
