"""Format conversations as training windows that fit a token budget.

Prefix sums of per-turn token counts split a conversation into sections of bounded size and assign
each section's turns to windows. This spreads even a single very long conversation across many
tasks, each holding one section in memory at a time.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.llm.columns import text_or_empty
from tallyline.llm.tasks.chat_windows import (
    MARKER_TOKENS,
    SYSTEM,
    digest_windows,
    pack_sections,
)
from tallyline.operators.groups import (
    SkewAwareGroups,
    row_number,
    running_sum,
    group_aggregate,
)

# Keep sort keys narrow: their sampled values are the range boundaries for skewed conversations.
_TURN_ORDER = ("is_unnumbered", "turn", "tokens", "digest")
_WINDOW_SCHEMA = (
    "first_turn long, repeated_turns int, new_turns int, n_tokens long, text string,"
    " loss_spans array<struct<start:int, end:int>>"
)
_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, n_windows long"
)


def format_windows(
    turns: DataFrame,
    max_tokens: int = 4096,
    history_tokens: int = 1024,
    tokens: Column | None = None,
    section_windows: int = 64,
) -> DataFrame:
    """Pack `turns` (`conv_id`, `turn`, `role`, `text`) into training windows, one row per window.

    A window's `text` starts with its `repeated_turns`: the conversation's first system turn, if it
    precedes the window, and up to `history_tokens` of the most recent whole turns. Its `new_turns`
    follow, starting at position `first_turn`. Every turn is new exactly once. `loss_spans` are
    zero-based, end-exclusive code point ranges covering only the text of new assistant turns.

    A turn's token count is its marker tokens plus `tokens`, which defaults to the serialized byte
    length, an upper bound for any byte-level tokenizer in any script. Turns are never split, so
    `n_tokens` exceeds `max_tokens` only if a single turn plus the system turn does. Windows also
    end at section boundaries; a section spans `section_windows * max_tokens` tokens.

    Turns are ordered by `turn` (nulls last), then token count, then hash; duplicate rows are
    separate turns. Null roles and texts are treated as empty, null ids form one conversation,
    other columns are ignored, and empty input produces no windows.
    """
    if not 0 <= history_tokens < max_tokens:
        raise ValueError("the history must be shorter than a window")
    role = text_or_empty("role")
    text = text_or_empty("text")
    # Escaping adds at most one byte to each '<'.
    escaped = F.replace(F.concat(role, text, F.lit("\n")), F.lit("<"), F.lit("<\\"))
    token_count = (
        F.octet_length(escaped) if tokens is None else F.greatest(tokens, F.lit(0))
    )
    normalized_turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        (token_count.cast("long") + MARKER_TOKENS).alias("tokens"),
        F.xxhash64(role, text).alias("digest"),
    )
    turn_struct = f"struct({', '.join(_TURN_ORDER)}, role, text)"
    conversations = SkewAwareGroups(normalized_turns, ["conversation"], _TURN_ORDER)
    turns_with_offsets = conversations.with_columns(
        normalized_turns,
        position=row_number(),
        token_end=running_sum("tokens"),
        system=group_aggregate("min", f"IF(role = '{SYSTEM}', {turn_struct}, NULL)"),
    )
    # Copy each section's last turns into the next section as history, along with the system turn.
    section_tokens = section_windows * max_tokens
    token_start = "(token_end - tokens)"
    primary_section = f"{token_start} DIV {section_tokens}"
    overlap_section = (
        f"greatest(token_end, {token_start} + {history_tokens}) DIV {section_tokens}"
    )
    sections = turns_with_offsets.selectExpr(
        "*",
        f"posexplode(array_distinct(array({primary_section}, {overlap_section}))) AS (loan, section)",
    ).selectExpr(
        *(
            "conversation",
            "section",
            "position",
            "role",
            "text",
            "tokens",
            "loan = 1 AS is_lent",
        ),
        f"IF(loan = 1 AND system <= {turn_struct}, system, NULL) AS system",
    )
    if conversations.has_hot_keys:
        # Without hot keys, the prefix sums have already partitioned the rows by conversation.
        sections = sections.repartition("conversation", "section")
    schema = _schema_with_conv_id(turns, _WINDOW_SCHEMA)
    pack_partition = partial(
        pack_sections,
        max_tokens=max_tokens,
        history_tokens=history_tokens,
        schema=to_arrow_schema(schema),
    )
    sorted_sections = sections.sortWithinPartitions(
        "conversation", "section", "position"
    )
    return sorted_sections.mapInArrow(pack_partition, schema)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute checksums to verify that formatted windows contain each conversation exactly once.

    Returns, per `conv_id`: `n_turns` and `turns_sha256` for its new turns (role and text, each
    followed by a line feed), `loss_chars` and `loss_sha256` for the unescaped text in the loss
    spans, and `formatted_chars` across its `n_windows`. SHA-256 is sequential, so a single task
    streams each conversation's windows without buffering them.
    """
    schema = _schema_with_conv_id(windows, _DIGEST_SCHEMA)
    sorted_windows = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_windows.mapInArrow(
        partial(digest_windows, schema=to_arrow_schema(schema)), schema
    )


def _schema_with_conv_id(df: DataFrame, columns: str) -> StructType:
    return StructType.fromDDL(f"conv_id {df.select('conv_id').dtypes[0][1]}, {columns}")
