"""Fulfilment funnel definitions and expressions: statuses, stages and return reasons."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import StrEnum

from tallyline.functions.sql import case_when, literal, literals
from tallyline.functions.text import fold_case, strip

# Final status for a request whose set of line statuses matches no rule.
NO_RULE = "❌ No matching rule"

# Placeholder for a null line status in a request's status set.
MISSING_STATUS = "nan"

# Final statuses for each stage, in funnel order. Matching is exact.
STAGE_STATUSES = {
    "cancelled": ("Out of stock", "On hold", "Not permitted"),
    "pending_at_ho": ("Request Raised", "Action pending / In Process At HO"),
    "pending_invoicing": ("Action pending / In Process At Hub",),
    "pending_dispatch": ("Dispatch Pending", "Dispatch  Pending"),
    "delivered": ("Delivered",),
    "in_transit": ("Dispatched & In Transit",),
    "rto": ("Return",),
}
STAGES = tuple(STAGE_STATUSES)
UNMAPPED = "unmapped"
ALL_STAGES = (*STAGES, UNMAPPED)
DISPATCHED_STAGES = ("delivered", "in_transit", "rto")
CLOSED_STAGES = ("delivered", "rto")
OPEN_STAGES = ("pending_at_ho", "pending_invoicing", "pending_dispatch", "in_transit")

# Summary count column -> stages it includes, in report order.
COUNTED_STAGES = {
    "cancelled": ("cancelled",),
    "pending_at_ho": ("pending_at_ho",),
    "sent_to_hub": ("pending_invoicing", "pending_dispatch", *DISPATCHED_STAGES),
    "pending_invoicing": ("pending_invoicing",),
    "pending_dispatch": ("pending_dispatch",),
    "dispatched": DISPATCHED_STAGES,
    "delivered": ("delivered",),
    "in_transit": ("in_transit",),
    "rto": ("rto",),
}

# Count column -> phrase that identifies the return reason, highest priority first.
REASON_PHRASES = {
    "rto_incomplete_address": "incomplete address",
    "rto_refused": "refused to accept",
    "rto_non_contactable": "non contactable",
    "rto_hold_delivery": "hold delivery",
}

FUNNEL_COUNTS = ("unique_reps", "unique_customers", "requests_raised", *COUNTED_STAGES)
REASON_COUNTS = (
    "rto_incomplete_address",
    "rto_non_contactable",
    "rto_refused",
    "rto_hold_delivery",
)
SUMMARY_COUNTS = (*FUNNEL_COUNTS, *REASON_COUNTS)


class ReasonPolicy(StrEnum):
    """Controls which requests are included in a summary's return reason counts.

    `GATED` counts only returned requests and classifies unknown reasons as non-contactable, so the
    reason counts sum to the return count. `INDEPENDENT` counts requests of any status that match
    one of the first three phrases. `WITH_HOLD` does the same with all four.
    """

    GATED = "gated"
    INDEPENDENT = "independent"
    WITH_HOLD = "with_hold"


@dataclass(frozen=True)
class Vocabulary:
    """Mappings from final status to funnel stage and from phrase to return reason."""

    stages: Mapping[str, str]
    reasons: Mapping[str, str]


STANDARD_VOCABULARY = Vocabulary(
    stages={
        status: stage
        for stage, statuses in STAGE_STATUSES.items()
        for status in statuses
    },
    reasons={phrase: reason for reason, phrase in REASON_PHRASES.items()},
)


def normalize_status(status: str = "request_status") -> str:
    """Trim and case-fold a line status for rule matching. Inner whitespace is preserved."""
    return f"coalesce({fold_case(strip(status))}, {literal(MISSING_STATUS)})"


def status_set(cells: str) -> str:
    """Normalize, deduplicate and sort the non-null statuses in an array of rule cells."""
    normalized = (
        f"transform(array_compact({cells}), cell -> {normalize_status('cell')})"
    )
    return f"array_sort(array_distinct({normalized}))"


def format_status_set(statuses: str) -> str:
    """Format a sorted array of statuses as a pipe-separated string."""
    return f"array_join({statuses}, ' | ')"


def in_stages(
    stages: Iterable[str],
    status: str = "final_status",
    terms: Vocabulary = STANDARD_VOCABULARY,
) -> str:
    """Check whether a final status maps to one of the given stages."""
    statuses = [value for value, stage in terms.stages.items() if stage in stages]
    return f"{status} IN ({literals(statuses)})" if statuses else "false"


def status_to_stage(
    status: str = "final_status", terms: Vocabulary = STANDARD_VOCABULARY
) -> str:
    """Map a final status to its stage name, defaulting to 'unmapped'."""
    conditions = {stage: in_stages([stage], status, terms) for stage in STAGES}
    return case_when(conditions, UNMAPPED)


def count_by_stage(stages: Iterable[str] = ALL_STAGES) -> list[str]:
    """Build aggregates that count the rows in each stage, based on the `stage` column."""
    return [f"count_if(stage = '{stage}') AS {stage}" for stage in stages]


def funnel_counts(
    rep: str = "rep_email", terms: Vocabulary = STANDARD_VOCABULARY
) -> list[str]:
    """Build aggregates over fact rows: distinct reps and customers, requests and stage counts."""
    return [
        f"count(DISTINCT {rep}) AS unique_reps",
        "count(DISTINCT customer_code) AS unique_customers",
        "count(*) AS requests_raised",
        *(
            f"count_if({in_stages(stages, terms=terms)}) AS {name}"
            for name, stages in COUNTED_STAGES.items()
        ),
    ]


def match_reason_phrase(
    lower_text: str, terms: Vocabulary = STANDARD_VOCABULARY
) -> str:
    """Return the canonical phrase of the highest-priority reason in lowercase text, or null."""
    conditions = {
        canonical: " OR ".join(
            f"contains({lower_text}, {literal(phrase)})"
            for phrase, mapped_reason in terms.reasons.items()
            if mapped_reason == reason
        )
        for reason, canonical in REASON_PHRASES.items()
    }
    return case_when(
        {canonical: cond or "false" for canonical, cond in conditions.items()}
    )


def normalize_reason(
    text: str = "rto_reason", terms: Vocabulary = STANDARD_VOCABULARY
) -> str:
    """Map a free-text reason to its canonical phrase, or '' if none matches. Null stays null."""
    return f"IF({text} IS NULL, NULL, coalesce({match_reason_phrase(f'lower({text})', terms)}, ''))"


def reason_counts(
    policy: ReasonPolicy, terms: Vocabulary = STANDARD_VOCABULARY
) -> list[str]:
    """Build the four reason count aggregates. Expects a `reason` column from `normalize_reason`."""
    conditions = {
        name: f"reason <=> '{phrase}'" for name, phrase in REASON_PHRASES.items()
    }
    if policy != ReasonPolicy.WITH_HOLD:
        conditions["rto_hold_delivery"] = "false"
    if policy == ReasonPolicy.GATED:
        has_other_reason = (
            f"{conditions['rto_incomplete_address']} OR {conditions['rto_refused']}"
        )
        conditions["rto_non_contactable"] = f"NOT ({has_other_reason})"
        is_returned = in_stages(["rto"], terms=terms)
        conditions = {
            name: f"{is_returned} AND {cond}" for name, cond in conditions.items()
        }
    return [f"count_if({conditions[name]}) AS {name}" for name in REASON_COUNTS]


def excess_reason_count() -> str:
    """Return the sum of a summary row's reason counts minus its return count."""
    return f"{' + '.join(REASON_COUNTS)} - rto"


def area_label(area_hq: str = "area_hq", rep_hq: str = "rep_hq") -> str:
    """Label an area with its code and HQ, falling back to the rep's HQ, then to the code alone."""
    return f"concat_ws(' - ', area_code, coalesce({area_hq}, {rep_hq}))"
