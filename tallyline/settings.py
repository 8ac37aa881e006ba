"""Per-company settings: headers, sheet names, statuses, phrases, date formats and prefixes."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from tallyline.errors import JobError
from tallyline.functions.dates import DATE_FIELDS, DATE_FORMATS
from tallyline.functions.funnel import (
    REASON_PHRASES,
    STAGES,
    STANDARD_VOCABULARY,
    Vocabulary,
)
from tallyline.schema import ANSWER_HEADER, TRACKER_HEADERS


@dataclass(frozen=True)
class Settings:
    """Optional overrides of the defaults. All validation errors are raised in one `JobError`.

    The three mappings extend the standard ones: `headers` maps headers to columns, `stages` maps
    final statuses to funnel stages, and `reasons` maps phrases to return reasons. The lists
    replace their defaults. The first of the `rule_sheets` found in a workbook is used.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    stages: Mapping[str, str] = field(default_factory=dict)
    reasons: Mapping[str, str] = field(default_factory=dict)
    rule_sheets: Sequence[str] = ("Sheet2",)
    answer_headers: Sequence[str] = (ANSWER_HEADER,)
    date_shapes: Sequence[str] = DATE_FORMATS
    mailed_prefixes: Sequence[str] = ("ZN",)

    def __post_init__(self):
        mappings = {
            "column": (self.headers, TRACKER_HEADERS),
            "stage": (self.stages, STAGES),
            "reason": (self.reasons, REASON_PHRASES),
        }
        errors = [
            f"unknown {kind} {name!r}"
            for kind, (overrides, valid_names) in mappings.items()
            for name in overrides.values()
            if name not in valid_names
        ]
        for name in ("rule_sheets", "answer_headers", "date_shapes", "mailed_prefixes"):
            if isinstance(getattr(self, name), str) or not getattr(self, name):
                errors.append(f"{name} must be a list with an entry")
        for date_format in self.date_shapes:
            if any(date_format.count(token) != 1 for token in DATE_FIELDS):
                errors.append(
                    f"the date shape {date_format!r} needs yyyy, MM and dd once each"
                )
        if errors:
            raise JobError(f"bad settings: {'; '.join(errors)}")

    @classmethod
    def from_json(cls, path: str | Path) -> "Settings":
        """Load settings from a JSON file containing an object keyed by setting name."""
        try:
            return cls(**json.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, TypeError, ValueError) as error:
            raise JobError(f"cannot read the settings in {path}: {error}") from error

    @property
    def terms(self) -> Vocabulary:
        """The standard vocabulary merged with the configured status and phrase overrides."""
        phrases = {phrase.lower(): reason for phrase, reason in self.reasons.items()}
        return Vocabulary(
            {**STANDARD_VOCABULARY.stages, **self.stages},
            {**STANDARD_VOCABULARY.reasons, **phrases},
        )

    @property
    def standard_headers(self) -> dict[str, str]:
        """Configured header aliases mapped to their standard tracker headers."""
        return {
            header: TRACKER_HEADERS[column] for header, column in self.headers.items()
        }


DEFAULT_SETTINGS = Settings()
