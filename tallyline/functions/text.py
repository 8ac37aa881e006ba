"""SQL expressions for cleaning and escaping manually entered text."""

import unicodedata

from tallyline.functions.sql import literal, literals

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder values that spreadsheets use for a missing address or code.
PLACEHOLDERS = ("", "0", "0.0")

# HTML special characters. The ampersand must be escaped first.
MARKUP_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def null_to_empty(text: str) -> str:
    """Replace null with ''. Predicates on a non-nullable value generate far less code."""
    return f"coalesce({text}, '')"


def byte_at(text: str, position: int) -> str:
    """Return the UTF-8 byte at a 1-based position. Negative positions count from the end."""
    return f"substr(binary({null_to_empty(text)}), {position}, 1)"


def _starts_with_printable(text: str, lowest: str = "!") -> str:
    return f"{null_to_empty(text)} >= '{lowest}' AND {null_to_empty(text)} < '~'"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` only removes plain spaces.

    Trimming with a character list is slow, so it is skipped in the common case where the string
    starts and ends with a visible ASCII character.
    """
    ends_with_printable = f"{byte_at(text, -1)} > X'20' AND {byte_at(text, -1)} < X'7F'"
    return f"IF({_starts_with_printable(text)} AND {ends_with_printable}, {text}, {_trim(text)})"


def _trim(text: str) -> str:
    return f"btrim({text}, {literal(WHITESPACE)})"


def is_blank(text: str) -> str:
    """Check whether a string is null, empty or only whitespace."""
    return f"({text} IS NULL OR NOT ({_starts_with_printable(text)}) AND {_trim(text)} = '')"


def is_usable(text: str) -> str:
    """Check that an address or code is not null, blank or a placeholder."""
    not_placeholder = f"{_trim(null_to_empty(text))} NOT IN ({literals(PLACEHOLDERS)})"
    return f"({_starts_with_printable(text, lowest='1')} OR {not_placeholder})"


def usable(text: str) -> str:
    """Trim an address or code, replacing blanks and placeholders with null."""
    return f"IF({is_usable(text)}, {strip(text)}, NULL)"


def parse_integer(text: str) -> str:
    """Parse an optional minus sign and 1 to 18 digits as a bigint. Other strings give null."""
    pattern = literal(r"^-?\d{1,18}\z")
    return f"IF({text} RLIKE {pattern}, bigint({text}), NULL)"


def field(text: str, separator: str, position: int) -> str:
    """Extract a field by 1-based position, which must exist. Much cheaper than ``split_part``."""
    delimiter = literal(separator)
    return f"substring_index(substring_index({text}, {delimiter}, {position}), {delimiter}, -1)"


def fold_case(text: str) -> str:
    """Apply Unicode case folding, so that 'Straße' equals 'STRASSE'.

    Uppercasing and then lowercasing expands special letters, and final sigma is normalized
    afterwards. Dotless i must be preserved, so it is temporarily replaced with a noncharacter.
    """
    expanded = f"lower(upper(replace(lower({text}), 'ı', '\\uFDD0')))"
    return f"replace(replace({expanded}, 'ς', 'σ'), '\\uFDD0', 'ı')"


def strip_accents(text: str) -> str:
    """Replace accented Latin letters with their base letters. Expects lowercase input."""
    letters = (letter for letter in map(chr, range(0xE0, 0x180)) if letter.islower())
    base_names = {
        letter: unicodedata.name(letter).split()[3].lower() for letter in letters
    }
    replacements = {
        letter: base for letter, base in base_names.items() if len(base) == 1
    }
    return f"translate({text}, '{''.join(replacements)}', '{''.join(replacements.values())}')"


def escape_markup(text: str) -> str:
    """Escape HTML special characters."""
    for character, entity in MARKUP_ESCAPES.items():
        text = f"replace({text}, {literal(character)}, '{entity}')"
    return text
