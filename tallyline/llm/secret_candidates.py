"""Patterns that match candidate credentials, and features for filtering out false positives."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.sql import literal

CONTEXT_CHARS = 48

_SECRET_WORD = (
    r"pass(?:w(?:or)?d|phrase|code)|(?<![a-z])(?:pass|pw|pin|auth)|pwd|secret|token|credentials?"
    r"|(?:api|access|account|private|auth|master|signing|encryption)[ _-]?key|bearer"
)
_SECRET_NAME = rf"(?i:(?:{_SECRET_WORD})(?:_?key)?)"
_KEY_LABEL = r"[A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
_KEY_LINE = (
    r"(?:Proc-Type|DEK-Info|Version|Comment):[^\r\n\\]*+|[A-Za-z0-9+/=]{16,}+"
    r"""|[A-Za-z0-9+/=]++(?=\h*+(?:[\r\n"']|\\[rn]|\.{3}|\z))"""
)
# Match through the END line or, if the key is truncated, while the lines look like key data.
_PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}(?:(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
    rf"|(?:(?:\s|\\[rn])*+(?:{_KEY_LINE}))*+)"
)
_URL_PASSWORD = r"(?<=:)[^\s/@]++(?=@)"
_NOT_URL_LOOKAHEAD = r"(?![a-z0-9+]{0,24}:?//)"
_UNQUOTED = r"""[^\s"',;&<>]"""
_ASSIGNED_VALUE = rf"""(?<=[=:] ?["']?){_NOT_URL_LOOKAHEAD}{_UNQUOTED}{{6,}}+"""
_LONG_TOKEN = (
    r"(?<![_+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]|[A-Z]{16}))"
    r"""[\w+/-]++(?:\.[\w-]{8,}+){0,2}(?:={1,2}+(?![\w"']))?"""
)
_INNER_CANDIDATE = (
    rf"[=:]|(?<=[A-Za-z])(?=\h++(?i:is)\b)(?<={_SECRET_NAME})"
    rf"|(?<![A-Za-z0-9])(?:-----BEGIN|{_LONG_TOKEN})"
)


def _value_pattern(guard: str = "", min_length: int = 1) -> str:
    """Build a regex that matches a value up to its closing quote or, if unquoted, a separator.

    The `guard` assertion must hold throughout the value.
    """
    quantifier = f"{{{min_length},}}+"
    quoted = (
        rf"(?<={q})(?:{guard}(?:\\.|[^{q}\\\r\n])){quantifier}(?={q})" for q in "\"'"
    )
    return "|".join([*quoted, rf"(?:{guard}{_UNQUOTED}){quantifier}(?!{_UNQUOTED})"])


# Prefixes that make a value of any length a candidate: a credential name in an assignment,
# sentence, tag or command-line option, an authorisation scheme, or the username in a URL.
_CREDENTIAL_PREFIX = (
    rf"""(?<=[A-Za-z])(?=["']?\h*+[=:]|>|\h++(?i:is)\b)(?<={_SECRET_NAME})"""
    r"""["']?\h*+(?:=>|[=:]=?|(?i:is):?|>(?=[^<\s]++</))\h*+["']?+"""
    rf"""|--[\w-]{{0,40}}?{_SECRET_NAME}\h++(?!-)["']?+"""
    r"""|(?<=[=:])\h*+["']?+(?i:basic|bearer|token)\h++"""
    rf"|://[^\s:/@]*+:(?={_URL_PASSWORD})"
)
# A value assigned to any other name can only be classified by its content, so it needs a minimum
# length. If it has nested candidates, as a connection string does, those are matched individually.
_ASSIGNMENT_PREFIX = (
    rf"""(?<=[=:])\h*+["']?+(?={_value_pattern(f"(?!{_INNER_CANDIDATE})", 6)})"""
)
# Deliberately high recall: the random forest removes false positives. A lookbehind cannot span
# unbounded whitespace, so each match starts with a prefix (group 1) that is not part of the value.
CANDIDATE_PATTERN = (
    rf"({_CREDENTIAL_PREFIX}|{_ASSIGNMENT_PREFIX})"
    rf"(?:{_PRIVATE_KEY}|(?<!{_SECRET_NAME}:){_URL_PASSWORD}|{_NOT_URL_LOOKAHEAD}(?:{_value_pattern()}))"
    rf"|(?<![A-Za-z0-9])(?:{_PRIVATE_KEY}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"
)

# Prefixes of publicly documented key and token formats.
_KNOWN_PREFIX = (
    r"(^|\s)(A[KS]IA|gh[pousr]_|glpat-|xox[abp]-|sk[-_]|AIza|eyJ|-----BEGIN)"
)
# Words common in identifiers, settings and placeholders, but unlikely in random credentials.
_DICTIONARY = """
    access account action admin application array auth base buffer build cache change class client
    config connect content context count create data default demo description development disabled
    dummy enabled enter environ error event example factory false field file format get handler
    here hidden host http image index info input insert item key length list local login manager
    message method model name none null number object option page password path placeholder
    please private production project public read redacted release replace report request required
    resource response result sample secret server service session set source state status storage
    string system table test text time token true type update user value version window with your
""".split()
_HARMLESS_WORD = (
    r"commit|sha\d*|md5|checksum|digest|hash|etag|integrity|version|(\b|_|uu|gu)id"
)
_REFERENCE = r"\A(?:\$[{(A-Z_]{2}|%[(A-Z_]{2}|%s\z|[{\[]|[A-Za-z_.]{3,}[(\[])"
_EXAMPLE_WORD = r"(?i)\b(for example|dummy|fake)\b"
_SETTINGS_PATH = r"(?i)\.env|config|settings|credentials|\.(ya?ml|ini|pem)$"
_SAMPLE_PATH = r"(?i)(^|[/_.-])(tests?|examples?|fixtures?|lock|sum)([/_.-]|$)"


def candidates_with_context(gaps: Column, values: Column, path: Column) -> Column:
    """Build a struct for each candidate in `values` with `path` and `before` and `after` context.

    `gaps` holds the text segments around the values, so it has one more element. Runs of
    horizontal whitespace before a value are collapsed so that alignment padding does not push
    its name out of the context window.
    """
    context_chars = F.lit(CONTEXT_CHARS)

    def add_context(value: Column, index: Column) -> Column:
        preceding = F.concat_ws("", F.get(values, index - 1), gaps[index])
        return F.struct(
            value.alias("value"),
            F.right(F.regexp_replace(preceding, r"\h{2,}", " "), context_chars).alias(
                "before"
            ),
            F.left(gaps[index + 1], context_chars).alias("after"),
            path.alias("path"),
        )

    return F.transform(values, add_context)


def feature_expressions(finding: str) -> dict[str, str]:
    """Return SQL per feature for a struct with non-null `value`, `before`, `after` and `path`."""
    value, before, after, path = (
        f"{finding}.{field}" for field in ("value", "before", "after", "path")
    )
    length = f"greatest(length({value}), 1)"

    def rate(pattern: str) -> str:
        return f"regexp_count({value}, {literal(pattern)}) / {length}"

    def coverage(pattern: str) -> str:
        return f"1 - length(regexp_replace({value}, {literal(pattern)}, '')) / {length}"

    def matches(text: str, pattern: str) -> str:
        return f"double({text} RLIKE {literal(pattern)})"

    dictionary_pattern = "|".join(sorted(_DICTIONARY, key=len, reverse=True))
    auth_prefix = r"authorization\W{1,5}basic|://[^\s:/]*(?=:\z)"
    return {
        "length": f"double({length})",
        "class_transitions": rate(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[\W_](?=[^\W_])"
        ),
        "letter_digit_transitions": rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        "case_transitions": rate(r"[a-z](?=[A-Z])"),
        "repeated_characters": rate(r"(.)(?=\1)"),
        "digit_share": coverage(r"\d"),
        "lower_case_share": coverage("[a-z]"),
        "separator_share": coverage(r"[-_./:@(){}\[\]]"),
        "dictionary_coverage": coverage(f"(?i){dictionary_pattern}"),
        "known_prefix": matches(value, _KNOWN_PREFIX),
        "refers_elsewhere": matches(value, _REFERENCE),
        "settings_path": matches(path, _SETTINGS_PATH),
        "sample_path": matches(path, _SAMPLE_PATH),
        "named_as_secret": matches(
            before, rf"(?i)({_SECRET_NAME}(\his)?|{auth_prefix})\W{{1,5}}\z"
        ),
        "named_as_harmless": matches(before, rf"(?i)({_HARMLESS_WORD})\W{{1,5}}\z"),
        "given_as_literal": matches(before, r"""(["'>:]|=\h?)\z"""),
        "in_sentence": matches(before, r"(?i)\his\h\z"),
        "called_an_example": matches(f"{before} || ' ' || {after}", _EXAMPLE_WORD),
    }
