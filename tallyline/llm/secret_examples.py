"""Synthetic labelled findings for training the scanner before real ones have been reviewed.

Every value is generated from a hash of its row number. None is a real credential.
"""

import string
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.sql import literal, literals

_HEX = string.digits + "abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits

# Text that immediately precedes a value.
_LITERAL_PREFIXES = (
    *(
        "password=",
        "DB_PASS=",
        "pw='",
        'token = "',
        "access_token=",
        '"client_secret": "',
    ),
    *("SECRET_KEY = ", ";AccountKey=", "<passcode>", "postgres://app:", "amqp://:"),
)
_KEYWORD_PREFIXES = (
    "passwd: ",
    "api_key: ",
    "Bearer ",
    "Authorization: Basic ",
    "--password ",
)
_SENTENCE_PREFIXES = (
    "the password is ",
    "Your token is ",
    "its secret is ",
    "API key is ",
)
_HARMLESS_PREFIXES = (
    "commit ",
    "sha256: ",
    "checksum=",
    'etag = "',
    "request_id=",
    '"uuid": "',
)
_SETTING_PREFIXES = (
    "name=",
    "status: ",
    'title = "',
    "page=",
    "Note: ",
    "plan: basic ",
)
_PROSE_PREFIXES = ("", "and then ", "see ", "as follows. ", "(")

_SUFFIXES = ("", "\n", '" ', " and so on", ". Then")
_PATHS = ("", "web", "src/app.py", "notes/todo.txt", "deploy/.env", "config/app.yaml")
_SAMPLE_PATHS = ("tests/fixtures/users.json", "examples/login.py")
_WORDS = (
    "user",
    "Name",
    "Service",
    "default",
    "Factory",
    "request",
    "Handler",
    "config",
    "Value",
)
_PLACEHOLDERS = (
    *(
        "changeme",
        "your_api_key_here",
        "${DB_PASSWORD}",
        "[REDACTED]",
        "os.environ[",
        "********",
    ),
    *(
        "xxxxxxxxxxxxxxxxxxxx",
        "example-token",
        "INSERT_SECRET_HERE",
        "get_token()",
        "required",
    ),
)
_SHORT_SETTINGS = "true False null None 0 1 512 %s {} $TOKEN *** ...".split()


def generate_synthetic_findings(
    spark: SparkSession, num_rows: int = 6_000
) -> DataFrame:
    """Generate deterministic findings with `value`, `before`, `after`, `path` and `is_secret`.

    `family` identifies the value type and context that each row was generated from.
    """
    rng = _RandomSql()
    hexadecimal = rng.text(_HEX, 12, 64)
    alnum = rng.text(_ALPHANUMERIC, 12, 48)
    issued_credential = rng.either(
        f"'AKIA' || {rng.text(string.ascii_uppercase + string.digits, 16, 16)}",
        f"'AKIA' || {rng.text(string.ascii_uppercase, 16, 16)}",
        f"{rng.pick(('ghp_', 'glpat-', 'xoxb-', 'sk-', 'sk_live_', 'AIza'))} || {alnum}",
        f"concat_ws('.', 'eyJ' || {alnum}, {rng.text(_ALPHANUMERIC, 40, 90)}, {alnum})",
        f"'-----BEGIN PRIVATE KEY-----' || {rng.text(_ALPHANUMERIC + '+/', 1, 400)}",
    )
    uuid = (
        f"concat_ws('-', {', '.join(rng.text(_HEX, n, n) for n in (8, 4, 4, 4, 12))})"
    )
    separator = rng.pick(("", "_", "/", "-", "."))
    identifier = (
        f"concat_ws({separator}, {', '.join(rng.pick(_WORDS) for _ in range(4))})"
    )
    values = {
        "issued": issued_credential,
        "hex": hexadecimal,
        "mixed": alnum,
        "base64": f"{rng.text(_ALPHANUMERIC + '+/', 14, 86)} || {rng.pick(('', '=', '=='))}",
        "uuid": uuid,
        "password": rng.text(_ALPHANUMERIC + string.digits + "!#%*", 4, 20),
        "digits": rng.text(string.digits, 4, 24),
        "letters": rng.text(string.ascii_lowercase, 17, 40),
        "capitals": rng.text(string.ascii_uppercase, 16, 30),
        "word": f"{rng.text(string.ascii_lowercase, 1, 14)} || {rng.pick(('', '', '', '.'))}",
        "identifier": f"{identifier} || {rng.pick(('', '', '2', '64'))}",
        "placeholder": rng.pick(_PLACEHOLDERS),
        "setting": rng.pick(_SHORT_SETTINGS),
    }
    all_paths = _PATHS + _SAMPLE_PATHS
    secret_prefixes = _LITERAL_PREFIXES + _KEYWORD_PREFIXES
    random = "hex mixed base64 uuid password digits"
    benign = "identifier placeholder setting"
    generic = f"{random} letters capitals word identifier"
    # Context name -> (prefixes, paths, secret value types, non-secret value types).
    contexts = {
        "literal": (
            _LITERAL_PREFIXES,
            _PATHS,
            f"issued {random} letters capitals word",
            benign,
        ),
        "name": (
            _KEYWORD_PREFIXES,
            _PATHS,
            f"issued {random} letters capitals",
            f"word {benign}",
        ),
        "sentence": (
            _SENTENCE_PREFIXES,
            _PATHS,
            f"issued {random} letters",
            f"word {benign}",
        ),
        "example": (
            [f"for example {p}" for p in secret_prefixes],
            _SAMPLE_PATHS,
            "issued",
            "password",
        ),
        "setting": (
            _HARMLESS_PREFIXES + _SETTING_PREFIXES,
            all_paths,
            "issued",
            generic,
        ),
        "prose": (_PROSE_PREFIXES, all_paths, "issued", generic),
    }
    families = [
        f"struct('{kind}' AS kind, '{context}' AS place, {is_secret} AS is_secret)"
        for context, (_, _, *kind_groups) in contexts.items()
        for is_secret, kinds in zip((True, False), kind_groups)
        for kind in kinds.split()
    ]
    prefixes, paths = (
        {name: rng.pick(spec[i]) for name, spec in contexts.items()} for i in (0, 1)
    )
    row_ids = spark.range(num_rows, numPartitions=4)
    return row_ids.selectExpr(
        "id", f"inline(array({rng.either(*families)}))"
    ).selectExpr(
        *(
            f"{_case_sql('kind', values)} AS value",
            f"{_case_sql('place', prefixes)} AS before",
        ),
        *(f"{rng.pick(_SUFFIXES)} AS after", f"{_case_sql('place', paths)} AS path"),
        *("is_secret", "kind || ' in ' || place AS family"),
    )


def _case_sql(column: str, expressions: Mapping[str, str]) -> str:
    cases = " ".join(f"WHEN '{name}' THEN {sql}" for name, sql in expressions.items())
    return f"CASE {column} {cases} END"


class _RandomSql:
    """Builds SQL for independent pseudo-random values, all derived from a row's `id`."""

    def __init__(self):
        self._seeds = count()

    def either(self, *expressions: str) -> str:
        cases = " ".join(
            f"WHEN {index} THEN {sql}" for index, sql in enumerate(expressions)
        )
        return f"CASE {self._below(len(expressions))} {cases} END"

    def pick(self, choices: Sequence[str]) -> str:
        return f"array({literals(choices)})[{self._below(len(choices))}]"

    def text(self, alphabet: str, min_length: int, max_length: int) -> str:
        positions = (
            f"sequence(1, {min_length} + {self._below(max_length - min_length + 1)})"
        )
        char = (
            f"substring({literal(alphabet)}, 1 + {self._below(len(alphabet), 'at')}, 1)"
        )
        return f"array_join(transform({positions}, at -> {char}), '')"

    def _below(self, bound: int, salt: str = "0") -> str:
        return f"pmod(hash(id, {next(self._seeds)}, {salt}), {bound})"
