"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "th er ing and ed wh ly on".split(),
    "de": "sch ung keit ein ü ach ge ß".split(),
    "ru": "ст ов ни ра ко же ый ть".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate text from random syllables. For English, about 25% of the words are stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "is"])
            if lang == "en" and rng.random() < 0.25
            else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    )


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build documents from `texts`, with sequential IDs from 0 and all other columns null."""
    return make_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with operator column names, plus one that needs quoting."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*names, "row", "_salt", "a.b")}
    )


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
