"""Classification of free-text return reasons that contain none of the known phrases.

Texts that do contain one form the training set, with the phrases masked so that the model must
learn from the surrounding words. The model is naive Bayes, stored as a table of counts.
Subtracting a text's own counts gives the exact leave-one-out model, so every labelled text gets
a held-out prediction in a single pass, with no folds to refit.
"""

import re

from pyspark.sql import DataFrame

from tallyline.functions.funnel import (
    REASON_PHRASES,
    STANDARD_VOCABULARY,
    Vocabulary,
    match_reason_phrase,
)
from tallyline.functions.sql import exprs, literal, literals
from tallyline.functions.text import is_blank, strip
from tallyline.operators.groups import SkewAwareGroups

CLASSES = tuple(REASON_PHRASES.values())
SMOOTHING = 0.1

_CLASS_COUNT_COLUMNS = {
    f"texts_{index}": phrase for index, phrase in enumerate(CLASSES)
}
_NON_WORD_PATTERN = literal(r"[^\p{L}\p{M}]+")
_TEXT_ID_EXPR = "unhex(sha2(reason_text, 256)) AS text_id"


def reason_texts(
    lines: DataFrame, vocabulary: Vocabulary = STANDARD_VOCABULARY
) -> DataFrame:
    """Return each distinct reason, trimmed and lowercased, with its `line_count` and `rule_class`."""
    non_blank = lines.filter(f"NOT {is_blank('rto_reason')}")
    texts = non_blank.selectExpr(f"lower({strip('rto_reason')}) AS reason_text")
    text_counts = texts.groupBy("reason_text").agg(*exprs("count(*) AS line_count"))
    return text_counts.selectExpr(
        "*", f"{match_reason_phrase('reason_text', vocabulary)} AS rule_class"
    )


def fit_reason_classifier(
    texts: DataFrame, vocabulary: Vocabulary = STANDARD_VOCABULARY
) -> DataFrame:
    """Fit the model by counting, per class, the labelled texts that contain each `term`."""
    count_exprs = (
        f"count_if(rule_class = '{phrase}') AS {name}"
        for name, phrase in _CLASS_COUNT_COLUMNS.items()
    )
    terms = _extract_terms(texts.filter("rule_class IS NOT NULL"), vocabulary)
    return terms.groupBy("term").agg(*exprs(*count_exprs))


def classify_reasons(
    texts: DataFrame,
    model: DataFrame,
    trained_on: bool = False,
    vocabulary: Vocabulary = STANDARD_VOCABULARY,
) -> DataFrame:
    """Add `predicted_class` and `confidence` to the output of `reason_texts`.

    Set `trained_on` if the model was fitted on these same texts, to get leave-one-out predictions.
    """
    terms = _extract_terms(texts, vocabulary)
    adjusted_counts = (
        f"coalesce({name}, 0) - int({trained_on} AND rule_class <=> '{phrase}') AS {name}"
        for name, phrase in _CLASS_COUNT_COLUMNS.items()
    )
    known_terms = (
        SkewAwareGroups(terms, ["term"], ["text_id"])
        .join(terms, model)
        .selectExpr("text_id", "term", *adjusted_counts)
        .filter(f"term = '' OR {' + '.join(_CLASS_COUNT_COLUMNS)} > 0")
    )
    scores = f"array({', '.join(map(_log_likelihood, _CLASS_COUNT_COLUMNS))}) AS scores"
    scored = known_terms.groupBy("text_id").agg(*exprs(scores))
    best_index = "int(array_position(scores, array_max(scores)))"
    softmax_denominator = "aggregate(scores, 0D, (total, score) -> total + exp(score - array_max(scores)))"
    return scored.join(texts.selectExpr("*", _TEXT_ID_EXPR), "text_id").selectExpr(
        *texts.columns,
        f"elt({best_index}, {literals(CLASSES)}) AS predicted_class",
        f"round(1 / {softmax_denominator}, 6) AS confidence",
    )


def _extract_terms(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Extract each text's distinct unigrams and bigrams, plus an empty term for the class prior."""
    # Match longest first, so that a phrase which starts with another one is masked in full.
    phrase_pattern = "|".join(
        map(re.escape, sorted(vocabulary.reasons, key=len, reverse=True))
    )
    masked = f"regexp_replace(reason_text, {literal(phrase_pattern)}, ' ')"
    words = f"array_remove(split({masked}, {_NON_WORD_PATTERN}), '') AS words"
    bigrams = (
        "transform(words, (word, place) -> concat_ws(' ', word, get(words, place + 1)))"
    )
    terms = f"explode(array_distinct(concat(array(''), words, {bigrams}))) AS term"
    tokenized = texts.selectExpr(_TEXT_ID_EXPR, "rule_class", words)
    return tokenized.selectExpr("text_id", "rule_class", terms)


def _log_likelihood(count: str) -> str:
    """Build a SQL aggregate over a text's terms that scores the class with count column `count`.

    The empty term occurs in every text, so the maximum count equals the class size.
    """
    score = f"sum(ln({count} + {SMOOTHING})) - (count(*) - 1) * ln(max({count}) + 1)"
    return f"IF(max({count}) > 0, {score}, -1E30)"
