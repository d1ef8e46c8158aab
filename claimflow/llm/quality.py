"""Document quality scoring with weak supervision: rules vote or abstain, and a fitted label model weights the votes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.columns import quote_columns
from claimflow.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from claimflow.llm.resources import limit_arrow_batches, materialize_compressed
from claimflow.llm.text_signals import SIGNALS, text_signals
from claimflow.operators.layout import unused_column_name

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Fitting collects one row per vote pattern, so this limit caps the result at 3**12 = 531,441 rows.
MAX_RULES = 12


class RatioRule(NamedTuple):
    """A labelling function on the ratio of two signals: BAD outside `tolerated`, GOOD inside `typical`, else ABSTAIN.

    Also abstains when the denominator is below `least`, since ratios of small counts are unreliable.
    """

    name: str
    numerator: str
    denominator: str
    tolerated: tuple[float, float]
    typical: tuple[float, float] | None = None
    least: int = MIN_WORDS

    def vote(self, signals: Column) -> Column:
        ratio = F.try_divide(signals[self.numerator], signals[self.denominator])
        vote = F.when(signals[self.denominator] < self.least, ABSTAIN).when(
            ~ratio.between(*self.tolerated), BAD
        )
        return (
            vote.when(ratio.between(*self.typical), GOOD) if self.typical else vote
        ).otherwise(ABSTAIN)


RULES = (
    RatioRule("symbols", "n_symbols", "n_words", (0, 0.3), (0, 0.1)),
    RatioRule("letters", "n_letters", "word_chars", (0.65, 1), (0.85, 1), least=200),
    RatioRule("capitals", "n_capitals", "n_letters", (0, 0.5), (0, 0.25)),
    RatioRule("exclamations", "n_exclamations", "n_words", (0, 0.3)),
    RatioRule(
        "letterless_words",
        "n_letterless_words",
        "n_words",
        (0, 0.3),
        (0, 0.15),
        least=20,
    ),
    RatioRule("decorated_words", "n_decorated_words", "n_words", (0, 0.3), (0, 0.15)),
    RatioRule("word_length", "word_chars", "n_words", (2.5, 12)),
    RatioRule("stutters", "n_stutters", "n_words", (0, 0.3)),
    RatioRule("vocabulary", "n_distinct_words", "n_words", (0.05, 1)),
    RatioRule("repeated_lines", "n_dup_lines", "n_lines", (0, 0.5), least=4),
    RatioRule("repeated_phrases", "n_repeat_words", "n_words", (0, 0.6)),
)


class QualityResult(NamedTuple):
    docs: DataFrame
    model: LabelModel


def score_quality(
    docs: DataFrame,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
    rules: Sequence[RatioRule] = RULES,
    min_quality: float = 0.5,
) -> QualityResult:
    """Return the `keep` columns (default: all) with text signals, `quality`, `base_failed` and `kept`, plus the model.

    `quality` is the posterior probability that a document is good, under a label model fitted to the votes
    on all of `docs`. A single BAD vote can therefore be outweighed, and unreliable rules get little weight.
    `base_failed` flags texts with fewer than 10 words or more than 20 percent of their words in repeated
    phrases. `kept` is true when `base_failed` is false and `quality` is at least `min_quality`.

    Null and empty texts have no words and fail. Every row is scored, including duplicates, and no id is required.
    Existing columns with the output names are overwritten. Empty input returns no rows and the prior model.
    """
    signals_df, output_columns, model = _fit_and_score(
        docs, text_column, docs.columns if keep is None else keep, rules, min_quality
    )
    return QualityResult(
        signals_df.withColumns(output_columns).drop(signals_df.columns[-1]), model
    )


def drop_low_quality(
    docs: DataFrame,
    text_column: str = "text",
    rules: Sequence[RatioRule] = RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Filter to the rows that `score_quality` marks as `kept`, returning only the input columns."""
    signals_df, output_columns, _ = _fit_and_score(
        docs, text_column, docs.columns, rules, min_quality
    )
    return signals_df.where(output_columns["kept"]).select(quote_columns(docs.columns))


def _fit_and_score(
    docs: DataFrame,
    text_column: str,
    keep: Sequence[str],
    rules: Sequence[RatioRule],
    min_quality: float,
) -> tuple[DataFrame, dict[str, Column], LabelModel]:
    """Return the materialized rows (signals in the last column), the output column expressions and the fitted model."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"the label model takes 1 to {MAX_RULES} rules")
    limit_arrow_batches(docs.sparkSession)
    signals_column = unused_column_name("signals", docs)
    signals_df = materialize_compressed(
        docs.select(
            *quote_columns(keep), text_signals(text_column).alias(signals_column)
        )
    )
    signals = F.col(signals_column)
    votes = [rule.vote(signals) for rule in rules]

    pattern_counts_df = signals_df.groupBy(
        *(vote.alias(f"vote_{index}") for index, vote in enumerate(votes))
    ).count()
    pattern_counts = np.array(sorted(pattern_counts_df.collect()), np.int64).reshape(
        -1, len(rules) + 1
    )
    model = fit_label_model(pattern_counts[:, :-1], pattern_counts[:, -1])

    evidence = (
        F.get(F.lit(weights), vote)
        for weights, vote in zip(model.evidence.tolist(), votes, strict=True)
    )
    quality = 1 / (1 + F.exp(-sum(evidence, F.lit(model.prior_log_odds))))
    base_failed = (signals.n_words < MIN_WORDS) | (
        100 * signals.n_repeat_words > MAX_REPEAT_PERCENT * signals.n_words
    )
    quality_columns = {
        "quality": quality,
        "base_failed": base_failed,
        "kept": ~base_failed & (quality >= min_quality),
    }
    return (
        signals_df,
        {signal: signals[signal] for signal in SIGNALS} | quality_columns,
        model,
    )
