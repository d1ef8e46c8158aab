import numpy as np

from claimflow.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from claimflow.llm.quality import drop_low_quality, score_quality
from tests.llm import brute_force
from tests.llm.helpers import (
    assert_colliding_columns_intact,
    make_documents,
    prose,
    with_colliding_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def junk(seed):
    """Generate synthetic, deliberately corrupted text."""
    words = prose(seed, 80).split()
    return ["### ".join(words), "!! ".join(words).upper(), " | ".join(words)][seed % 3]


def test_label_model_identifies_noisy_rule():
    rng = np.random.default_rng(0)
    is_good = rng.random(20_000) < 0.8
    accuracies = np.array([0.97, 0.95, 0.9, 0.9, 0.6])
    is_correct = rng.random((len(is_good), 5)) < accuracies
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good[:, None], GOOD, BAD),
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert (
        np.abs(model.accuracies - accuracies).max() < 0.02
        and abs(model.good_share - 0.8) < 0.02
    )
    passes_all_rules = (votes != BAD).all(axis=1)
    assert (
        ((model.probability_good(votes) >= 0.5) == is_good).mean()
        > 0.97
        > 0.7
        > (passes_all_rules == is_good).mean()
    )


def test_counts_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n\t",
        "a\xa0b\x1cc \x0b d\x0c🙂 <#>",
        "x\n\nx\n x\nx\r\n \n \nx",
        "a a a a a",
        "a a a a a a",
    ]
    texts += [
        "a b c d e",
        "x a b c d e y\na b c d e",
        prose(1, 9),
        prose(1, 10),
        f"{prose(2, 50_000)} {prose(2, 70)}",
    ]
    rows = [*enumerate(texts), (None, prose(3, 30)), (None, prose(3, 30))]
    result = score_quality(
        with_colliding_columns(make_documents(spark, rows), "n_words", "kept")
    ).docs.collect()
    for row in result:
        assert tuple(row[name] for name in COUNT_COLUMNS) == brute_force.base_counts(
            row.text
        )
    assert len(result) == len(rows) and all(
        row.kept != row.base_failed for row in result
    )
    assert_colliding_columns_intact(result)


def test_drops_low_quality_docs_but_tolerates_one_failed_rule(spark):
    clean_texts = [
        *(prose(seed, 12 + 3 * seed) for seed in range(200)),
        prose(500, 200) + "\nla la" * 5,
    ]
    docs = with_colliding_columns(
        make_documents(
            spark, list(enumerate([*clean_texts, *map(junk, range(30)), None]))
        ),
        "kept",
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(clean_texts))
    )


def test_keeps_all_docs_in_clean_corpus(spark):
    assert (
        drop_low_quality(
            make_documents(
                spark, [(seed, prose(seed, 10 + seed)) for seed in range(300)]
            )
        ).count()
        == 300
    )


def test_empty_or_null_input_returns_no_rows(spark):
    assert drop_low_quality(make_documents(spark, [])).collect() == []
    assert drop_low_quality(make_documents(spark, [(1, None)])).collect() == []
