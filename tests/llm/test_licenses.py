import random

import pytest

from claimflow.llm.license_notices import KEY_PHRASES, STANDARD_NOTICES, Notice
from claimflow.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.helpers import make_documents, prose, with_colliding_columns


def test_key_phrases_match_brute_force(spark):
    rng = random.Random(0)
    tokens = "CC by cc-BY all rights reserved General Public License x é cc\xa0by _ \n".split(
        " "
    )
    texts = [
        " ".join(rng.choices([*tokens, "ALL rights", "general public"], k=60))
        for _ in range(100)
    ]
    texts += [None, "", "cc", "cc cc by by", f"{prose(1, 60_000)} All rights, reserved"]
    docs = with_colliding_columns(
        make_documents(spark, list(enumerate(texts))), "file", "hits", "matches"
    )
    actual = {
        row.doc_id: (row.n_words, [(match.start, match.label) for match in row.matches])
        for row in scan_licenses(docs, KEY_PHRASES).collect()
    }
    expected = (
        (len(brute_force.license_words(text)), brute_force.key_phrases(text))
        for text in texts
    )
    assert actual == dict(enumerate(expected))


def test_standard_notices_match_themselves_with_full_score(spark):
    rows = [
        (doc_id, f"{prose(doc_id, 20)} {notice.wording}")
        for doc_id, notice in enumerate(STANDARD_NOTICES)
    ]
    for row in scan_licenses(make_documents(spark, rows), STANDARD_NOTICES).collect():
        assert (20, row.doc_id, STANDARD_NOTICES[row.doc_id].label, 1.0) in row.matches


def test_mandatory_phrases_determine_match_and_optional_words_affect_score(spark):
    notice = Notice("made-up", "given under the {zebra terms} of {use only}")
    texts = ["given under the zebra terms of use only", "zebra terms for use only"]
    texts += ["the zebra terms of use", "zebra terms use only"]
    rows = [*enumerate(texts), (None, texts[0]), (None, texts[0])]
    result = (
        scan_licenses(make_documents(spark, rows), [notice]).orderBy("doc_id").collect()
    )
    assert [[match.start for match in row.matches] for row in result] == [
        [0],
        [0],
        [0],
        [-3],
        [],
        [],
    ]
    assert result[2].matches[0].score == 1 and 0.3 < result[3].matches[0].score < 0.7


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_rejects_notice_without_mandatory_phrase(spark):
    with pytest.raises(ValueError, match="mandatory"):
        scan_licenses(make_documents(spark, []), [Notice("vague", "some words")])
