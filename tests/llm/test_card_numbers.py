"""Card numbers beside other numbers.  All numbers are made up for the test."""

import re

import pytest

from drydock.llm.pseudonyms import pseudonymize

CARD = "4111 1111 1111 1111"


def test_numbers_beside_a_card_stay(spark):
    beside = ["{} 12/27", "{} 123", "12 {}", "2027 {}", "{} 2027", "{} 2027-01-05x", "no. 7 {} 123", "{}"]
    forms = [CARD, CARD.replace(" ", ""), CARD.replace(" ", "-")]
    rows = [(i, b.format(f)) for i, (b, f) in enumerate((b, f) for b in beside for f in forms)]
    got = {r.doc_id: r for r in pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    alone = {f: got[len(rows) - 3 + i].text for i, f in enumerate(forms)}
    assert all(alone[f] != f and re.sub(r"\d", "9", alone[f]) == re.sub(r"\d", "9", f) for f in forms)
    want = [b.format(alone[f]) for b in beside for f in forms]
    assert [got[i].text for i, _ in rows] == want
    assert all(r.replaced == 1 for r in got.values())


@pytest.mark.parametrize("text, cards", [("4111 1111 1111 1111 5500 0000 0000 0004", 2), ("41111111 11111111", 1), ("3782 822463 10005 1234", 1), ("4000 0000 0000 0000 006", 1), ("4111 1111 1111 1112 123", 0)])
def test_every_valid_card_is_replaced(spark, text, cards):
    assert pseudonymize(spark.createDataFrame([(1, text)], "doc_id long, text string"), "key").first().replaced == cards
