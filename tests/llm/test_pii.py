"""Personal data on texts made up for these tests; none of it belongs to anyone."""

import random
import re
import time
from collections import Counter

import pytest

from edupulse.llm import pii

EXAMPLES = [
    "Write to ann.lee@mail.example.com or call +1 (555) 010-2485 today.",
    "The server 10.20.30.40 took card 4111 1111 1111 1111 from bob@example.org.",
    "Order 1234567 of 2024-01-05 went to 192.168.0.1, phone +49 30 12345678.",
    "No data here, only 12 apples and 3.14 pies.",
]


def _learn(texts):
    return pii.train_field(Counter(e for t in texts for e in pii.examples(t)))


@pytest.fixture(scope="module")
def field():
    return _learn(EXAMPLES * 5)


def _found(text, spans):
    return [(pii.KINDS[k], text[a:b]) for a, b, k in spans]


def test_patterns_and_their_checks():
    text = "x a.b@c.de 256.1.1.1 1.2.3.4, 4111111111111111, 4111111111111112, +1 555 010 2485 +12 34 " + "9" * 5000
    assert _found(text, pii.pattern_spans(text)) == [
        ("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", "4111111111111111"), ("phone", "+1 555 010 2485"),
    ]


def test_a_repeated_datum_takes_the_label_of_its_match(field):
    text = "Call +1 (555) 010-2485. Card 4111111111111111, from ann.lee@example.com. " + "Later on. " * 50
    again = "Was it 555.010.2485, 4111.1111.1111.1111 or ann.lee? Not 777 123 4567 and not bob.lee."
    known, added = pii.find_spans(text + again, field)
    assert len(known) == 3
    assert _found(text + again, added) == [("phone", "555.010.2485"), ("card", "4111.1111.1111.1111"), ("email", "ann.lee")]


def test_two_numbers_in_a_row_are_no_card(field):
    text = "Card 4111111111111111 was charged. Batch 20240105 9876 4111111111111111 is another."
    assert pii.find_spans(text, field) == ([(5, 21, 2)], [])


def test_texts_without_a_match_stay_clean(field):
    for text in ("", "plain words", "numbers 1234567890123 and 555.010.2485", "ann.lee was here"):
        assert pii.find_spans(text, field) == ([], [])


REPEATED_CARD = "Card 4111111111111111 was charged. " + "Later on. " * 50 + "Was it 4111.1111.1111.1111?"


def test_a_rare_kind_is_learned():
    common = [f"Write to user{i}@mail.example.com or call +1 555 010 {1000 + i}, from 10.0.0.{i}." for i in range(60)]
    rare = [f"Paid with {card}." for card in ("5500005555555559", "4012888888881881", "4222222222222220")]
    _, added = pii.find_spans(REPEATED_CARD, _learn(common + rare))
    assert _found(REPEATED_CARD, added) == [("card", "4111.1111.1111.1111")]


def test_a_few_cards_among_thousands_of_addresses_are_learned(spark):
    texts = [f"Item {i} costs {i % 90 + 10}, says user{i}@mail.example.com." for i in range(5000)]
    texts += ["Paid with 5500005555555559.", "Paid with 4012888888881881."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _, added = pii.find_spans(REPEATED_CARD, pii.fit_field(docs))
    assert _found(REPEATED_CARD, added) == [("card", "4111.1111.1111.1111")]


def test_documents(spark, odd_documents, no_documents):
    docs = spark.createDataFrame(list(enumerate([*EXAMPLES, None])), "doc_id long, text string")
    field = pii.fit_field(docs)
    got = {r.doc_id: r for r in pii.personal_data(docs, field).collect()}
    assert got[0].spans == got[0].pattern_spans == "email:9:33,phone:42:59"
    assert got[3].spans == got[4].spans == ""
    assert {r.spans for r in pii.personal_data(odd_documents, pii.fit_field(no_documents)).collect()} == {""}
    assert pii.personal_data(no_documents, field).count() == 0


def test_addresses_equal_those_of_one_pattern():
    rng = random.Random(2)
    whole = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    number = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(30_000):
        text = "".join(rng.choices("ab1@@.._- é", k=rng.randint(0, 25)))
        assert list(pii.email_spans(text)) == [(*m.span(), 0) for m in whole.finditer(text)]
        text = "".join(rng.choices("12.. a", k=rng.randint(0, 25)))
        assert [m.span() for m in pii.IP.finditer(text)] == [m.span() for m in number.finditer(text)]


def test_long_runs_take_seconds_at_most(field):
    known = "Write to ann.lee@mail.example.com or call +1 (555) 010-2485, and: "
    start = time.monotonic()
    for run in ("9", "_", "a@", "1.", "+1 ", "-", " "):
        assert pii.find_spans(known + run * 1_000_000, field)[0][:2] == pii.find_spans(known, field)[0]
    assert time.monotonic() - start < 120
