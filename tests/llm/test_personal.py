"""Personal data: the certain kinds against plain patterns, the guessed ones on held-out examples."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from cartflow.llm import personal
from tests.llm.conftest import ODD

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plainly(text: str) -> list[tuple[int, int, str]]:
    return sorted(((m.start(), m.end(), k) for k, p in PLAIN.items() for m in re.finditer(p, text) if holds(k, m[0])),
                  key=lambda s: (s[0], list(PLAIN).index(s[2])))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(["a", "é", "@", ".", "b.c", "_x", "-", "+", " ", "(", "12", "4", "255", "256", "00", "4111 1111 1111 1111",
                                 "1.2.3.4", "+49 151 2345678", "a@b.cd", "٣"]), max_size=14).map("".join))
def test_certain_spans_equal_plain_patterns(text):
    assert personal.certain(text) == plainly(text)


@pytest.fixture(scope="module")
def detector(make):
    return personal.fit(make(*ODD))


def test_guesses_hold_on_sentences_never_seen(detector):
    rows = personal.invented(1500, seed=99)
    chances = detector.trees.chances(np.array([r for r, _ in rows]))
    chosen = np.array([c >= detector.thresholds[r[0]] for c, (r, _) in zip(chances, rows)])
    labels = np.array([label for _, label in rows])
    assert labels[chosen].mean() > 0.95 and chosen[labels].mean() > 0.8


def test_words_nearby_decide_what_a_number_is(detector):
    # Made-up numbers and addresses.
    found = lambda text: [text[a:b] for a, b, _ in detector.spans(text)]
    assert found("My mobile is (415) 555-2671, thanks") == ["(415) 555-2671"]
    assert found("Order no. 415 555 2671 has left") == []
    assert found("Write to ann.lee at host dot com") == ["ann.lee at host dot com"]
    assert found("We met at noon.Then we left") == []


def test_spans_and_redaction_of_odd_rows(make, detector):
    # Made-up addresses and numbers.
    texts = [(20, "é a@b.cd, 4111 1111 1111 1111 x", "a"), (21, "+49 151 2345678" * 2, "b")]
    docs = make(*ODD, *texts)
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in personal.find(docs, detector).collect() if r.doc_id and r.doc_id > 10}
    assert found == {i: plainly(t) for i, t, _ in texts}
    clean = personal.redact(docs, detector)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    told = {r.doc_id: r.text for r in clean.collect()}
    assert told[20] == "é <email>, <card> x" and told[1] is None and told[8] == "x" * 300_000
    assert personal.find(docs.limit(0), detector).collect() == []
    assert personal.fit(docs.limit(0)).spans("a@b.cd") == [(0, 6, "email")]
