"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.compare import collect_as_dict, assert_same_rows
from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    get_executed_plan,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from tillscope.llm import queries
from tillscope.llm.pii.detection import find_personal_data
from tillscope.llm.pii.label_model import fit_classifier

PII_EXAMPLES = [
    ("Please call me on ", "(212) 555-0142", " tomorrow.", "likely_phone"),
    ("Téléphone : ", "01 99 00 12 34", "", "likely_phone"),
    ("Write to ", "jo.bloggs [at] example [dot] org", " soon", "likely_email"),
    ("Her SSN is ", "219-09-9999", ".", "ssn"),
    ("Pay into ", "DE89 3704 0044 0532 0130 00", " today", "iban"),
    ("The client at ", "2001:db8:85a3::8a2e:370:7334", " left", "likely_ip"),
    ("They live at ", "221 Willow Creek Road", ", I think", "address"),
    ("We met Dr. ", "Quennell", " there", "name"),
    ("It was ", "Maria Quennell-Abara", " who knew", "name"),
    ("My credit card is ", "4111 1111 1111 1112", ", mistyped", "likely_card"),
]
NON_PII_TEXTS = [
    "In 1999 there were 1200 of them, and 35 were left by 2004.",
    "See order no. 212-555-0142 and part 000-12-3456.",
    "It ran from 12:30:45 until the 03.04.2020 at +3.5 degrees.",
    "The John Quennell Foundation owns the Paul Street Hotel.",
    "Use version 300.1.2.3 with ISBN 978-3-16-148410-0.",
]


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    luhn_terms = (
        sum(divmod(digit << position % 2, 10))
        for position, digit in enumerate(extract_digits(text)[::-1])
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_report(doc_id, text):
    spans_by_kind = {
        kind: [
            match.span()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    }
    spans = sorted(
        ((kind, *span) for kind in spans_by_kind for span in spans_by_kind[kind]),
        key=lambda s: s[1],
    )
    serialized = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *map(len, spans_by_kind.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_rules_match_brute_force(spark, corpus_tables, tmp_path):
    rng = random.Random(5)
    parts = [
        *"@@...-+ _(😀\n",
        "a.b",
        "x",
        "1",
        "0255",
        "256",
        "1.2.",
        "+49",
        "4111",
        "11111111",
    ]
    rows = (
        read_rows(corpus_tables, "documents", "doc_id", "text") + make_edge_case_rows()
    )
    rows += [(-n, "".join(rng.choices(parts, k=80))) for n in range(400)]
    rows += [(5000, "a@b.c_d@e.f"), (5001, "é 1.2.3.4 x@y.z" * 700)]
    result = queries.personal_data(spark, write_tables(tmp_path, rows))
    assert_same_rows(result.drop("spans"), [reference_report(*row) for row in rows])
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(result))


def test_classifier_detects_pii_without_false_positives(spark):
    texts = ["".join(parts[:3]) for parts in PII_EXAMPLES] + NON_PII_TEXTS
    texts += ["7" * 200_000, "a" * 200_000 + "@", "1 " * 100_000, "+1" * 50_000, None]
    result = find_personal_data(
        with_conflicting_columns(create_df(spark, list(enumerate(texts))))
    )
    detections = [
        (texts[n][span["start"] : span["end"]], span["kind"])
        for n, spans in collect_as_dict(result, "doc_id", "spans").items()
        for span in spans
    ]
    assert detections == [(value, kind) for _, value, _, kind in PII_EXAMPLES]


def test_label_model_recovers_reliabilities_and_outperforms_majority_vote():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.9, 0.62, 0.62, 0.65])
    labels = np.where(rng.random(40_000) < 0.4, 1, -1)
    votes = (
        np.where(rng.random((len(labels), 5)) < reliabilities, 1, -1) * labels[:, None]
    )
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(votes[:30_000], axis=0, return_counts=True)
    classifier = fit_classifier(
        np.ones((len(counts), 1)), patterns, counts.astype(float)
    )
    assert classifier.reliabilities == pytest.approx(reliabilities, abs=0.02)

    votes = votes[30_000:]
    labels = labels[30_000:] > 0
    log_odds = classifier.kind_offsets[0] + classifier.vote_weights[
        np.arange(5), votes + 1
    ].sum(1)
    assert (
        np.mean((log_odds > 0) == labels) > np.mean((votes.sum(1) > 0) == labels) + 0.03
    )
