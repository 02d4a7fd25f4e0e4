"""Tests for secret scanning. All keys and passwords are synthetic."""

import base64
import hashlib
import math
import random
import re
import string
import uuid
from collections import Counter
from unittest import mock

import pytest

from tests.compare import collect_as_dict, assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from tillscope.llm import queries, randomness, secret_scan
from tillscope.llm.distributions import chi_square_cdf, chi_square_quantile
from tillscope.llm.secret_scan import compute_fdr_thresholds, find_secrets

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
NON_SECRET_TEXTS = [
    "internationalization",
    "Donaudampfschifffahrtsgesellschaft",
    "getUserAccountBalanceByIdentifier",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/applications/defaults",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "2019-10-14_quarterly_report_v2",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
    "x" * 40,
    str(uuid.UUID(int=random.Random(1).getrandbits(128))),
]


def reference_report(doc_id, text):
    text = text or ""
    spans_by_kind = {
        "assign": [
            m.span() for m in re.finditer(ASSIGNMENT_PATTERN, text) if len(m[2]) >= 6
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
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
    parts = ["Token", "api_KEY", "ſecret", "toKen", "=", ": ", "'", "AKIA", "😀"]
    parts += ["0a1b2c3d4e5f", "ZZ9Z8YY7"]
    rows = (
        read_rows(corpus_tables, "documents", "doc_id", "text") + make_edge_case_rows()
    )
    rows += [(-n, "".join(rng.choices(parts, k=40))) for n in range(300)]
    result = queries.document_secrets(spark, write_tables(tmp_path, rows))
    expected = [reference_report(*row) for row in rows]
    assert all(sum(row[kind] for row in expected) for kind in (1, 2, 3))
    assert_same_rows(result.drop("spans"), expected)


def reference_spans(text, thresholds):
    """Find spans by running every pattern on the full text and randomness tests on every token."""
    spans = [
        (kind, *match.span(), True)
        for kind, rule in secret_scan.RULES.items()
        for match in rule.pattern.finditer(text)
        if len(match[rule.group]) >= rule.shortest
    ]
    for pattern in (r"([A-Za-z0-9+/_-]{12,})={0,2}", r"([A-Za-z0-9]{12,})"):
        for match in re.finditer(pattern, text):
            if encoding := randomness.infer_encoding(match[1]):
                min_score = thresholds.get(
                    (encoding.name, int(2 * math.log2(len(match[1])))), math.inf
                )
                if (
                    -4 * math.log2(randomness.text_p_value(match[1], encoding))
                    >= min_score
                ):
                    spans.append(("random", *match.span(), False))
    filtered_spans = []
    for kind, start, end, by_rule in sorted(spans, key=lambda span: span[1]):
        if by_rule or all(end > other[2] for other in filtered_spans):
            filtered_spans.append((kind, start, end, by_rule))
    return tuple(filtered_spans)


@pytest.mark.parametrize("bands", [(), (7,), (8, 9), (10, 11)])
def test_edge_case_spans_match_brute_force(spark, bands):
    rng = random.Random(6)
    # Synthetic fragments; the last two are deliberately invalid UTF-8.
    parts = [b"passWD", b"ApiKey", b"=", b": ", b" ", b"/", b"_", b"AKIA", b"\1" * 12]
    parts += [
        b"0a1b2c3d4e5f",
        b"ZZ9Z8YY7",
        b"q7XmT2vLp9Rd",
        "é😀".encode(),
        b"\xff",
        b"\xe2\x82",
    ]
    rows = [(n % 300, b"".join(rng.choices(parts, k=40))) for n in range(400)]
    rows += [
        (n, None if text is None else text.encode())
        for n, text in make_edge_case_rows()
    ]
    texts = create_df(spark, rows, "id long, text binary").selectExpr(
        "id", "string(text) AS text"
    )
    thresholds = {
        (encoding.name, band): 4 for encoding in randomness.ENCODINGS for band in bands
    }
    result_rows = (
        find_secrets(texts, thresholds=thresholds).select("id", "spans").collect()
    )
    assert Counter((n, tuple(spans)) for n, spans in result_rows) == Counter(
        (n, reference_spans((text or b"").decode(errors="replace"), thresholds))
        for n, text in rows
    )
    assert any(
        span.kind == "random" for _, spans in result_rows for span in spans
    ) == bool(bands)


def test_detects_full_key_across_chunk_boundary(spark):
    key = "0a1b2c3d4e5f" * 2
    chunk_boundary = secret_scan.CHARACTERS_AT_ONCE
    starts = range(chunk_boundary - 30, chunk_boundary + 30)
    result = find_secrets(
        create_df(spark, [(n, "é" * n + key) for n in starts]), thresholds={}
    )
    spans = result.selectExpr("doc_id", "inline(spans)")
    assert collect_sorted_rows(spans) == [
        (n, "hex", n, n + len(key), True) for n in starts
    ]


def test_caches_p_values_and_tests_words_in_one_pass(spark):
    # The second long word is a synthetic anagram of the first.
    text = "the neighbourhood and its neighbourdooh " * 50
    with mock.patch.object(
        secret_scan, "apply_to_rows", wraps=secret_scan.apply_to_rows
    ) as apply_spy:
        find_secrets(create_df(spark, [(1, text)]))
    with (
        mock.patch.object(
            randomness, "measure", wraps=randomness.measure
        ) as measure_spy,
        mock.patch.object(
            randomness, "runs_test", wraps=randomness.runs_test
        ) as runs_test_spy,
    ):
        for call in apply_spy.call_args_list:
            call.args[0](text.encode())
    assert (measure_spy.call_count, runs_test_spy.call_count) == (100, 1)


def test_detects_random_keys_and_ignores_words(spark):
    rng = random.Random(7)
    key_generators = [
        lambda: base64.b64encode(rng.randbytes(32)).decode(),
        lambda: base64.b32encode(rng.randbytes(40)).decode(),
        lambda: rng.randbytes(32).hex().upper(),
        lambda: "demo_key_"
        + "".join(rng.choices(string.ascii_letters + string.digits, k=36)),
    ]
    secret_rows = [
        (n, f"é😀 {key_generators[n % 4]()} {generate_text(n, 30)}") for n in range(200)
    ]
    clean_rows = [
        (1000 + n, f"{generate_text(n, 30)} {word}")
        for n, word in enumerate(NON_SECRET_TEXTS * 20)
    ]
    spans = collect_as_dict(
        find_secrets(create_df(spark, secret_rows + clean_rows)), "doc_id", "spans"
    )
    assert not any(spans[n] for n, _ in clean_rows)
    detections = [(spans[n], text.index(" ", 3)) for n, text in secret_rows if spans[n]]
    assert len(detections) >= 190
    assert all(
        3 <= span["start"] < span["end"] <= end
        for doc_spans, end in detections
        for span in doc_spans
    )


@pytest.mark.parametrize("prefix", ["", "some/folder/with/a/file/"])
def test_detects_short_keys_and_ignores_short_words(spark, prefix):
    rng = random.Random(3)
    alphabet = string.ascii_letters + string.digits
    # Synthetic keys, 100 of each length.
    keys = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(12, 20)] * 100
    ]
    words = [
        "neighbourhood",
        "responsibilities",
        "getUserAccount",
        "max_open_sessions",
    ] * 100
    rows = [(n, f"see {prefix}{token} here") for n, token in enumerate(keys + words)]
    spans = collect_as_dict(find_secrets(create_df(spark, rows)), "doc_id", "spans")
    assert not any(spans[n] for n in range(len(keys), len(rows)))
    detected_lengths = [len(key) for n, key in enumerate(keys) if spans[n]]
    assert all(detected_lengths.count(length) >= 25 for length in range(12, 16))
    assert all(detected_lengths.count(length) >= 50 for length in range(16, 20))


def test_does_not_flag_last_uuid_segment(spark):
    rng = random.Random(4)
    rows = [(n, str(uuid.UUID(int=rng.getrandbits(128)))) for n in range(100)]
    spans = collect_as_dict(find_secrets(create_df(spark, rows)), "doc_id", "spans")
    assert not any(span["start"] for doc_spans in spans.values() for span in doc_spans)


def test_fdr_threshold_increases_with_many_words_of_similar_length(spark):
    rng = random.Random(2)
    keys = [(n, "".join(rng.choices(string.ascii_letters, k=44))) for n in range(20)]
    words = [(n, "theLongNameOfSomeMethodThatDoesTheThing") for n in range(3000)]
    (keys_only_threshold,) = compute_fdr_thresholds(create_df(spark, keys)).values()
    (mixed_threshold,) = compute_fdr_thresholds(create_df(spark, keys + words)).values()
    assert mixed_threshold > keys_only_threshold


@pytest.mark.parametrize(
    "token, failing",
    [
        ("aZ3ZaaZ33aZ3a3ZZa3aZ3Z3aaZ3aZZ3a", "uniformity"),
        ("qxdmhzkbwevtJRCYNFUALPGS7402918653", "runs"),
        ("abcdefghijklmnopqrstuvwxyz", "serial"),
    ],
)
def test_each_randomness_test_rejects_its_target_pattern(token, failing):
    encoding = randomness.infer_encoding(token)
    stats = randomness.measure(token, encoding)
    p_values = {
        "uniformity": randomness.uniformity_test(stats, encoding),
        "runs": randomness.runs_test(stats, encoding),
        "serial": randomness.serial_test(stats),
    }
    assert p_values[failing] < randomness.SIGNIFICANCE
    assert randomness.text_p_value(token, encoding) == 1


def test_computes_token_statistics():
    stats = randomness.measure("00a4a", randomness.infer_encoding("00a4a"))
    centred = [value - 4.8 for value in (0, 0, 10, 4, 10)]
    correlation = math.sumprod(centred[1:], centred[:-1]) / math.sumprod(
        centred, centred
    )
    assert stats == (5, 2, 3, pytest.approx(correlation))


def test_chi_square_matches_published_tables():
    assert chi_square_quantile(0.95, 12) == pytest.approx(21.026, abs=1e-3)
    assert chi_square_quantile(0.01, 60) == pytest.approx(37.485, abs=1e-3)
    assert (chi_square_cdf(0, 3), chi_square_cdf(1e9, 3)) == (0, 1)


def test_handles_conflicting_columns_and_very_long_token(spark):
    blob = base64.b64encode(random.Random(1).randbytes(300_000)).decode()
    result = find_secrets(
        with_conflicting_columns(create_df(spark, [(1, blob), (2, None)]))
    )
    span = {"kind": "random", "start": 0, "end": len(blob), "by_rule": False}
    assert collect_sorted_rows(result, "doc_id", "spans", "count") == [
        (1, [span], "mine"),
        (2, [], "mine"),
    ]
