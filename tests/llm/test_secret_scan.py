"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import collect_sorted_rows
from tidemark.llm import queries, randomness
from tidemark.llm.randomness import ENCODINGS, NON_RANDOM_GRADE
from tidemark.llm.secret_scan import find_secrets, fit_fdr_thresholds, redact_secrets


def _keys(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(f"{encoding}{length}")
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def _to_byte_matrix(values: list[str]) -> np.ndarray:
    return np.frombuffer("".join(values).encode(), np.uint8).reshape(len(values), -1)


@pytest.mark.parametrize("encoding", ["hex", "base32", "base62", "base64"])
@pytest.mark.parametrize("length", [16, 40, 300])
def test_random_strings_pass_randomness_tests(encoding, length):
    grades = randomness.goodness_of_fit_grades(
        _to_byte_matrix(_keys(encoding, length, 2000)), encoding
    )
    assert np.mean(grades < NON_RANDOM_GRADE) > 0.995


@pytest.mark.parametrize(
    ("value", "test"),
    [
        ("0f0f00ff" * 6, "symbol_uniformity"),
        ("packMyBoxWithFiveDozenLiquorJugsAndQuickly2", "pool_uniformity"),
        ("08192a3b4c5d6e7f" * 3, "runs"),
        ("000111222333444555666777888999aaabbbcccdddeeefff", "serial_correlation"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(value, test):
    scores = randomness.z_scores(
        _to_byte_matrix([value]), randomness.infer_encoding(value.encode())
    )
    assert abs(scores[test][0]) > 3


def test_threshold_controls_fdr_with_lower_recall_for_short_strings():
    char_counts = np.zeros(256)
    char_counts[list(b"etaoinshrdlcumwfgypbvkjxqz")] = 5000 * 0.87 ** np.arange(26)
    recalls = []
    for length in (16, 64):
        decoy_hist = randomness.decoy_grade_histogram("lower", length, char_counts)
        grades = randomness.goodness_of_fit_grades(
            _to_byte_matrix(_keys("lower", length, 500)), "lower"
        )
        key_hist = np.bincount(grades, minlength=NON_RANDOM_GRADE + 1)
        assert randomness.fdr_threshold(decoy_hist, decoy_hist, 0.05) == -1
        accepted = slice(
            randomness.fdr_threshold(decoy_hist + key_hist, decoy_hist, 0.05) + 1
        )
        assert (
            decoy_hist[accepted].sum() <= 0.05 * (decoy_hist + key_hist)[accepted].sum()
        )
        recalls.append(key_hist[accepted].sum() / 500)
    assert recalls[0] < 0.5 < recalls[1]


def test_detects_random_keys_among_long_words_and_identifiers(spark):
    keys = [
        key
        for encoding in ("base62", "base64url", "upper_hex")
        for key in _keys(encoding, 32, 40)
    ]
    non_secrets = ["".join(generate_words(n, 3)) + "tion" for n in range(600)]
    non_secrets += [
        "get" + "".join(map(str.title, generate_words(n, 4))) + "V2" for n in range(100)
    ]
    docs = documents(spark, [f"é🌱 {value}." for value in keys + non_secrets])
    actual = collect_sorted_rows(find_secrets(docs, fit_fdr_thresholds(docs)))
    expected_spans = [{"kind": "random", "start": 3, "end": 35}]
    assert sum(
        spans == expected_spans for _, spans in actual[: len(keys)]
    ) >= 0.95 * len(keys)
    assert sum(spans != [] for _, spans in actual[len(keys) :]) <= 2


def test_detects_rare_keys_among_non_secrets_in_same_stratum(spark):
    keys = [key for key in _keys("base64url", 64, 20) if not key.isalnum()][:5]
    slugs = sorted(
        {"-".join(["Post", *generate_words(n, 20)])[:64] for n in range(100_000)}
    )
    assert len(slugs) == 100_000
    pages = [" ".join(slugs[n::100]) for n in range(100)]
    docs = documents(spark, keys + pages)
    thresholds = fit_fdr_thresholds(docs)
    assert {randomness.infer_encoding(value.encode()) for value in keys + slugs} == {
        "base64url"
    }
    expected_spans = [{"kind": "random", "start": 0, "end": 64}]
    actual = [spans for _, spans in collect_sorted_rows(find_secrets(docs, thresholds))]
    assert actual == [expected_spans] * len(keys) + [[]] * len(pages)


def test_tail_probabilities_match_monte_carlo_and_decrease_with_length():
    letters = np.frombuffer(b"etaoinshrdlcumwfgypbvkjxqz", np.uint8)
    char_counts = np.zeros(256)
    char_counts[letters] = 1e6 * 0.87 ** np.arange(26)

    def compute_cdf(length: int) -> np.ndarray:
        decoy_hist = randomness.decoy_grade_histogram("lower", length, char_counts)
        return np.cumsum(decoy_hist) / decoy_hist.sum()

    # Cumulative counts by grade for ten million strings sampled directly from this distribution.
    for grade, count in {8: 34, 16: 273, 48: 24_660}.items():
        assert compute_cdf(51)[grade] == pytest.approx(count / 1e7, rel=0.25)
    assert 0 < compute_cdf(256)[16] < 1e-6 * compute_cdf(128)[16] < 1e-12


def _scan_with_regex(text: str | None) -> tuple:
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = {
        "assign": (
            keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(rule_index == n for _, rule_index, _ in spans) for n in range(3)]
    return (
        *counts,
        hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def test_pattern_spans_match_regex_reference(spark, tmp_path, corpus_texts):
    edge_cases = [
        f"🌱 API_KEY' = \"AKIA{'X' * 16}\" akia{'X' * 16} AKIA{'X' * 15}",
        f"token=short passwd:token=abcdef {'a' * 23} x{'b' * 24}G Secret={'c' * 30}",
        "toKen=abcdef to\u212aen=abcdef \u017fecret=abcdef token\t=abcdef",
    ]
    texts = [*edge_cases, *EDGE_CASE_TEXTS, *corpus_texts.values()]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted_rows(queries.secret_findings(spark, str(tmp_path)))
    assert [row[:5] for row in actual] == [
        (n, *_scan_with_regex(text)) for n, text in enumerate(texts)
    ]
    assert actual[0][5] == "assign:2:34,access:14:34"
    assert not any("random" in row[5] for row in actual)


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark):
    docs = documents(spark, [f"é my_token = '{'ab' * 12}' secret=short"])
    assert [
        tuple(span.values())
        for span in collect_sorted_rows(find_secrets(docs, {}))[0][1]
    ] == [
        ("assign", 5, 38),
        ("hex", 14, 38),
    ]
    assert collect_sorted_rows(redact_secrets(docs, {}), "text") == [
        ("é my_token = '[SECRET]' secret=short",)
    ]


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one")]
    secret_text = f"é token={'ab' * 15}.x and password: 'hunter22'!"
    redacted_text = "é token=[SECRET] and password: '[SECRET]'!"
    docs = documents(spark, [*clean_rows, (None, secret_text)])
    redacted_df = redact_secrets(docs, fit_fdr_thresholds(docs))
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        documents(spark, [*clean_rows, (None, redacted_text)])
    )


def test_empty_input_returns_no_secrets(spark):
    assert fit_fdr_thresholds(documents(spark, [])) == {}
    assert collect_sorted_rows(find_secrets(documents(spark, []), {})) == []
