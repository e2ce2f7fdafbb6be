"""Detect credentials in text using known patterns and randomness tests on long strings.

Every run of 16 or more key characters is a candidate, and `randomness` grades it against its
inferred encoding. Short words often look random by chance while long ones do not, so the false
discovery rate is controlled separately for each encoding and length band, over the whole corpus.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct

from tidemark.llm.arrays import split_batches, make_text_udf
from tidemark.llm.corpus import clean_text, select_id_and_text
from tidemark.llm.randomness import (
    ENCODINGS,
    NON_RANDOM_GRADE,
    decoy_grade_histogram,
    fdr_threshold,
    infer_encoding,
    length_band,
    goodness_of_fit_grades,
)
from tidemark.llm.words import TokenizedBatch, tokenize_by_alphabet

# Maps each kind to a regex whose last group captures the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

_MIN_CANDIDATE_LENGTH = 16
_ALPHANUMERIC_RUN = re.compile(rb"[A-Za-z0-9]{%d,}" % _MIN_CANDIDATE_LENGTH)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# The maximum accepted grade for each encoding and length band.
Thresholds = dict[tuple[str, int], int]


class _Candidate(NamedTuple):
    start: int
    value: bytes
    encoding: str
    band: int
    grade: int


def fit_fdr_thresholds(
    docs: DataFrame, false_discovery_rate: float = 0.01
) -> Thresholds:
    """Fit the grade thresholds for classifying a candidate as a secret, using all of `docs`.

    Candidates are deduplicated by value. Only fixed-size histograms are collected to the driver.
    """

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_names = ["encoding", "band", "grade", "value", "n"]
        byte_counts = np.zeros(256, np.int64)
        for batch in split_batches(batches):
            tokens = tokenize_by_alphabet(batch["text"], ENCODINGS["mixed"])
            byte_counts += np.bincount(tokens.data, minlength=256)
            rows = {
                (c.encoding, c.band, c.grade, xxhash.xxh3_64_intdigest(c.value) >> 1, 0)
                for c in _extract_candidates(tokens)
            }
            if rows:
                yield pa.record_batch(list(map(list, zip(*rows))), column_names)
        # Emit the byte counts in the same pass, with an empty encoding as a sentinel.
        zeros = np.zeros(256, np.int64)
        yield pa.record_batch(
            [[""] * 256, zeros, np.arange(256), zeros, byte_counts], column_names
        )

    counts_df = (
        select_id_and_text(docs)
        .mapInArrow(
            compute_partition_stats,
            "encoding string, band long, grade long, value long, n long",
        )
        .groupBy("encoding", "band", "grade")
        .agg(count_distinct("value"), F.sum("n"))
    )
    corpus_byte_counts = np.zeros(256)
    histograms = defaultdict(lambda: np.zeros(NON_RANDOM_GRADE + 1))
    for encoding, band, grade, n_values, n_bytes in counts_df.collect():
        if encoding:
            histograms[encoding, band][grade] = n_values
        else:
            corpus_byte_counts[grade] = n_bytes
    return {
        stratum: fdr_threshold(
            histogram,
            decoy_grade_histogram(*stratum, corpus_byte_counts),
            false_discovery_rate,
        )
        for stratum, histogram in histograms.items()
    }


def find_secrets(docs: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, an array of `kind`, `start` and exclusive `end`.

    A pattern's span covers the whole match, so an assignment's span begins at its keyword. Offsets
    are in code points, and secrets are sorted by start, then by `KINDS` order. Spans from different
    patterns may overlap; a `random` span is included only if no other span contains it. A null or
    empty text has no secrets. Duplicate rows and rows with a null id are also scanned.
    """
    scan_udf = make_text_udf(
        lambda texts: pa.array(_find_spans(texts, thresholds), _SPANS_TYPE),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.select("doc_id", scan_udf(clean_text()).alias("secrets"))


def redact_secrets(
    docs: DataFrame, thresholds: Thresholds, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each span that `find_secrets` reports with `marker`, merging overlapping spans.

    For assignments, only the value is replaced. All rows are kept, and texts without secrets
    (including nulls) and all other columns are unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, _find_spans(texts, thresholds, values_only=True))
        redacted_texts = [
            _replace_spans(text.as_py(), spans, marker) if spans else None
            for text, spans in pairs
        ]
        return pa.array(redacted_texts, pa.string())

    redacted_col = make_text_udf(redact, "string")(clean_text())
    return docs.withColumn("text", coalesce(redacted_col, "text"))


def _extract_candidates(tokens: TokenizedBatch) -> Iterator[_Candidate]:
    """Yield long tokens and their long alphanumeric runs, as keys often follow a prefix or path."""
    groups = defaultdict(list)
    is_long_enough = tokens.ends - tokens.starts >= _MIN_CANDIDATE_LENGTH
    for start, end in zip(
        tokens.starts[is_long_enough].tolist(), tokens.ends[is_long_enough].tolist()
    ):
        token = tokens.data[start:end].tobytes()
        substrings = {
            (start + match.start(), match[0])
            for match in _ALPHANUMERIC_RUN.finditer(token)
        }
        for offset, value in substrings | {(start, token)}:
            groups[infer_encoding(value), len(value)].append((offset, value))
    for (encoding, length), group in groups.items():
        values = np.frombuffer(b"".join(value for _, value in group), np.uint8).reshape(
            -1, length
        )
        for (offset, value), grade in zip(
            group, goodness_of_fit_grades(values, encoding).tolist()
        ):
            yield _Candidate(offset, value, encoding, length_band(length), grade)


def _find_spans(
    texts: pa.Array, thresholds: Thresholds, values_only: bool = False
) -> list[list[tuple[str, int, int]]]:
    spans = [[] for _ in range(len(texts))]
    group_index = 1 if values_only else 0
    combined_pattern = "|".join(pattern for pattern, _ in PATTERNS.values())
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, combined_pattern)
    ).to_pylist():
        text = texts[row].as_py()
        for kind, (pattern, min_length) in PATTERNS.items():
            matches = re.finditer(pattern, text, re.ASCII)
            spans[row] += [
                (kind, *match.span(group_index))
                for match in matches
                if len(match[1]) >= min_length
            ]

    tokens = tokenize_by_alphabet(texts, ENCODINGS["mixed"])
    accepted = [
        c
        for c in _extract_candidates(tokens)
        if c.grade <= thresholds.get((c.encoding, c.band), -1)
    ]
    byte_offsets = np.array([candidate.start for candidate in accepted], np.int64)
    for candidate, row, start in zip(
        accepted,
        tokens.text_of(byte_offsets),
        tokens.code_points(byte_offsets).tolist(),
    ):
        spans[row].append((RANDOM, start, start + len(candidate.value)))
    return [
        _drop_nested_random_spans(row_spans) if row_spans else row_spans
        for row_spans in spans
    ]


def _drop_nested_random_spans(
    spans: list[tuple[str, int, int]],
) -> list[tuple[str, int, int]]:
    """Return the spans in sorted order, dropping `random` spans contained in another span."""
    filtered_spans, max_end = [], 0
    for kind, start, end in sorted(
        spans, key=lambda s: (s[1], -s[2], KINDS.index(s[0]))
    ):
        if kind != RANDOM or end > max_end:
            filtered_spans.append((kind, start, end))
        max_end = max(max_end, end)
    return sorted(filtered_spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _replace_spans(text: str, spans: list[tuple[str, int, int]], marker: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], marker
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
