"""Detect toxic passages by finding the maximal-scoring segments of a text.

Each word is scored by its toxic-versus-clean log-odds, smoothed with a Dirichlet prior; neutral
words score slightly below zero. A linear scan (Ruzzo and Tompa, 1999) finds every maximal segment.
In clean text the top segment score follows an extreme value distribution, which gives each segment
a length-adjusted p-value. Significant segments are summed into the text's evidence score (Karlin
and Altschul, 1993). This detects a short insult in a long text without penalizing length itself.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    expm1,
    lit,
    log,
    log1p,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tidemark.llm.arrays import (
    as_lists,
    as_struct,
    lengths_to_offsets,
    run_offsets,
    make_text_udf,
)
from tidemark.llm.corpus import clean_text, select_id_and_text, stage
from tidemark.llm.words import (
    TokenizedBatch,
    distinct_per_row,
    shingle_sets,
    tokenize_alphanumeric,
)
from tidemark.workspace import scratch_scope

# Words are also looked up by prefixes of these byte lengths, to cover inflections not seen in training.
_STEM_BYTES = (4, 6, 8)

_FOLDS = 4
_PRIOR_COUNT = 1.0

# Thresholds for adding a token to the lexicon: its toxic-to-clean rate ratio, and the log-likelihood
# ratio (natural log) of its counts under per-class rates versus the pooled rate.
_MIN_ODDS = 16.0
_MIN_SURPRISE = 7.5

_MIN_BACKGROUND_COST = 0.005
_SCAN_SCHEMA = "struct<n_words: long, segments: array<struct<start: long, end: long, score: double>>>"


class Segment(NamedTuple):
    """Items `first` to `last`, the cumulative scores before and after them, and a back pointer."""

    first: int
    last: int
    before: float
    after: float
    lower: int


def maximal_segments(cumulative_scores: Iterable[tuple[float, float]]) -> list[Segment]:
    """Find all maximal-scoring segments from the cumulative score before and after each positive item.

    Each segment's `lower` points to the nearest earlier segment that starts at a lower cumulative
    score, which keeps the scan linear.
    """
    segments: list[Segment] = []
    for last, (before, after) in enumerate(cumulative_scores):
        first, lower = last, len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].before >= before:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].after >= after:
                break
            merged = segments[lower]
            del segments[lower:]
            first = merged.first
            before = merged.before
            lower = merged.lower
        segments.append(Segment(first, last, before, after, lower))
    return segments


@dataclass(frozen=True)
class Lexicon:
    """Positive log-odds scores for hashed words and stems.

    A word takes the score of its highest-scoring match, or `background` if nothing matches.
    """

    tokens: pd.Index
    scores: np.ndarray
    background: float

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's `n_words` and maximal `segments`, with offsets in code points."""
        words = tokenize_alphanumeric(texts)
        word_scores = np.zeros(len(words.starts))
        for word_indices, tokens in _hash_words_and_stems(words):
            lexicon_indices = self.tokens.get_indexer(tokens)
            matched = np.flatnonzero(lexicon_indices >= 0)
            np.maximum.at(
                word_scores,
                word_indices[matched],
                self.scores[lexicon_indices[matched]],
            )
        hits = np.flatnonzero(word_scores)
        hit_scores = word_scores[hits]
        text_indices = words.text_of(words.starts[hits])

        first_hits, last_hits, segment_scores = [], [], []
        for start, end in pairwise(run_offsets(text_indices).tolist()):
            n_background_words = hits[start:end] - hits[start] - np.arange(end - start)
            score_after = (
                np.cumsum(hit_scores[start:end]) + self.background * n_background_words
            )
            cumulative_scores = zip(
                (score_after - hit_scores[start:end]).tolist(), score_after.tolist()
            )
            for segment in maximal_segments(cumulative_scores):
                first_hits.append(start + segment.first)
                last_hits.append(start + segment.last)
                segment_scores.append(segment.after - segment.before)

        spans = words.code_points(
            np.stack((words.starts[hits[first_hits]], words.ends[hits[last_hits]]))
        )
        segments = as_struct(
            start=spans[0], end=spans[1], score=np.array(segment_scores)
        )
        offsets = lengths_to_offsets(
            np.bincount(text_indices[first_hits], minlength=len(texts))
        )
        return as_struct(
            n_words=np.diff(words.bounds), segments=as_lists(segments, offsets)
        )


@dataclass(frozen=True)
class Calibration:
    """Parameters that convert segment scores to p-values and a toxicity probability.

    Clean text is expected to have `rate * exp(-decay * s)` segments per word scoring at least `s`.
    A text's log-odds of being toxic are `intercept + slope * log(1 + evidence)`.
    """

    rate: float
    decay: float
    significance: float
    intercept: float = 0.0
    slope: float = 0.0

    def passages(self, scan: Column) -> Column:
        def with_p_value(segment: Column) -> Column:
            return segment.withField(
                "p_value", -expm1(-exp(-self._excess(scan, segment)))
            )

        segments = transform(scan["segments"], with_p_value)
        return F.filter(
            segments, lambda segment: segment["p_value"] <= self.significance
        )

    def evidence(self, scan: Column) -> Column:
        return aggregate(
            self.passages(scan),
            lit(0.0),
            lambda acc, passage: acc + self._excess(scan, passage),
        )

    def probability(self, scan: Column) -> Column:
        return 1 / (1 + exp(-self.intercept - self.slope * log1p(self.evidence(scan))))

    def _excess(self, scan: Column, segment: Column) -> Column:
        return self.decay * segment["score"] - log(self.rate * scan["n_words"])


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    calibration: Calibration


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 200_000,
    max_lexicon: int = 200_000,
    significance: float = 0.05,
) -> ToxicityModel:
    """Train a toxicity model on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    Samples at most `max_examples` labelled documents by hash and keeps at most `max_lexicon` tokens.
    Near-duplicates count once. Calibration is fitted on out-of-fold scores. Null labels are ignored,
    and an id with conflicting labels is treated as toxic. With no labels every text scores 0.5; a
    text with no significant passage never scores above 0.5.
    """
    if not 0 < significance <= 0.5:
        raise ValueError("significance must be in (0, 0.5]")
    examples_df = stage(_select_training_examples(docs, labels, max_examples))
    class_sizes = np.zeros((_FOLDS, 2, 2))
    totals_df = examples_df.groupBy("fold", "toxic").agg(
        count("*"), F.sum("n_shingles")
    )
    for fold, toxic, *totals in totals_df.collect():
        class_sizes[fold, :, toxic] = totals
    tokens, doc_freqs = _find_candidate_tokens(
        examples_df, class_sizes[:, 0].sum(0), max_lexicon
    )

    def fit_lexicon(train_folds: np.ndarray) -> Lexicon:
        return _build_lexicon(
            tokens, doc_freqs[train_folds].sum(0), class_sizes[train_folds].sum(0)
        )

    folds = np.arange(_FOLDS)
    out_of_fold_scan = _scan_by_fold([fit_lexicon(folds != fold) for fold in folds])
    scans_df = stage(examples_df.select("toxic", out_of_fold_scan.alias("scan")))
    return ToxicityModel(fit_lexicon(folds), _calibrate(scans_df, significance))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, toxicity probability (`score`) and significant `passages`.

    A passage has a `start` and an exclusive `end` in code points, a `score` and a `p_value`. Null or
    empty text gets no passages and the minimum score. Rows with duplicate or null ids are scored too.
    """
    scan = col("scan")
    return docs.select("doc_id", _scan_text(model).alias("scan")).select(
        "doc_id",
        model.calibration.probability(scan).alias("score"),
        model.calibration.passages(scan).alias("passages"),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows that score below `threshold`. Preserves all columns and requires no shuffle."""
    scanned_df = docs.select(struct("*").alias("row"), _scan_text(model).alias("scan"))
    return scanned_df.where(
        model.calibration.probability(col("scan")) < threshold
    ).select("row.*")


def _scan_text(model: ToxicityModel) -> Column:
    return make_text_udf(model.lexicon.scan, _SCAN_SCHEMA)(clean_text())


def _scan_by_fold(lexicons: list[Lexicon]) -> Column:
    def scan_batch(texts: pa.Array, folds: pa.Array) -> pa.Array:
        fold_indices = [
            np.flatnonzero(folds.to_numpy() == fold) for fold in range(len(lexicons))
        ]
        scans = [
            lexicon.scan(texts.take(indices))
            for lexicon, indices in zip(lexicons, fold_indices)
        ]
        return pa.concat_arrays(scans).take(np.argsort(np.concatenate(fold_indices)))

    return make_text_udf(scan_batch, _SCAN_SCHEMA)("text", "fold")


def _hash_words_and_stems(
    words: TokenizedBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `(word_indices, hashes)` for whole words, then for each stem length."""
    lengths = words.ends - words.starts
    yield np.arange(len(lengths)), words.hashes().view(np.int64)
    for stem_length in _STEM_BYTES:
        word_indices = np.flatnonzero(lengths >= stem_length)
        stems = replace(
            words,
            starts=words.starts[word_indices],
            ends=words.starts[word_indices] + stem_length,
        )
        yield word_indices, ~stems.hashes().view(np.int64)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample labelled texts, keeping one per label and near-duplicate cluster (`family`).

    The cluster key is the minimum shingle hash (MinHash), which near-duplicates usually share.
    """

    def compute_signature(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(tokenize_alphanumeric(texts), 3)
        min_hash = np.append(shingles.view(np.int64), 0)[offsets[:-1]]
        return as_struct(
            family=min_hash * (np.diff(offsets) > 0), n_shingles=np.diff(offsets)
        )

    sampled_labels_df = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .dropna()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return (
        select_id_and_text(docs)
        .join(broadcast(sampled_labels_df), "doc_id")
        .withColumn(
            "outline",
            make_text_udf(compute_signature, "family long, n_shingles long")("text"),
        )
        .groupBy("outline.family", "toxic")
        .agg(F.max(struct("outline.n_shingles", "text")).alias("longest"))
        .select(
            "toxic", pmod(xxhash64("family"), lit(_FOLDS)).alias("fold"), "longest.*"
        )
    )


def _find_candidate_tokens(examples_df: DataFrame, n_texts: np.ndarray, limit: int):
    """Return tokens overrepresented in toxic text and their document frequency by fold and label."""

    def extract_distinct_tokens(texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts)
        word_indices, tokens = map(np.concatenate, zip(*_hash_words_and_stems(words)))
        order = np.argsort(word_indices, kind="stable")
        offsets = np.searchsorted(word_indices[order], words.bounds)
        return as_lists(*distinct_per_row(tokens[order], offsets))

    token = explode(make_text_udf(extract_distinct_tokens, "array<long>")("text"))
    fold_label_index = 2 * col("fold") + col("toxic")
    fold_label_counts = [count_if(fold_label_index == i) for i in range(2 * _FOLDS)]
    clean_count = sum(fold_label_counts[0::2])
    toxic_count = sum(fold_label_counts[1::2])
    is_candidate = (toxic_count > 1) & (
        toxic_count * float(n_texts[0]) > 2 * clean_count * float(n_texts[1])
    )
    candidates = (
        examples_df.select(token.alias("token"), "fold", "toxic")
        .groupBy("token")
        .agg(
            array(*fold_label_counts).alias("cells"),
            toxic_count.alias("in_toxic"),
            is_candidate.alias("leans"),
        )
        .where("leans")
        .orderBy(desc("in_toxic"), "token")
        .limit(limit)
        .toArrow()
    )
    doc_freqs = (
        candidates["cells"].combine_chunks().flatten().to_numpy().reshape(-1, _FOLDS, 2)
    )
    return candidates["token"].to_numpy(), doc_freqs.transpose(1, 2, 0)


def _build_lexicon(
    tokens: np.ndarray, doc_freqs: np.ndarray, class_sizes: np.ndarray
) -> Lexicon:
    """Build a lexicon from the tokens that pass the odds and log-likelihood ratio thresholds.

    `doc_freqs` holds each token's clean and toxic document frequency. `class_sizes` holds the text
    count and total shingle count of each class.
    """
    n_texts, n_shingles = class_sizes + 1
    rates = doc_freqs / n_shingles[:, None] + _PRIOR_COUNT / n_shingles.sum()
    log_odds = np.log(rates[1] / rates[0])

    toxic_fraction = max(n_texts[1] / n_texts.sum(), n_shingles[1] / n_shingles.sum())
    expected = np.outer(
        (1 - toxic_fraction, toxic_fraction), np.maximum(doc_freqs.sum(0), 1)
    )
    log_likelihood_ratio = (
        doc_freqs * np.log(np.maximum(doc_freqs, 1) / expected)
    ).sum(0)
    is_selected = (log_odds >= math.log(_MIN_ODDS)) & (
        log_likelihood_ratio >= _MIN_SURPRISE
    )

    clean_oov_rate, toxic_oov_rate = np.maximum(
        1 - doc_freqs[:, is_selected].sum(1) / n_shingles, 0.5
    )
    background = min(math.log(toxic_oov_rate / clean_oov_rate), -_MIN_BACKGROUND_COST)
    return Lexicon(pd.Index(tokens[is_selected]), log_odds[is_selected], background)


def _calibrate(scans_df: DataFrame, significance: float) -> Calibration:
    """Fit the null distribution on clean examples, then a logistic regression of label on evidence."""
    scores = col("scan.segments.score")
    sum_columns = (
        size(scores),
        aggregate(scores, lit(0.0), lambda acc, x: acc + x),
        "scan.n_words",
    )
    clean_totals_df = scans_df.where(col("toxic") == 0).agg(
        *(zeroifnull(F.sum(x)) for x in sum_columns)
    )
    n_segments, total_score, n_words = clean_totals_df.first()
    # No segment scores below the minimum token score, so fit the distribution to the excess over it.
    # A pseudocount of one segment keeps the fit defined. True log-odds decay at a rate of 1, so the
    # decay is capped there.
    min_score = math.log(_MIN_ODDS)
    decay = min((n_segments + 1) / (total_score - n_segments * min_score + 1), 1.0)
    rate = (n_segments + 1) / (n_words + 1) * math.exp(decay * min_score)
    null_model = Calibration(rate, decay, significance)

    evidence_bin = F.round(log1p(null_model.evidence(col("scan"))), 2)
    histogram = np.array(
        scans_df.groupBy(evidence_bin, "toxic").count().collect()
    ).reshape(-1, 3)
    intercept, slope = _fit_logistic(*histogram[np.lexsort(histogram.T)].T)
    return replace(null_model, intercept=min(intercept, 0.0), slope=max(slope, 0.0))


def _fit_logistic(
    x: np.ndarray, y: np.ndarray, sample_weight: np.ndarray
) -> list[float]:
    """Fit a weighted logistic regression with Newton's method.

    A small L2 penalty prevents divergence on separable data.
    """
    l2_penalty = 0.02
    design = np.column_stack((np.ones_like(x), x))
    theta = np.zeros(2)
    for _ in range(100):
        prob = 1 / (1 + np.exp(-design @ theta))
        gradient = design.T @ (sample_weight * (y - prob)) - l2_penalty * theta
        hessian = (
            design.T * (sample_weight * prob * (1 - prob))
        ) @ design + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        theta += step / max(1.0, np.abs(step).max())
    return theta.tolist()
