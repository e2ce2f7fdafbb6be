"""Distributed training and text scoring for a maximum-entropy language model.

Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. The most
frequent tokens get dedicated symbols; the rest are hashed into shared symbols by prefix. `maxent`
predicts the symbol from n-gram and skip-gram features of the full preceding tokens, however rare,
and a symbol's probability is split among its tokens by their exact counts with add-one smoothing.
The vocabulary is therefore unbounded and stays in a distributed table, while the weights have a
fixed size.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): in each round, tasks run
gradient descent from the same weights on their own partition, and Spark averages the updates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from tidemark.llm.arrays import as_binary, as_lists, split_batches, unpack_column
from tidemark.llm.corpus import select_id_and_text, num_partitions_for, stage
from tidemark.llm.maxent import INERTIA, N_SYMBOLS, WIDTH, MaxEnt
from tidemark.llm.words import HASH_MULTIPLIER, tokenize_on_whitespace
from tidemark.session import shuffle_partitions
from tidemark.workspace import scratch_scope

# The low byte of a token's hash is derived from its first two bytes and selects its shared symbol.
_SHARED_SYMBOLS = 256
_DEDICATED_SYMBOLS = N_SYMBOLS - _SHARED_SYMBOLS
_END_TOKEN = 0

_COUNTS_PER_FLUSH = 2_000_000
_WEIGHT_BLOCKS = 256


@dataclass(frozen=True)
class FrequentTokens:
    """The most frequent tokens and their counts, in descending order. Copied to every task."""

    tokens: pd.Index
    counts: np.ndarray

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's frequency rank (-1 if not found) and its symbol."""
        ranks = self.tokens.get_indexer(tokens)
        is_dedicated = (ranks >= 0) & (ranks < _DEDICATED_SYMBOLS)
        symbols = np.where(
            is_dedicated, ranks + _SHARED_SYMBOLS, tokens & _SHARED_SYMBOLS - 1
        )
        return ranks, symbols.astype(np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `rare` holds the `token` and count `n` of training tokens not in `frequent`."""

    n_tokens: int
    n_types: int
    frequent: FrequentTokens
    rare: DataFrame
    context: MaxEnt


def train_language_model(
    docs: DataFrame,
    *,
    row_bits: int = 17,
    waves: int = 3,
    rate: float = 0.5,
    tokens_per_task: int = 2_000_000,
    max_frequent: int = 1 << 19,
) -> LanguageModel:
    """Build the vocabulary and train for one epoch over `docs`. Null text counts as empty.

    The weight matrix has `2 ** row_bits` rows and 32 columns, and each task trains on roughly
    `tokens_per_task` tokens or more. Up to `max_frequent` token counts are sent to every task so
    that most tokens avoid a join; this limit does not affect which tokens are in the vocabulary.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    vocabulary = stage(_count_tokens(texts))
    frequent, rare = _split_vocabulary(vocabulary, max_frequent)
    masses, n_types = _symbol_masses(frequent, rare)
    n_tokens = int(masses.sum()) - n_types
    # Each shared symbol reserves a count of one for unknown words; unused symbols get an epsilon.
    prior = np.maximum(masses + (np.arange(N_SYMBOLS) < _SHARED_SYMBOLS), 1e-9)
    context_model = MaxEnt(prior, np.zeros((1 << row_bits, WIDTH), np.float32))

    with scratch_scope():
        shuffle_key = xxhash64(monotonically_increasing_id())
        corpus = stage(texts.select("text", shuffle_key.alias("lot")))
        # Every task returns a full weight update, so cap the task count by cluster size, not corpus size.
        max_tasks = max(
            4 * spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
        )
        n_tasks = min(num_partitions_for(n_tokens, waves * tokens_per_task), max_tasks)
        for round_idx in range(waves):
            round_texts = corpus.where(pmod("lot", lit(waves)) == round_idx)
            shuffled = round_texts.repartition(n_tasks).sortWithinPartitions("lot")
            context_model = _run_training_round(
                shuffled, frequent, context_model, rate / (round_idx + 1)
            )
    return LanguageModel(n_tokens, n_types, frequent, rare, context_model)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the log10 probability of the text under the model, and `base_score` is the same under
    an add-one smoothed unigram model with the same counts. Null or blank text is scored as just the
    end-of-text token. Rows with duplicate or null ids are also scored.
    """
    frequent = model.frequent
    context_model = model.context

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.log10(np.append(frequent.counts, 0) + 1.0)
        local_model = context_model.copy()
        for batch in split_batches(batches):
            tokens, bounds = _tokenize(batch["text"])
            ranks, symbols = frequent.look_up(tokens)
            infrequent_idx = np.flatnonzero(ranks < 0)
            log_ratios = local_model.log_ratios(symbols, bounds, tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(bounds),
                    "log_counts": np.add.reduceat(log_counts[ranks], bounds[:-1]),
                    "gain": np.add.reduceat(log_ratios, bounds[:-1]),
                    "others": as_lists(
                        tokens[infrequent_idx], np.searchsorted(infrequent_idx, bounds)
                    ),
                }
            )

    schema = (
        "doc_id long, n_tokens long, log_counts double, gain double, others array<long>"
    )
    partial_scores = select_id_and_text(docs).mapInArrow(score_batches, schema)
    partial_scores = stage(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_stats = (
        partial_scores.select("row", explode("others").alias("token"))
        .join(model.rare, "token")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare"))
    )
    n_tokens = col("n_tokens")
    log_counts = col("log_counts") + zeroifnull("log_rare")
    unigram_score = log_counts - n_tokens * math.log10(
        model.n_tokens + model.n_types + 1
    )
    context_score = (
        log_counts - n_tokens * math.log10(context_model.prior.sum()) + col("gain")
    )
    return (
        partial_scores.withColumn("n_frequent", n_tokens - size("others"))
        .join(rare_stats, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (col("n_frequent") + zeroifnull("n_rare")).alias("n_known"),
            unigram_score.alias("base_score"),
            context_score.alias("score"),
        )
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = tokenize_on_whitespace(texts)
    second_byte = np.where(
        words.ends - words.starts > 1, words.data[words.starts + 1], 0
    )
    prefix = words.data[words.starts].astype(np.uint64) << 8 | second_byte
    tokens = (words.hashes() << 8 | prefix * HASH_MULTIPLIER >> 56).view(np.int64)
    return np.insert(tokens, words.bounds[1:], _END_TOKEN), words.bounds + np.arange(
        len(words.bounds)
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in split_batches(batches):
            pending.append(_tokenize(batch["text"])[0])
            if sum(map(len, pending)) >= _COUNTS_PER_FLUSH:
                yield _count_batch_tokens(pending)
                pending = []
        if pending:
            yield _count_batch_tokens(pending)

    partial_counts = texts.mapInArrow(count_partition, "token long, n long")
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))


def _count_batch_tokens(tokens: list[np.ndarray]) -> pa.RecordBatch:
    unique_tokens, counts = np.unique(np.concatenate(tokens), return_counts=True)
    return pa.record_batch({"token": unique_tokens, "n": counts})


def _split_vocabulary(
    vocabulary: DataFrame, max_frequent: int
) -> tuple[FrequentTokens, DataFrame]:
    """Split at the smallest power-of-two count that leaves at most `max_frequent` frequent tokens."""
    bit_length = length(F.bin("n")).alias("octave")
    min_count, running_total = 1, 0
    for n_bits, count in sorted(
        vocabulary.groupBy(bit_length).count().collect(), reverse=True
    ):
        running_total += count
        if running_total > max_frequent:
            min_count = 1 << n_bits
            break
    table = vocabulary.where(col("n") >= min_count).toArrow()
    table = table.sort_by([("n", "descending"), ("token", "ascending")])
    frequent = FrequentTokens(
        pd.Index(table["token"].to_numpy()), table["n"].to_numpy()
    )
    return frequent, vocabulary.where(col("n") < min_count)


def _symbol_masses(frequent: FrequentTokens, rare: DataFrame) -> tuple[np.ndarray, int]:
    """Return the sum of add-one smoothed token counts per symbol, and the vocabulary size."""
    masses = np.zeros(N_SYMBOLS, np.int64)
    n_types = len(frequent.counts)
    np.add.at(
        masses, frequent.look_up(frequent.tokens.to_numpy())[1], frequent.counts + 1
    )
    rare_by_symbol = rare.groupBy(col("token").bitwiseAND(_SHARED_SYMBOLS - 1))
    for symbol, total, n_distinct in rare_by_symbol.agg(
        F.sum("n"), F.count("*")
    ).collect():
        masses[symbol] += total + n_distinct
        n_types += n_distinct
    return masses, n_types


def _run_training_round(
    corpus: DataFrame,
    frequent: FrequentTokens,
    initial_model: MaxEnt,
    learning_rate: float,
) -> MaxEnt:
    """Train each partition from `initial_model`, then average the weight updates block by block."""
    n_blocks = min(_WEIGHT_BLOCKS, len(initial_model.weights))
    block_bounds = np.arange(n_blocks + 1) * (initial_model.weights.size // n_blocks)
    # Training needs no counts, and tokens without a dedicated symbol derive theirs from their prefix.
    top_tokens = FrequentTokens(
        frequent.tokens[:_DEDICATED_SYMBOLS], frequent.counts[:_DEDICATED_SYMBOLS]
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, n_tokens = initial_model.copy(), 0
        squared_grads = np.full_like(model.weights, INERTIA)
        for batch in split_batches(batches):
            tokens, bounds = _tokenize(batch["text"])
            model.learn(
                top_tokens.look_up(tokens)[1],
                bounds,
                learning_rate,
                squared_grads,
                tokens,
            )
            n_tokens += len(tokens)
        if n_tokens:
            delta = as_binary(
                (model.weights - initial_model.weights).astype(np.float16), block_bounds
            )
            yield pa.record_batch(
                {
                    "block": np.arange(n_blocks),
                    "n": np.full(n_blocks, n_tokens),
                    "change": delta,
                }
            )

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum, n_tokens = 0.0, 0
        for batch in split_batches(batches, "change"):
            deltas = unpack_column(batch["change"], np.float16)[0].reshape(
                len(batch), -1
            )
            weighted_sum += batch["n"].to_numpy() @ deltas.astype(np.float64)
            n_tokens += batch["n"].to_numpy().sum()
        mean = (weighted_sum / n_tokens).astype(np.float32).tobytes()
        yield pa.record_batch({"block": batch["block"][:1], "change": [mean]})

    mean_deltas = (
        corpus.mapInArrow(train_partition, "block long, n long, change binary")
        .groupBy("block")
        .applyInArrow(average_deltas, "block long, change binary")
    )
    weights = initial_model.weights.copy()
    for block, delta in mean_deltas.collect():
        weights.reshape(n_blocks, -1)[block] += np.frombuffer(delta, np.float32)
    return MaxEnt(initial_model.prior, weights)
