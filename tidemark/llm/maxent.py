"""A hashed maximum-entropy model for next-symbol prediction, with a class-factored softmax.

A symbol is predicted in two steps, its class and then its index within the class, so each token
costs two small softmaxes instead of one large one (Goodman, 2001). Each context feature is hashed
to a row of a shared weight table, and a token's logits are the sum of its feature rows (Mikolov et
al., 2011). If `word_hashes` is given (64-bit hashes that distinguish tokens sharing a symbol), each
feature is computed over both words and symbols, so that symbols act as a backoff for rare words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from tidemark.llm.arrays import run_offsets
from tidemark.llm.words import HASH_MULTIPLIER, mix64

WIDTH = 32
N_SYMBOLS = WIDTH * WIDTH

# Lookback distances for each feature: the bigram, the trigram, and two skip bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_CONTEXT_LENGTH = max(map(max, FEATURES))
_PAD_TOKEN = np.iinfo(np.uint64).max
_MAX_LOGIT = 40
_ROW_DTYPE = np.dtype((np.void, WIDTH * np.float32().itemsize))

# A batch's features fit in the CPU cache; each gradient step accumulates several batches.
_BATCH_SIZE = 4096
_BATCHES_PER_STEP = 48
_TOKENS_PER_STEP = _BATCHES_PER_STEP * _BATCH_SIZE

# Number of rows gathered at once, small enough that they are still cached when summed.
_FETCH_SIZE = 8192

# Initial AdaGrad accumulator value, which keeps a single noisy example from moving a weight far.
INERTIA = 24.0


class _Gradient:
    """Accumulates one step's prediction errors for each weight row that contributed to them.

    A numpy scatter-add costs one operation per weight. Instead, each use of a row is recorded as an
    integer sort key that packs the row index, a sequence number and the prediction index. Sorting
    the keys groups the errors by row, in arrival order, so they can be summed as whole vectors.
    """

    _PREDICTION_BITS = (2 * _TOKENS_PER_STEP).bit_length()
    _ROW_SHIFT = (
        _PREDICTION_BITS + (2 * _BATCHES_PER_STEP * 2 * len(FEATURES)).bit_length()
    )

    def __init__(self, n_rows: int):
        self._errors = _allocate_aligned_table(2 * _TOKENS_PER_STEP)
        self._sums = _allocate_aligned_table(n_rows)
        self._uses = np.empty(2 * len(FEATURES) * len(self._errors), np.int64)
        self._n_errors = self._n_uses = self._n_turns = 0

    def room_for(self, rows: np.ndarray) -> np.ndarray:
        """Register one prediction per column of `rows` and return a buffer for their errors."""
        prediction_ids = np.arange(self._n_errors, self._n_errors + rows.shape[1])
        sequence_numbers = np.arange(self._n_turns, self._n_turns + len(rows))
        sort_keys = self._uses[self._n_uses : self._n_uses + rows.size].reshape(
            rows.shape
        )
        np.left_shift(rows, self._ROW_SHIFT, out=sort_keys)
        sort_keys += sequence_numbers[:, None] << self._PREDICTION_BITS
        sort_keys += prediction_ids
        self._n_errors += len(prediction_ids)
        self._n_turns += len(sequence_numbers)
        self._n_uses += rows.size
        return self._errors[prediction_ids[0] : self._n_errors]

    def drain(self) -> np.ndarray:
        """Return the summed errors for each row and reset the accumulator."""
        sort_keys = self._uses[: self._n_uses]
        self._n_errors = self._n_uses = self._n_turns = 0
        sort_keys.sort()
        row_ids = np.right_shift(
            sort_keys, self._ROW_SHIFT, out=np.empty(len(sort_keys), np.int32)
        )
        row_offsets = run_offsets(row_ids)
        # Rows with the same use count form a rectangular array that can be summed in one call.
        by_count = np.sort(np.diff(row_offsets) << 32 | row_offsets[:-1])
        counts = by_count >> 32
        starts = by_count & 0xFFFFFFFF
        rows = row_ids.take(starts)
        buffer = _allocate_aligned_table(_FETCH_SIZE + max(_FETCH_SIZE, counts[-1]))
        self._sums.fill(0)
        for group_start, group_end in pairwise(run_offsets(counts).tolist()):
            offsets = np.arange(counts[group_start])[:, None]
            for chunk in _batch_slices(
                group_start, group_end, max(1, _FETCH_SIZE // len(offsets))
            ):
                prediction_ids = sort_keys.take(starts[chunk] + offsets)
                prediction_ids &= (1 << self._PREDICTION_BITS) - 1
                sums = _sum_rows(self._errors, prediction_ids, buffer)
                self._sums.view(_ROW_DTYPE).put(rows[chunk], sums.view(_ROW_DTYPE))
        return self._sums


@dataclass
class MaxEnt:
    """A maximum-entropy model that predicts the normalized `prior` when all `weights` are zero."""

    prior: np.ndarray
    weights: np.ndarray

    def copy(self) -> "MaxEnt":
        """Return a copy of the model with its own weights, cache-aligned for fast reads."""
        weights = _allocate_aligned_table(len(self.weights))
        weights[:] = self.weights
        return MaxEnt(self.prior, weights)

    def log_ratios(
        self,
        symbols: np.ndarray,
        text_offsets: np.ndarray,
        word_hashes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return log10(probability in context / prior probability) for each symbol."""
        ratios = -np.log10(self.prior / self.prior.sum())[symbols]
        buffer = _allocate_aligned_table(_BATCH_SIZE)
        for batch, softmax_inputs in self._choices(symbols, text_offsets, word_hashes):
            for rows, bias, targets in softmax_inputs:
                exp_logits = buffer[: len(targets)]
                scale = self._weigh(rows, bias, exp_logits)
                ratios[batch] += np.log10(exp_logits.take(targets) * scale)
        return ratios

    def learn(
        self,
        symbols: np.ndarray,
        text_offsets: np.ndarray,
        learning_rate: float,
        squared_grad_sums: np.ndarray,
        word_hashes: np.ndarray | None = None,
    ):
        """Take AdaGrad steps on the texts' log-likelihood, updating `squared_grad_sums` in place."""
        for batch, softmax_inputs in self._choices(symbols, text_offsets, word_hashes):
            for rows, bias, targets in softmax_inputs:
                errors = self._gradient.room_for(rows)
                errors *= self._weigh(rows, bias, errors)[:, None]
                errors.ravel()[targets] -= 1
            if batch.stop % _TOKENS_PER_STEP == 0 or batch.stop >= len(symbols):
                self._step(self._gradient.drain(), learning_rate, squared_grad_sums)

    @cached_property
    def _gradient(self) -> _Gradient:
        return _Gradient(len(self.weights))

    def _step(
        self, gradient: np.ndarray, learning_rate: float, squared_grad_sums: np.ndarray
    ) -> None:
        for rows in _batch_slices(0, len(gradient), _FETCH_SIZE // 8):
            update = gradient[rows]
            squared_grad_sums[rows] += np.square(update)
            update /= np.sqrt(squared_grad_sums[rows])
            update *= learning_rate
            self.weights[rows] -= update

    def _choices(
        self,
        symbols: np.ndarray,
        text_offsets: np.ndarray,
        word_hashes: np.ndarray | None,
    ) -> Iterator[tuple[slice, list]]:
        """Yield each batch with the feature rows, biases and flat target indices of both softmaxes."""
        prior_by_class = self.prior.reshape(WIDTH, WIDTH)
        class_bias = np.tile(
            np.log(prior_by_class.sum(1) / prior_by_class.sum()).astype(np.float32),
            (_BATCH_SIZE, 1),
        )
        member_bias = np.log(
            prior_by_class / prior_by_class.sum(1, keepdims=True)
        ).astype(np.float32)
        streams = [
            stream.astype(np.uint64)
            for stream in (symbols, word_hashes)
            if stream is not None
        ]
        pad_indices = np.repeat(text_offsets[:-1], _CONTEXT_LENGTH)
        padded = np.array(
            [np.insert(stream, pad_indices, _PAD_TOKEN) for stream in streams]
        )
        positions = np.flatnonzero(
            np.insert(np.ones(len(symbols), bool), pad_indices, False)
        )
        shift = 65 - len(self.weights).bit_length()
        row_starts = np.arange(_BATCH_SIZE) * WIDTH
        for batch in _batch_slices(0, len(symbols), _BATCH_SIZE):
            classes = symbols[batch] // WIDTH
            members = symbols[batch] & WIDTH - 1
            features = _hash_features(padded, positions[batch])
            n = len(classes)
            member_features = features + (classes + np.uint64(1)) * HASH_MULTIPLIER
            features >>= shift
            member_features >>= shift
            yield batch, [
                (features.view(np.int64), class_bias[:n], row_starts[:n] + classes),
                (
                    member_features.view(np.int64),
                    member_bias.take(classes, axis=0),
                    row_starts[:n] + members,
                ),
            ]

    def _weigh(
        self, rows: np.ndarray, bias: np.ndarray, exp_logits: np.ndarray
    ) -> np.ndarray:
        """Fill `exp_logits` in place and return each prediction's softmax normalization factor."""
        buffer = _allocate_aligned_table(2 * _FETCH_SIZE)
        for chunk in _batch_slices(0, len(exp_logits), _FETCH_SIZE // len(rows)):
            logits = _sum_rows(self.weights, rows[:, chunk], buffer)
            logits += bias[chunk]
            if logits.min() < -_MAX_LOGIT or logits.max() > _MAX_LOGIT:
                logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
            np.exp(logits, out=exp_logits[chunk])
        return 1 / np.einsum("ij->i", exp_logits)


def _hash_features(padded: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash each feature of each token stream, leaving gaps to add a class times `HASH_MULTIPLIER`."""
    window_start = positions[0] - _CONTEXT_LENGTH
    token_hashes = mix64(padded[:, window_start : positions[-1]] + HASH_MULTIPLIER)
    lagged = {
        n: token_hashes.take(positions - (window_start + n), axis=1)
        for n in range(1, _CONTEXT_LENGTH + 1)
    }
    features = np.empty((len(padded), len(FEATURES), len(positions)), np.uint64)
    for feature_index, (first_lag, *other_lags) in enumerate(FEATURES):
        context_hash = lagged[first_lag]
        for lag in other_lags:
            context_hash = context_hash * HASH_MULTIPLIER + lagged[lag]
        np.multiply(
            context_hash, len(padded) * len(FEATURES), out=features[:, feature_index]
        )
    features = features.reshape(-1, len(positions))
    features += np.arange(len(features), dtype=np.uint64)[:, None]
    features *= np.multiply(HASH_MULTIPLIER, WIDTH + 1)
    return features


def _sum_rows(table: np.ndarray, rows: np.ndarray, buffer: np.ndarray) -> np.ndarray:
    """Sum the rows of `table` indexed by each column of `rows`.

    `buffer` must be large enough for both the sums and the gathered rows.
    """
    sums = buffer[: rows.shape[1]]
    gathered = buffer[len(sums) : len(sums) + rows.size].reshape(*rows.shape, WIDTH)
    # In its default mode, `take` would write to an intermediate buffer first.
    table.take(rows, axis=0, out=gathered, mode="wrap")
    return np.add.reduce(gathered, out=sums, initial=None)


def _allocate_aligned_table(n_rows: int) -> np.ndarray:
    """Allocate an uninitialized table, aligned so that each row spans at most two cache lines."""
    flat = np.empty((n_rows + 1) * WIDTH, np.float32)
    start = -flat.ctypes.data // flat.itemsize % WIDTH
    return flat[start : start + n_rows * WIDTH].reshape(n_rows, WIDTH)


def _batch_slices(start: int, stop: int, size: int) -> Iterator[slice]:
    return (
        slice(batch_start, min(batch_start + size, stop))
        for batch_start in range(start, stop, size)
    )
