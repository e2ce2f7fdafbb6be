"""Statistical tests of whether a string is uniformly random over its alphabet, like a key or token."""

import math
from itertools import product
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np

# A string's encoding is the first of these alphabets that contains all its characters.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "letters": ascii_letters,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
    "mixed": digits + ascii_letters + "+/-_",
}
_ALPHABETS = {
    name: bytes(sorted(alphabet.encode())) for name, alphabet in ENCODINGS.items()
}

# Character classes and their approximate frequencies in identifiers and paths.
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/-_")
_BASELINE_CLASS_PROBS = np.array([0.72, 0.13, 0.10, 0.05])
_BYTE_TO_CLASS = np.array(
    [np.argmax([chr(byte) in chars for chars in _CHAR_CLASSES]) for byte in range(256)]
)

# Short strings are too sparse for a per-symbol test, so symbols are also pooled by character class
# and by whether they are among the most common letters in Latin-script text.
_COMMON_LETTERS = "aeinorst"
_BYTE_TO_POOL = 2 * _BYTE_TO_CLASS + [
    chr(byte).lower() in _COMMON_LETTERS for byte in range(256)
]

# The fit statistic is quantized into grades of 0.25. Only about 1 in 10,000 random strings reaches
# a statistic of 24.
GRADES_PER_UNIT = 4
NON_RANDOM_GRADE = 24 * GRADES_PER_UNIT

_BANDS_PER_DOUBLING = 3
_LAST_BAND = 256

# Decoy histograms hold expected counts out of this many strings, so bins can be tiny fractions.
_HISTOGRAM_TOTAL = 4000

# Exponents that flatten a character distribution: 1 leaves it unchanged, and 0 makes it uniform.
_TILTS = (1, 0.7, 0.45, 0.2, 0)
_DECOYS_PER_TILT = 1000


def infer_encoding(value: bytes) -> str:
    return next(
        name
        for name, alphabet in _ALPHABETS.items()
        if not value.translate(None, alphabet)
    )


def length_band(length: int) -> int:
    """Return the lower bound of the band containing `length`: 16, 21, 26, 32, 41 and so on."""
    band = math.floor(_BANDS_PER_DOUBLING * math.log2(min(length, _LAST_BAND)))
    return math.ceil(2 ** (band / _BANDS_PER_DOUBLING))


def z_scores(values: np.ndarray, encoding: str) -> dict[str, np.ndarray]:
    """Return each test's z-scores for the rows of `values`, which are strings of equal length."""
    alphabet = np.frombuffer(_ALPHABETS[encoding], np.uint8)
    alphabet_size = len(alphabet)
    length = values.shape[1]
    symbols = np.searchsorted(alphabet, values)
    pool_probs = np.bincount(_BYTE_TO_POOL[alphabet]) / alphabet_size
    is_high = symbols >= alphabet_size / 2
    n_transitions = (is_high[:, 1:] != is_high[:, :-1]).sum(axis=1)
    standardized = (symbols - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    return {
        "symbol_uniformity": _chi_squared(
            symbols, np.full(alphabet_size, 1 / alphabet_size)
        ),
        "pool_uniformity": _chi_squared(_BYTE_TO_POOL[values], pool_probs),
        "runs": (2 * n_transitions - (length - 1)) / math.sqrt(length - 1),
        "serial_correlation": (standardized[:, 1:] * standardized[:, :-1]).sum(1)
        / math.sqrt(length - 1),
    }


def goodness_of_fit_grades(values: np.ndarray, encoding: str) -> np.ndarray:
    """Quantize the sum of squared `z_scores` into grades from 0 (random) to `NON_RANDOM_GRADE`."""
    statistic = sum(z**2 for z in z_scores(values, encoding).values())
    return np.minimum(statistic * GRADES_PER_UNIT, NON_RANDOM_GRADE).astype(np.int64)


def decoy_grade_histogram(
    encoding: str, length: int, byte_counts: np.ndarray
) -> np.ndarray:
    """Estimate the grade histogram of non-secret strings, given the corpus's character frequencies.

    Long non-secret strings look random too rarely for direct sampling to estimate the rate. Decoys
    are therefore also drawn from flatter distributions, and each is weighted by its probability
    under the corpus distribution divided by its mean probability under all of them (importance
    sampling; Veach and Guibas, 1995).
    """
    alphabet = np.frombuffer(_ALPHABETS[encoding], np.uint8)
    swapped_case = np.frombuffer(_ALPHABETS[encoding].swapcase(), np.uint8)
    counts = byte_counts[alphabet] + byte_counts[swapped_case] + 1.0
    classes = _BYTE_TO_CLASS[
        swapped_case if _ALPHABETS[encoding].isupper() else alphabet
    ]
    weights = (
        _BASELINE_CLASS_PROBS[classes] * counts / np.bincount(classes, counts)[classes]
    )
    distributions = _tilted_distributions(weights, _BYTE_TO_POOL[alphabet])
    rng = np.random.default_rng(0)
    histogram = np.zeros(NON_RANDOM_GRADE + 1)
    for distribution in distributions:
        decoys = rng.choice(len(alphabet), (_DECOYS_PER_TILT, length), p=distribution)
        log_probs = np.einsum(
            "ds,ts->td", _bincount_rows(decoys, len(alphabet)), np.log(distributions)
        )
        importance_weights = np.exp(log_probs[0] - np.logaddexp.reduce(log_probs))
        grades = goodness_of_fit_grades(alphabet[decoys], encoding)
        histogram += np.bincount(grades, importance_weights, NON_RANDOM_GRADE + 1)
    return histogram * _HISTOGRAM_TOTAL / histogram.sum()


def fdr_threshold(observed: np.ndarray, decoys: np.ndarray, target_fdr: float) -> int:
    """Return the highest grade whose estimated false discovery rate is within `target_fdr`, or -1.

    `observed` and `decoys` are grade histograms. This is the Benjamini-Hochberg procedure, with
    p-values from the decoys and Storey's estimate of the number of non-secrets (true nulls) in
    `observed`.
    """
    p_values = np.cumsum(decoys) / decoys.sum()
    median_grade = np.searchsorted(p_values, 0.5)
    n_null = min(
        observed.sum(),
        (observed[median_grade:].sum() + 1)
        * decoys.sum()
        / decoys[median_grade:].sum(),
    )
    meets_target = (n_null * p_values <= target_fdr * np.cumsum(observed)) & (
        np.cumsum(observed) > 0
    )
    return int(np.flatnonzero(meets_target[:NON_RANDOM_GRADE]).max(initial=-1))


def _tilted_distributions(weights: np.ndarray, pools: np.ndarray) -> np.ndarray:
    """Return distributions from `weights` (first) to uniform, flattened between and within pools."""
    pool_means = np.bincount(pools, weights)[pools] / np.bincount(pools)[pools]
    exponents = product(_TILTS, _TILTS)
    tilted = np.array(
        [pool_means**a * (weights / pool_means) ** b for a, b in exponents]
    )
    return tilted / tilted.sum(axis=1, keepdims=True)


def _bincount_rows(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Count the occurrences of each integer below `n_bins` in each row."""
    flat = (values + n_bins * np.arange(len(values))[:, None]).ravel()
    return np.bincount(flat, minlength=len(values) * n_bins).reshape(len(values), -1)


def _chi_squared(categories: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Return each row's Pearson chi-squared against `probs` as a one-sided Wilson-Hilferty z-score."""
    n_rows, length = categories.shape
    dof = np.count_nonzero(probs) - 1
    if dof == 0:
        return np.zeros(n_rows)
    counts = _bincount_rows(categories, len(probs))[:, probs > 0]
    statistic = (counts**2 / (length * probs[probs > 0])).sum(axis=1) - length
    variance = 2 / (9 * dof)
    return np.maximum(
        (np.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance), 0
    )
