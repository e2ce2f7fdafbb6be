"""Helpers for building small synthetic test corpora."""

import random
import re
import string
import zlib
from collections.abc import Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df
from tidemark.llm.tokenizing import resolve_tokenizer_path

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "É 🌱 ～\x00 a\u00a0b", "x" * 70_000]

# Column names that the operators use internally, added to inputs to catch name collisions.
_CONFLICTING_COLUMNS = "score scan shard serial row ids length seed turns secrets count component_id".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: int, n_words: int, vocab_size: int = 3000) -> list[str]:
    randrange = random.Random(seed).randrange
    return [_number_to_word(randrange(vocab_size)) for _ in range(n_words)]


def _number_to_word(number: int) -> str:
    return "".join(
        "ta ne ro si lu me ka do fe ri".split()[int(digit)] for digit in str(number)
    )


def documents(spark: SparkSession, rows: Sequence) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal column names.

    Each row is either an (id, text) pair or a bare text, which gets its index as its id.
    """
    pairs = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    docs = create_df(spark, pairs, "doc_id bigint, text string").coalesce(2)
    return docs.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("extra")))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path())


def token_ids(text: str | None, eos_id: int) -> list[int]:
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, eos_id]


def as_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(as_bytes(ids))
