"""Small test corpora and plain-Python reference implementations of the operators. All texts are synthetic."""

import os
import random
import re
import string
from functools import cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from tests.support import create_df

ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  two\tTHREE",
    "naïve café 漢字 😀",
    "it's <|endoftext|> so  \n",
    "a" * 70_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key edit row rank lot group site lines count score lang_pred length offset ids found digest".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, texts: list, doc_ids: list | None = None, num_partitions: int = 3):
    """Create a repartitioned documents DataFrame, with extra columns to test for column name collisions."""
    rows = [
        (*document, *["extra"] * len(CONFLICTING_COLUMN_NAMES))
        for document in zip(doc_ids or range(len(texts)), texts)
    ]
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            *(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES),
        ]
    )
    return create_df(spark, rows, schema).repartition(num_partitions)


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
