"""Normalise and compare free text."""

import unicodedata
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_text(text: Column) -> Column:
    """Strip accents, convert to lowercase, and collapse and trim whitespace.

    Spark has no Unicode decomposition, so non-ASCII strings go through an Arrow UDF that processes each distinct
    value once per batch.
    """

    def normalize(value: str) -> str:
        return "".join(
            c
            for c in unicodedata.normalize("NFD", value)
            if unicodedata.category(c)[0] != "M"
        ).lower()

    @F.arrow_udf("string")
    def normalize_batch(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        return pa.array(
            map(normalize, encoded.dictionary.to_pylist()), pa.string()
        ).take(encoded.indices)

    # Mark the UDF as nondeterministic so that Catalyst does not evaluate it a second time for a filter.
    normalized_non_ascii = normalize_batch.asNondeterministic()(
        F.when(F.octet_length(text) > F.length(text), text)
    )
    lowercased = F.coalesce(
        normalized_non_ascii, F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.trim(F.regexp_replace(lowercased, r"\s+", " "))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of the text after padding it with a space at each end."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit("(?s)(?=(...))")))


def jaccard(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity of two sets, or null if both are empty."""
    return F.try_divide(
        F.array_size(F.array_intersect(a, b)), F.array_size(F.array_union(a, b))
    )


def minhashes(elements: Column, seed: Column, n_hashes: int) -> Column:
    """Compute a set's MinHash signature. Two sets match at each position with probability equal to ``jaccard``."""
    hash_indices = F.sequence(F.lit(1), F.lit(n_hashes))
    return F.transform(
        hash_indices,
        lambda i: F.array_min(F.transform(elements, lambda e: F.hash(e, seed, i))),
    )
