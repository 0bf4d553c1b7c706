"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva 2016).

Each letter maps to a random vector of +1 and -1. An n-gram is encoded by binding its letter vectors: each is permuted
once per following letter, and the results are multiplied. A text vector is the bundle (sum) of its n-gram vectors, and
a language prototype is the bundle of its text vectors. Letters are lowercased; other characters are word boundaries.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    splitmix64,
)
from venuelake.llm.bloom import BloomFilter
from venuelake.llm.documents import text_key
from venuelake.llm.tasks import Batches, map_batches, ship_library, slice_batches
from venuelake.sources.files import generate_unique_name
from venuelake.sources.workspace import materialize, materialize_with_count

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1024

# Just over two standard deviations (1 / sqrt(DIMENSIONS) each) of the cosine similarity between unrelated vectors.
MIN_SCORE = 0.05
# Texts of one or two words can score below MIN_SCORE even in the correct language.
MIN_CHARACTERS_TO_REJECT = 20

# Languages with the same script share many trigrams, so the outlier cutoff is this fraction of the per-length baseline.
FOREIGN_SHARE = 0.5
# Short texts have low, high-variance scores, so an outlier must also be this far below the baseline.
FOREIGN_GAP = 0.25
# Distinct labelled texts required per language and length band to estimate the baseline score (lower quartile).
MIN_EXAMPLES_PER_BAND = 5

_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
_LENGTH_BANDS = 64
_CODE_POINT_BITS = 21
_TRIGRAM_BATCH_SIZE = 4096
_TEXT_BATCH_LIMITS = {"max_bytes": 1 << 18, "max_rows": 64}


@dataclass(frozen=True)
class LanguageProfiles:
    """Learned languages in ascending order, with one row of ``prototypes`` per language."""

    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame, dimensions: int = DIMENSIONS) -> "LanguageProfiles":
        """Learn prototypes from the full ``text`` of rows with a ``lang``. ``dimensions`` must be a multiple of 64.

        Each task emits one partial sum per language. Duplicate rows are all counted. Languages whose texts contain no
        letters are skipped. Exceeding ``MAX_LANGUAGES`` raises ``ValueError``, which bounds the collect and broadcast.
        """

        def sum_vectors_by_language(batches: Batches) -> Batches:
            sums = {}
            for rows in slice_batches(batches, "text"):
                for language in rows["lang"].unique():
                    trigrams, _ = _trigrams(
                        rows["text"].filter(pc.equal(rows["lang"], language))
                    )
                    vector = _bundle(
                        trigrams, np.zeros(len(trigrams), np.int64), 1, dimensions
                    )[0]
                    sums[language.as_py()] = sums.get(
                        language.as_py(), 0
                    ) + vector.astype(np.int64)
            for language, vector in sums.items():
                yield pa.record_batch({"lang": [language], "vector": [vector]})

        labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
        partial_sums = map_batches(
            labelled, sum_vectors_by_language, "lang string, vector array<long>"
        )
        sums = (
            partial_sums.select("lang", F.posexplode("vector"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("sum"))
        )
        entries = (
            sums.filter(F.col("sum") != 0)
            .limit(MAX_LANGUAGES * dimensions + 1)
            .toArrow()
        )
        languages, language_indices = np.unique(
            entries["lang"].to_numpy(), return_inverse=True
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages")
        prototypes = np.zeros((len(languages), dimensions))
        prototypes[language_indices, entries["pos"].to_numpy()] = entries[
            "sum"
        ].to_numpy()
        return cls(
            languages.tolist(),
            prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True),
        )

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the nearest prototype's ``lang`` and its ``score`` against the full text.

        The score is the cosine similarity, clipped to [0, 1]. Ties resolve to the first language. The result is
        ``und`` with score 0 if the text is null or has no letters, or if no languages were learned.
        """
        spark = SparkSession.active()
        ship_library(spark)
        profiles_bc = spark.sparkContext.broadcast(self)

        @F.arrow_udf("struct<lang: string, score: double>")
        def nearest_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                slices = slice_batches(
                    [pa.record_batch({"text": texts})], "text", **_TEXT_BATCH_LIMITS
                )
                yield pa.concat_arrays(
                    [profiles_bc.value._nearest(rows["text"]) for rows in slices]
                )

        return nearest_language(text)

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        vectors = _bundle(*_trigrams(texts), len(texts), self.prototypes.shape[1])
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        cosines = np.where(
            norms > 0, vectors @ self.prototypes.T / np.maximum(norms, 1), -np.inf
        )
        cosines = np.insert(cosines, 0, -np.inf, axis=1)
        predicted_langs = pa.array([UNDETERMINED, *self.languages]).take(
            cosines.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predicted_langs, cosines.max(axis=1).clip(0, 1)], ["lang", "score"]
        )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows identified as one of ``languages`` (default: all learned) with a score of at least ``min_score``.

    Texts too short to score reliably skip the score check. Texts without letters are dropped. All columns are kept.
    """
    prediction = profiles.identify("text")
    passes_score_check = (prediction["score"] >= min_score) | (
        F.length("text") < MIN_CHARACTERS_TO_REJECT
    )
    return docs.filter(
        prediction["lang"].isin(languages or profiles.languages) & passes_score_check
    )


def filter_language_outliers(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Like ``filter_by_language``, but also drop rows that score far below labelled texts of similar length.

    Each language's baseline scores come from all rows labelled with that ``lang``. Repeating a phrase does not raise
    its score, so a text's baseline is looked up by its distinct trigram count rather than its character count.
    Each text is scored once, and a Bloom filter lets retained texts bypass the join.
    """
    scored = materialize(_score_documents(docs, profiles))
    key_col = generate_unique_name("key")
    banded = scored.withColumn("band", _length_band("variety"))
    with_baseline = banded.join(
        F.broadcast(_baseline_scores(scored, profiles.languages)),
        ["lang", "band"],
        "left",
    )
    threshold = F.greatest(
        F.least(F.col("usual") * FOREIGN_SHARE, F.col("usual") - FOREIGN_GAP),
        F.lit(MIN_SCORE),
    )
    is_outlier = (F.col("best_score") < threshold) & (
        F.col("length") >= MIN_CHARACTERS_TO_REJECT
    )
    rejected = with_baseline.filter(
        ~F.col("lang").isin(profiles.languages) | is_outlier
    )
    rejected, n_rejected = materialize_with_count(
        rejected.select(F.col("key").alias(key_col)).distinct()
    )
    candidates, passthrough = BloomFilter.of(rejected, key_col, n_rejected).split(
        docs, text_key()
    )
    return candidates.join(
        rejected.hint("shuffle_hash"), text_key() == F.col(key_col), "left_anti"
    ).union(passthrough)


def _score_documents(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Compute each row's nearest ``lang`` and ``score``, plus extra metrics for potential outliers.

    Email addresses belong to no language, so low-scoring texts are rescored without them. ``best_score`` is the higher
    of the two scores, and ``variety`` is the number of distinct trigrams that remain.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            scored_slices = []
            for rows in slice_batches([batch], "text", **_TEXT_BATCH_LIMITS):
                lang, scores = profiles_bc.value._nearest(rows["text"]).flatten()
                is_low = scores.to_numpy() < FOREIGN_SHARE
                trigram_counts = np.zeros(len(scores), np.int64)
                best = scores.to_numpy().copy()
                if is_low.any():
                    cleaned = pc.replace_substring_regex(
                        rows["text"].filter(is_low), _EMAIL_PATTERN, " "
                    )
                    best[is_low] = np.maximum(
                        best[is_low],
                        profiles_bc.value._nearest(cleaned).field("score").to_numpy(),
                    )
                    trigram_counts[is_low] = _count_distinct_trigrams(cleaned)
                passthrough_cols = {
                    name: rows[name] for name in ("key", "label", "length")
                }
                score_cols = {
                    "lang": lang,
                    "score": scores,
                    "best_score": best,
                    "variety": trigram_counts,
                }
                scored_slices.append(pa.record_batch(passthrough_cols | score_cols))
            if scored_slices:
                yield pa.concat_batches(scored_slices)

    label = F.col("lang").cast("string").alias("label")
    length = F.length("text").alias("length")
    texts = docs.select(text_key().alias("key"), label, length, "text")
    score_schema = "lang string, score double, best_score double, variety long"
    return map_batches(
        texts, score_batches, f"{texts.drop('text').schema.toDDL()}, {score_schema}"
    )


def _baseline_scores(scored: DataFrame, languages: list[str]) -> DataFrame:
    """Compute the baseline score (``usual``) per ``lang`` and length ``band``. Duplicate texts count once.

    A band with too few examples falls back to the next longer band with enough, scaled down to its own length: the
    squared tangent of the angle between a text and its prototype is inversely proportional to the text length. If there
    is no such band, the longest band with enough examples is used unscaled.
    """
    labelled = scored.filter(F.col("label").isin(languages) & (F.col("score") > 0))
    examples = labelled.select(
        F.col("label").alias("lang"), _length_band("length").alias("known"), "score"
    ).distinct()
    quartile = F.percentile(F.round("score", 3), 0.25).alias("quartile")
    stats = (
        examples.groupBy("lang", "known")
        .agg(quartile, F.count("*").alias("n"))
        .filter(F.col("n") >= MIN_EXAMPLES_PER_BAND)
    )
    candidates = stats.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(_LENGTH_BANDS - 1)))
    )
    band_diff = F.col("band") - F.col("known")
    cosine = F.col("quartile")
    length_ratio = F.pow(2, F.greatest(-band_diff, F.lit(0)) / 2)
    estimate = cosine / F.sqrt(cosine**2 + (1 - cosine**2) * length_ratio)
    return candidates.groupBy("lang", "band").agg(
        F.min_by(estimate, F.struct(band_diff > 0, F.abs(band_diff))).alias("usual")
    )


def _length_band(length_col: str) -> Column:
    """Bucket a length on a log scale, with two bands per doubling."""
    return F.floor(2 * F.log2(F.greatest(length_col, F.lit(1))))


def _count_distinct_trigrams(texts: pa.Array) -> np.ndarray:
    """Count the distinct trigrams in each text."""
    trigrams, row_indices = _trigrams(texts)
    distinct, codes = np.unique(trigrams, return_inverse=True)
    return np.bincount(
        np.unique(row_indices * len(distinct) + codes) // max(len(distinct), 1),
        minlength=len(texts),
    )


@cache
def _code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookup tables: lowercase form (0 unless a letter or combining mark) and an is-letter flag."""
    categories = np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in range(0x110000)]
    )
    letters_and_marks = np.flatnonzero((categories == "L") | (categories == "M"))
    lowercase = np.zeros(len(categories), np.int32)
    lowercase[letters_and_marks] = [
        ord(chr(code_point).lower()[0]) for code_point in letters_and_marks
    ]
    return lowercase, categories == "L"


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all trigrams, packed as three code points per integer, and their row indices. Skip texts without letters."""
    lowercase, is_letter = _code_point_tables()
    code_points = np.frombuffer(
        get_bytes_and_offsets(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
    symbols = np.insert(lowercase.take(code_points), np.repeat(offsets, 2)[1:-1], 0)
    offsets += 2 * np.arange(len(offsets))
    has_letter = np.logical_or.reduceat(is_letter.take(symbols), offsets[:-1])

    keep_mask = symbols != 0
    keep_mask[1:] |= symbols[:-1] != 0
    keep_mask[offsets[:-1]] = True
    keep_mask &= np.repeat(has_letter, np.diff(offsets))
    symbols = symbols[keep_mask].astype(np.int64)
    row_indices = offsets_to_row_indices(offsets)[keep_mask]
    trigrams = (
        symbols[:-2] << 2 * _CODE_POINT_BITS
        | symbols[1:-1] << _CODE_POINT_BITS
        | symbols[2:]
    )
    in_same_row = row_indices[:-2] == row_indices[2:]
    return trigrams[in_same_row], row_indices[2:][in_same_row]


def _bundle(
    trigrams: np.ndarray, row_indices: np.ndarray, n_texts: int, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors of each text. Trigrams are counted first so that each distinct one is bound only once."""
    encoded = pa.array(trigrams).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    counts = np.bincount(
        row_indices * len(distinct) + encoded.indices.to_numpy(),
        minlength=n_texts * len(distinct),
    )
    counts = counts.reshape(n_texts, len(distinct))
    negative_counts = np.zeros((n_texts, dimensions))
    for start in range(0, len(distinct), _TRIGRAM_BATCH_SIZE):
        chunk = slice(start, start + _TRIGRAM_BATCH_SIZE)
        negative_counts += counts[:, chunk].astype(np.float32) @ _bind(
            distinct[chunk], dimensions
        ).astype(np.float32)
    return counts.sum(axis=1, keepdims=True) - 2 * negative_counts


def _bind(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit vectors where 1 means -1, so multiplication is XOR and permutation rotates 64-bit words."""
    word_indices = np.arange(dimensions // 64, dtype=np.uint64)
    bound = np.zeros((len(trigrams), len(word_indices)), np.uint64)
    for shift in range(3):
        letters, inverse = np.unique(
            (trigrams >> shift * _CODE_POINT_BITS) % (1 << _CODE_POINT_BITS),
            return_inverse=True,
        )
        vectors = splitmix64(
            splitmix64(letters.view(np.uint64))[:, None] + word_indices
        )
        bound ^= np.roll(vectors, shift, axis=1)[inverse]
    return np.unpackbits(bound.view(np.uint8), axis=1)
