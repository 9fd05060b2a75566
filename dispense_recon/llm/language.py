"""Language identification using a nearest-centroid classifier with several TF-IDF centroids per language."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispense_recon.llm.sampling import sample_per_class
from dispense_recon.llm.tasks import (
    Columns,
    apply_to_texts,
    map_groups,
    map_partitions,
    map_text_slices,
)

UNDETERMINED = "und"

# The model is serialized with the tasks. With four centroids, each language adds 1 MB.
FEATURE_BITS = 16
MAX_LANGUAGES = 256

_NUM_FEATURES = 1 << FEATURE_BITS
_NUM_SIZE_CLASSES = FEATURE_BITS + 2
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 10
_PREDICTION_SCHEMA = (
    "nearest_lang string, score double, rejected boolean, size_class int"
)


@dataclass(frozen=True)
class LanguageModel:
    """Model fitted by `fit_language_model`. Its size scales with the languages, not the corpus."""

    languages: tuple[str, ...]
    idf: np.ndarray
    # One unit-norm column per centroid; `owners` maps each centroid to its index in `languages`.
    centroids: np.ndarray
    owners: np.ndarray
    # Maximum cosine distance before a text is rejected, indexed by language and text size class.
    radii: np.ndarray

    def judge(self, texts: pa.Array) -> list[tuple]:
        """Predict each text's nearest language, cosine similarity, rejection flag and size class."""
        return [self._judge(text) for text in texts.to_pylist()]

    def _judge(self, text: str | None) -> tuple:
        features, weights = _compute_tfidf_vector(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True, 0
        similarities = weights @ self.centroids.take(features, axis=0)
        lang_index = self.owners[similarities.argmax()]
        score = min(round(float(similarities.max()), 5), 1.0)
        size_class = len(features).bit_length()
        rejected = bool(1 - score > self.radii[lang_index, size_class])
        return self.languages[lang_index], score, rejected, size_class


def fit_language_model(
    examples: DataFrame,
    centroids: int = 4,
    max_examples: int = 1000,
    min_similarity_ratio: float = 0.6,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, ignoring examples with nulls or no letters.

    Each text is represented as an L2-normalized TF-IDF vector of hashed, lowercased character 1- to
    3-grams. Document frequencies are computed over all examples. For each language, up to
    `max_examples` distinct texts are sampled by hash and grouped into `centroids` clusters using
    spherical k-means.

    Short texts are far from every centroid, so the rejection threshold depends on text size. A text
    is rejected if its cosine similarity is below `min_similarity_ratio` times the mean over all of
    the language's examples of that size.
    """
    examples = examples.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts = map_partitions(
        examples.select("text"), _count_document_frequencies, "feature long, texts long"
    )
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    for feature, doc_count in partial_counts.groupBy("feature").sum("texts").collect():
        doc_freqs[feature] = doc_count
    idf = (np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1).astype(np.float32)

    vectors = map_text_slices(
        _sample_examples(examples, max_examples),
        partial(_vectorize, idf=idf),
        "lang string, lot int, features array<int>, weights array<float>",
    )
    fit_kmeans = partial(_fit_spherical_kmeans, clusters=centroids)
    centroid_rows = map_groups(
        vectors, ["lang"], fit_kmeans, "lang string, centroid binary"
    ).collect()
    centroid_rows.sort()
    languages, lang_indices = np.unique(
        [row.lang for row in centroid_rows], return_inverse=True
    )
    flat_centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    )
    centroid_matrix = np.ascontiguousarray(flat_centroids.reshape(-1, _NUM_FEATURES).T)
    radii = np.ones((len(languages), _NUM_SIZE_CLASSES))
    model = LanguageModel(
        tuple(languages.tolist()), idf, centroid_matrix, lang_indices, radii
    )
    return replace(
        model, radii=1 - min_similarity_ratio * _compute_mean_cosines(examples, model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `nearest_lang`, `score`, `rejected` and `language` for each row.

    `score` is the cosine similarity to the nearest centroid. `language` is the nearest language, or
    `und` if the text is rejected as too distant. If a text is null or has no letters, or the model
    has no languages, both language columns are `und` and the score is 0. Ties are broken
    alphabetically. Predictions use the full text and nothing else, so duplicate rows get the same
    result. Null ids are passed through.
    """
    return docs.select("doc_id", _predict_language(model)).selectExpr(
        "doc_id",
        "verdict.nearest_lang",
        "verdict.score",
        "verdict.rejected",
        f"IF(verdict.rejected, '{UNDETERMINED}', verdict.nearest_lang) AS language",
    )


def _predict_language(model: LanguageModel) -> Column:
    return apply_to_texts(model.judge, _PREDICTION_SCHEMA, F.col("text")).alias(
        "verdict"
    )


def _compute_mean_cosines(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return the mean cosine similarity of correctly classified examples by language and size class."""
    score_if_correct = F.when(
        F.col("lang") == F.col("verdict.nearest_lang"), F.col("verdict.score")
    )
    means = examples.select("lang", _predict_language(model)).groupBy(
        "lang", "verdict.size_class"
    )
    means = sorted(
        means.agg(F.round(F.avg(score_if_correct), 6).alias("mean")).dropna().collect()
    )
    mean_cosines = np.zeros_like(model.radii)
    for lang_index, language in enumerate(model.languages):
        known_points = [
            (0, 0.0),
            *((size, mean) for lang, size, mean in means if lang == language),
        ]
        mean_cosines[lang_index] = np.interp(
            range(_NUM_SIZE_CLASSES), *zip(*known_points, strict=True)
        )
    return mean_cosines


def _sample_examples(examples: DataFrame, max_examples: int) -> DataFrame:
    valid_examples = examples.where(F.col("text").rlike(r"\p{L}"))
    text_hash = F.xxhash64("text")
    class_sizes = (
        valid_examples.groupBy("lang")
        .agg(F.approx_count_distinct(text_hash))
        .take(MAX_LANGUAGES + 1)
    )
    if len(class_sizes) > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
    return sample_per_class(
        valid_examples, "lang", text_hash, dict(class_sizes), max_examples
    )


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its lowercase form, or 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.uint32
    )


def _count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's hashed n-grams and their counts. Runs of non-letters collapse to one symbol."""
    symbols = _build_case_folding_table().take(
        np.frombuffer(f" {text or ''} ".encode("utf-32-le"), np.uint32)
    )
    keep_mask = symbols != 0
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[0] = keep_mask.any()
    symbols = symbols[keep_mask] + 1
    hashes = [symbols * _HASH_MULTIPLIER]
    for shift in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + symbols[shift:]) * _HASH_MULTIPLIER)
    return np.unique(np.concatenate(hashes) >> 32 - FEATURE_BITS, return_counts=True)


def _compute_tfidf_vector(
    text: str | None, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, weights / (np.sqrt(weights @ weights) or 1)


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count a partition's document frequencies. An extra last slot counts texts with any feature."""
    doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
    for text in (text.as_py() for batch in batches for text in batch["text"]):
        features, _ = _count_ngrams(text)
        doc_freqs[features] += 1
        doc_freqs[-1] += len(features) > 0
    yield {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}


def _vectorize(examples: pa.RecordBatch, idf: np.ndarray) -> Columns:
    vectors = [
        _compute_tfidf_vector(text, idf) for text in examples["text"].to_pylist()
    ]
    return {
        "lang": examples["lang"],
        "lot": examples["lot"],
        "features": [features.astype(np.int32) for features, _ in vectors],
        "weights": [weights for _, weights in vectors],
    }


def _fit_spherical_kmeans(vectors: pa.Table, clusters: int) -> Columns:
    """Run spherical k-means on one language's vectors.

    Uses random partition initialization and drops empty clusters.
    """
    vectors = vectors.sort_by("lot").combine_chunks().to_batches()[0]
    features, weights = (
        vectors[name].flatten().to_numpy() for name in ("features", "weights")
    )
    row_indices = vectors["features"].value_parent_indices().to_numpy()
    assignments = np.arange(len(vectors)) % clusters
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.bincount(
            assignments[row_indices] * _NUM_FEATURES + features,
            weights,
            clusters * _NUM_FEATURES,
        )
        sums = sums.reshape(clusters, _NUM_FEATURES)[np.unique(assignments)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1e-12)
        similarities = [
            np.bincount(row_indices, centroid[features] * weights, len(vectors))
            for centroid in centroids
        ]
        assignments = np.argmax(similarities, axis=0)
    return {
        "lang": [vectors["lang"][0].as_py()] * len(centroids),
        "centroid": [centroid.astype(np.float32).tobytes() for centroid in centroids],
    }
