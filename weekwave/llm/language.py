"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is represented as a normalised TF-IDF vector of hashed character n-grams. Each language's training texts are
clustered with spherical k-means, so different registers or spellings get their own centroids. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that similarity is too low.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from weekwave.llm.batches import map_text_chunks, cache_per_worker
from weekwave.llm.frames import sample_texts
from weekwave.operators.partitioning import repartition_by_keys
from weekwave.workspace import checkpoint_dataframe

UNDETERMINED = "und"
MAX_TEXTS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 500
CENTROIDS_PER_LANGUAGE = 4
REJECTION_TOLERANCE = 0.5

_MAX_NGRAM_SIZE = 4
_LETTERS_PER_PASS = 1 << 20
_FEATURE_BITS = 14
_N_FEATURES = 1 << _FEATURE_BITS
_FIBONACCI_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_MAX_CLUSTERING_PASSES = 20
_COUNTED = pa.struct(
    {
        "n_letters": pa.int64(),
        "terms": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int64()),
    }
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else _SPACE for char in characters),
        np.uint32,
    )


def _count_ngrams(
    text: str, letter_table: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the text's letter count, its distinct hashed n-grams and their frequencies."""
    code_points = letter_table.take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    )
    is_letter = code_points != _SPACE
    code_points = code_points[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
    counts = np.zeros(_N_FEATURES, np.int64)
    for start in range(0, len(code_points), _LETTERS_PER_PASS):
        chunk = code_points[start : start + _LETTERS_PER_PASS + _MAX_NGRAM_SIZE - 1]
        ngrams = [chunk * _FIBONACCI_HASH_MULTIPLIER]
        for offset in range(1, _MAX_NGRAM_SIZE):
            ngrams.append(
                (ngrams[-1][:-1] ^ chunk[offset:]) * _FIBONACCI_HASH_MULTIPLIER
            )
        chunk_hashes = np.concatenate([hashes[:_LETTERS_PER_PASS] for hashes in ngrams])
        counts += np.bincount(
            chunk_hashes >> (32 - _FEATURE_BITS), minlength=_N_FEATURES
        )
    terms = np.flatnonzero(counts > 0)
    return np.count_nonzero(is_letter), terms, counts[terms]


def _normalised_tfidf(
    terms: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts.astype(np.float32))) * idf[terms]
    return weights / np.sqrt(weights @ weights)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier. ``centroids`` has one column per entry in ``languages``.

    Short texts have low similarity to every centroid, so ``typical`` stores a calibration curve per language: the
    median cosine similarity as a function of the square root of the letter count.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    typical: dict[str, tuple[list[float], list[float]]]

    def predict(
        self, n_letters: int, terms: np.ndarray, counts: np.ndarray, tolerance: float
    ) -> tuple[str, float, bool]:
        """Return the predicted language, its cosine similarity and whether that is below the rejection threshold."""
        if not n_letters or not self.languages:
            return UNDETERMINED, 0.0, not n_letters
        similarities = _normalised_tfidf(terms, counts, self.idf) @ self.centroids.take(
            terms, axis=0
        )
        language = self.languages[similarities.argmax()]
        score = min(float(similarities.max()), 1.0)
        return (
            language,
            score,
            bool(
                score < tolerance * np.interp(n_letters**0.5, *self.typical[language])
            ),
        )


def _spherical_kmeans(
    vectors: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the centroids and each vector's highest leave-one-out cosine similarity."""
    centroids = vectors[:n_clusters]
    assignments = None
    for _ in range(_MAX_CLUSTERING_PASSES):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        prev_assignments = assignments
        assignments = (nearest[:, None] == np.unique(nearest)).astype(np.float32)
        sums = assignments.T @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        if np.array_equal(prev_assignments, assignments):
            break
    dot_products = vectors @ sums.T
    loo_squared_norms = (sums * sums).sum(axis=1) - assignments * (2 * dot_products - 1)
    return centroids, (
        (dot_products - assignments) / np.sqrt(np.maximum(loo_squared_norms, 1))
    ).max(axis=1)


def _fit_language(features: pa.Table, idf: np.ndarray, n_centroids: int) -> pa.Table:
    features = features.sort_by("draw")
    vectors = np.zeros((len(features), _N_FEATURES), np.float32)
    for vector, terms, counts in zip(
        vectors, features["terms"].to_numpy(), features["counts"].to_numpy()
    ):
        vector[terms] = _normalised_tfidf(terms, counts, idf)
    centroids, similarities = _spherical_kmeans(vectors, n_centroids)
    n_letters = features["n_letters"].to_numpy()
    length_buckets = np.log2(n_letters).astype(int)
    bucket_masks = [length_buckets == bucket for bucket in np.unique(length_buckets)]
    model_row = {
        "lang": features["group"][0].as_py(),
        "centroids": centroids.astype("<f4").tobytes(),
        "root_lengths": [
            0.0,
            *(float(np.median(n_letters[mask])) ** 0.5 for mask in bucket_masks),
        ],
        "cosines": [
            0.0,
            *(float(np.median(similarities[mask])) for mask in bucket_masks),
        ],
    }
    return pa.Table.from_pylist([model_row])


def fit_language_model(
    labelled_docs: DataFrame,
    max_texts_per_language: int = MAX_TEXTS_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling up to ``max_texts_per_language`` distinct texts per language.

    Rows with a null label or no letters are ignored, and duplicate texts count once. Each language is clustered in
    its own task. To bound the model size, more than ``MAX_LANGUAGES`` distinct labels raises an error.
    """
    get_letter_table = cache_per_worker(labelled_docs.sparkSession, _build_letter_table)

    def extract_features(texts: pa.Array) -> pa.Array:
        ngram_counts = (
            _count_ngrams(text, get_letter_table()) for text in texts.to_pylist()
        )
        return pa.array(
            [
                (n_letters, terms.astype(np.int32), counts)
                for n_letters, terms, counts in ngram_counts
            ],
            _COUNTED,
        )

    sample = sample_texts(
        labelled_docs, col("lang"), max_texts_per_language, MAX_LANGUAGES
    )
    ngram_counts = sample.select(
        "group", "draw", map_text_chunks(extract_features, _COUNTED).alias("grams")
    )
    features = checkpoint_dataframe(
        ngram_counts.select("group", "draw", "grams.*").filter(col("n_letters") > 0)
    )

    doc_counts = (
        features.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.bincount(
        doc_counts["term"].to_numpy(), doc_counts["count"].to_numpy(), _N_FEATURES
    )
    idf = (1 + np.log((1 + features.count()) / (1 + doc_freqs))).astype(np.float32)

    fitted_languages = (
        repartition_by_keys(features, "group")
        .groupBy("group")
        .applyInArrow(
            lambda group: _fit_language(group, idf, centroids_per_language),
            "lang string, centroids binary, root_lengths array<double>, cosines array<double>",
        )
    )
    rows = sorted(fitted_languages.collect())
    centroids = np.frombuffer(b"".join(row.centroids for row in rows), "<f4").reshape(
        -1, _N_FEATURES
    )
    languages = [
        row.lang
        for row in rows
        for _ in range(len(row.centroids) // (centroids.itemsize * _N_FEATURES))
    ]
    calibration_curves = {row.lang: (row.root_lengths, row.cosines) for row in rows}
    return LanguageModel(
        idf, np.ascontiguousarray(centroids.T), languages, calibration_curves
    )


def _predict_language(
    docs: DataFrame, model: LanguageModel, tolerance: float
) -> Column:
    get_letter_table = cache_per_worker(docs.sparkSession, _build_letter_table)

    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            model.predict(*_count_ngrams(text, get_letter_table()), tolerance)
            for text in texts.to_pylist()
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    return map_text_chunks(predict, _PREDICTION_TYPE)


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = REJECTION_TOLERANCE
) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected``.

    Only the text is used, and it is never truncated. A row is rejected if its score is below ``tolerance`` times the
    median score for that language and text length. Ties resolve to the language that sorts first.

    Texts that are null or have no letters are labelled ``und`` with score 0 and rejected. A model fitted with no labels
    predicts ``und`` for everything but rejects only those texts. There is one output row per input row, even for null
    or duplicate ids. Empty input returns no rows, and other columns are ignored.
    """
    return docs.select(
        "doc_id", _predict_language(docs, model, tolerance).alias("result")
    ).select("doc_id", "result.*")


def keep_identified(
    docs: DataFrame, model: LanguageModel, tolerance: float = REJECTION_TOLERANCE
) -> DataFrame:
    """Filter out the rows of ``docs`` that ``identify_languages`` rejects, leaving the rest unchanged."""
    return docs.filter(~_predict_language(docs, model, tolerance)["rejected"])
