"""Language identification with a string kernel and Nystroem kernel ridge regression.

Uses a normalised blended-spectrum presence kernel: the number of distinct character n-grams (up to
a maximum length) that two texts share, divided by the geometric mean of their own n-gram counts.
Texts are compared with a fixed number of *landmark* texts, and a one-vs-rest ridge regression is
fitted for each language over all labelled documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, with_columns, top_n_per_group
from shelfpulse.functions.sql import matches, map_lookup
from shelfpulse.llm import blocks
from shelfpulse.llm.distributed import tree_sum

UNDETERMINED = "und"
MAX_LANGUAGES = 2048
_LETTER = r"\p{L}"
_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_BATCH = 128


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercased character n-grams of length 1 to ``longest`` into ``bits`` bits."""

    longest: int = 3
    bits: int = 16

    def presence(self, block: pa.Array) -> Iterator[np.ndarray]:
        """Yield boolean n-gram presence matrices in bounded batches, with one row per text."""
        for start in range(0, len(block), _TEXTS_PER_BATCH):
            texts = blocks.as_bytes(block.slice(start, _TEXTS_PER_BATCH))
            present = np.zeros((len(texts), 1 << self.bits), bool)
            for row, text in zip(present, texts, strict=True):
                normalised = f" {text.decode(errors='replace').lower()} "
                code_points = np.frombuffer(normalised.encode("utf-32-le"), np.uint32)
                hashes = np.ones(len(code_points) + 1, np.uint32)
                for offset in range(self.longest):
                    hashes = (
                        (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[offset:]
                    ) * _MULTIPLIER
                    row[(hashes >> 32 - self.bits).astype(np.intp)] = True
            yield present

    def products(
        self, block: pa.Array, ngram_ids: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        """Multiply L2-normalised presence vectors by a matrix with rows for ``ngram_ids`` only."""
        parts = []
        for present in self.presence(block):
            norms = np.sqrt([[np.count_nonzero(row)] for row in present])
            parts.append(
                present.take(ngram_ids, axis=1).astype(np.float32) @ matrix / norms
            )
        return np.concatenate(parts)


@dataclass(frozen=True)
class LanguageClassifier:
    """Fitted language classifier, with one row of ``weights`` per n-gram found in the landmarks.

    ``weights`` is the precomputed product of the landmark vectors and their coefficients, which
    gives the same outputs as evaluating the kernel explicitly.
    """

    spectrum: CharNgramHasher
    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, block: pa.Array) -> dict:
        labels = np.full(len(block), UNDETERMINED, object)
        scores = np.zeros(len(block))
        has_letter = pc.match_substring_regex(block, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            outputs = self.spectrum.products(
                block.filter(has_letter), self.grams, self.weights
            )
            clipped = np.maximum(outputs, 1e-9)
            labels[has_letter] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[has_letter] = clipped.max(axis=1) / clipped.sum(axis=1)
        return {"lang_pred": pa.array(labels, pa.string()), "lang_score": scores}


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its confidence ``lang_score``.

    The score is the top regression output divided by the sum of all positive outputs. Predictions
    depend only on the full, untruncated text, so duplicate rows get the same result. Ties go to the
    language that sorts first. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the classifier had no training data. Other columns, including nulls, pass through
    unless they share a name with an output column. Empty input returns no rows.
    """
    classifier_bc = docs.sparkSession.sparkContext.broadcast(classifier)
    return blocks.with_computed_columns(
        blocks.repartition_if_small(docs),
        lambda block: classifier_bc.value.predict(block),
        {"lang_pred": "string", "lang_score": "double"},
    )


def fit_language_classifier(
    docs: DataFrame,
    landmarks: int = 256,
    ridge: float = 1e-4,
    spectrum: CharNgramHasher = CharNgramHasher(),
) -> LanguageClassifier:
    """Fit a classifier on all documents with a non-null ``lang`` and a letter in ``text``.

    Only the n-grams of ``landmarks`` texts are collected to the driver, split evenly across
    languages with at least one each. Raises ``ValueError`` if ``lang`` has more than
    ``MAX_LANGUAGES`` distinct values, since it is then unlikely to hold language labels. ``ridge``
    is the L2 penalty per example.
    """
    examples = docs.filter(f"lang IS NOT NULL AND {matches('text', _LETTER)}").select(
        "lang", "text"
    )
    text_counts = aggregate(
        examples, ["lang"], texts="approx_count_distinct(xxhash64(text))"
    )
    counts_by_lang = dict(sorted(text_counts.limit(MAX_LANGUAGES + 1).collect()))
    languages = tuple(counts_by_lang)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not languages:
        return LanguageClassifier(
            spectrum, (), np.zeros(0, int), np.zeros((0, 0), np.float32)
        )
    num_per_lang = max(landmarks // len(languages), 1)
    landmark_bits = _select_landmarks(examples, counts_by_lang, num_per_lang, spectrum)
    ngram_ids = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(landmark_bits)))
    present = np.array([np.unpackbits(bits)[ngram_ids] for bits in landmark_bits])
    basis = present.T / np.sqrt(present.sum(axis=1), dtype=np.float32)
    ktk, kty, num_examples = _normal_equations(
        examples, languages, spectrum, ngram_ids, basis
    )

    # Nystroem features are a text's kernel values times the inverse square root of the landmark
    # kernel matrix. Drop near-zero eigenvalues, which come from linearly dependent landmarks.
    eigenvalues, eigenvectors = np.linalg.eigh((basis.T @ basis).astype(float))
    keep_mask = eigenvalues > 1e-4
    feature_map = eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask])
    regularised_gram = (
        feature_map.T @ ktk @ feature_map
        + ridge * num_examples * np.eye(keep_mask.sum())
    )
    coefficients = feature_map @ np.linalg.solve(regularised_gram, feature_map.T @ kty)
    return LanguageClassifier(
        spectrum, languages, ngram_ids, basis @ coefficients.astype(np.float32)
    )


def _select_landmarks(
    examples: DataFrame,
    counts_by_lang: dict[str, int],
    num_per_lang: int,
    spectrum: CharNgramHasher,
) -> np.ndarray:
    """Sample distinct texts per language by lowest hash and return bit-packed presence vectors."""

    def pack_presence(block: pa.Array) -> dict:
        rows = (row for present in spectrum.presence(block) for row in present)
        return {"bits": pa.array([np.packbits(row).tobytes() for row in rows])}

    # Downsample to a small multiple of the target count before shuffling.
    fractions = {
        lang: repr((4 * num_per_lang + 32) / max(n, 1))
        for lang, n in counts_by_lang.items()
    }
    hashed = with_columns(examples, draw=f"pmod(xxhash64(text), {1 << 52}) / {1 << 52}")
    candidates = hashed.filter(
        f"draw < double({map_lookup('lang', fractions)})"
    ).distinct()
    landmarks = top_n_per_group(candidates, ["lang"], ["draw"], num_per_lang, "place")
    rows = (
        blocks.with_computed_columns(landmarks, pack_presence, {"bits": "binary"})
        .select("bits")
        .collect()
    )
    return np.array(
        [np.frombuffer(bits, np.uint8) for bits in sorted(row.bits for row in rows)]
    )


def _normal_equations(
    examples: DataFrame,
    languages: tuple[str, ...],
    spectrum: CharNgramHasher,
    ngram_ids: np.ndarray,
    basis: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return K'K, K'Y and the example count, for kernel values K and one-hot language labels Y."""
    basis_bc = examples.sparkSession.sparkContext.broadcast(basis)
    num_landmarks = basis.shape[1]
    dim = num_landmarks + len(languages)

    def sum_cross_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        products = np.zeros((dim, dim))
        for batch in batches:
            text_blocks = blocks.iter_blocks(batch["text"])
            kernel = np.concatenate(
                [spectrum.products(b, ngram_ids, basis_bc.value) for b in text_blocks]
            )
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            augmented = np.hstack([kernel, np.eye(len(languages))[labels]])
            products += augmented.T @ augmented
        return products.ravel()

    gram = tree_sum(
        blocks.repartition_if_small(examples), sum_cross_products, dim * dim
    )
    gram = gram.reshape(dim, dim)
    return (
        gram[:num_landmarks, :num_landmarks],
        gram[:num_landmarks, num_landmarks:],
        gram[num_landmarks:, num_landmarks:].trace(),
    )
