"""Score document quality with a k-nearest-neighbours classifier.

Each text is represented by term weights for its words, character-class trigrams and word recurrence distances.
Latent semantic analysis (LSA), fitted on a bounded sample of labelled texts, reduces these vectors to a few
dimensions. The sample's vectors are broadcast, and every document is compared with all of them.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.batches import (
    to_list_array,
    flatten_bytes,
    flatten_lists,
    iter_text_slices,
)
from roadtally.llm.expressions import text_or_empty
from roadtally.llm.layout import broadcast_value, use_small_batches
from roadtally.llm.words import EncodedWords, split_lowercase_words

NEIGHBOURS, THRESHOLD, UNDECIDED = 15, 0.7, 0.5

# Lowercase letters and all non-ASCII characters share one additional, implicit class.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:",
    "!?",
    "'\"()[]-",
    "#$%&*+/<=>@\\^_`{|}~",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(b) in chars)
        for b in range(256)
    ],
    np.uint16,
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 1

_WORD_TERMS = 512
_SHAPE_TERMS = _CHAR_CLASS_COUNT**3
_DISTANCE_TERMS = 32
_TERM_GROUP_SLICES = [
    slice(*span)
    for span in pairwise(np.cumsum([0, _WORD_TERMS, _SHAPE_TERMS, _DISTANCE_TERMS]))
]
_TERM_COUNT = _TERM_GROUP_SLICES[-1].stop

# Dot products of unit vectors quantised to this scale are exact in float32, so a text's score does not
# depend on which block it is processed in.
_QUANTISATION_SCALE = 2048
_BLOCK_ROWS = 512

# Votes are weighted by cosine similarity raised to this power, so that a few close examples of a rare type
# of low-quality text outweigh more distant neighbours.
SHARPNESS = 16


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model holding IDF weights, LSA components and the embeddings of the labelled examples."""

    rarity: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _project(_tfidf_weights(_term_counts(texts), self.rarity), self.axes)

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted mean label of the nearest neighbours, including all ties at the cutoff."""
        scores = np.full(len(vectors), UNDECIDED)
        if not len(self.labels):
            return scores
        similarities = vectors @ self.examples.T
        cutoff_index = max(len(self.labels) - neighbours, 0)
        cutoff = np.partition(similarities, cutoff_index, axis=1)[:, [cutoff_index]]
        rows, nearest = np.nonzero(
            similarities >= np.maximum(cutoff, _QUANTISATION_SCALE**-2)
        )
        weights = similarities[rows, nearest].astype(float) ** SHARPNESS
        total, positive = (
            np.bincount(rows, w, len(vectors))
            for w in (weights, weights * self.labels[nearest])
        )
        return np.divide(positive, total, out=scores, where=total > 0)


def fit(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8000, dimensions: int = 48
) -> NeighbourModel:
    """Fit the model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Samples at most ``max_examples`` documents by id hash, which bounds the data collected (5 KB each) and
    broadcast. Null ids and other labels are ignored. Rows are deduplicated by id, using the mean label and
    the first text in code-point order.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    @F.arrow_udf("array<float>")
    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_text_blocks(batches):
            yield to_list_array(
                _term_counts(texts).ravel(), np.arange(len(texts) + 1) * _TERM_COUNT
            )

    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(text_or_empty()).alias("text"))
        .select("doc_id", "label", count_terms("text").alias("counts"))
        .toArrow()
        .sort_by("doc_id")
    )
    return _fit_lsa(
        flatten_lists(sample["counts"])[0].reshape(-1, _TERM_COUNT),
        sample["label"].to_numpy(),
        dimensions,
    )


def classify(
    docs: DataFrame,
    model: NeighbourModel,
    neighbours: int = NEIGHBOURS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``) without a shuffle.

    The score depends only on the full ``text``, so identical texts get the same score, and duplicate rows are
    preserved. A text with no similar examples, such as an empty or null one, scores 0.5, as does every text
    if the model has no examples. Existing columns with the same names as the outputs are replaced.
    """
    scored = docs.withColumn("score", _score(docs, model, neighbours))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame,
    model: NeighbourModel,
    neighbours: int = NEIGHBOURS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows for which ``classify`` predicts 1, leaving their columns unchanged."""
    return docs.filter(_score(docs, model, neighbours) >= threshold)


def _score(docs: DataFrame, model: NeighbourModel, neighbours: int) -> Column:
    use_small_batches(docs.sparkSession)
    fetch_model = broadcast_value(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = fetch_model()
        for texts in _iter_text_blocks(batches):
            yield pa.array(local_model.vote(local_model.embed(texts), neighbours))

    return score(text_or_empty())


def _iter_text_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (
        texts[rows]
        for texts in batches
        for rows in iter_text_slices(texts, max_rows=_BLOCK_ROWS)
    )


def _fit_lsa(counts: np.ndarray, labels: np.ndarray, dimensions: int) -> NeighbourModel:
    """Fit LSA, using the leading right singular vectors of the sample's TF-IDF matrix as components."""
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    blocks = np.array_split(counts, len(counts) // _BLOCK_ROWS + 1)
    gram_matrix = sum(
        weights.T @ weights
        for weights in (_tfidf_weights(block, idf) for block in blocks)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    axes = eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:].copy()
    return NeighbourModel(
        idf,
        axes,
        np.vstack([_project(_tfidf_weights(block, idf), axes) for block in blocks]),
        labels,
    )


def _term_counts(texts: pa.Array) -> np.ndarray:
    words = split_lowercase_words(texts)
    word_terms = (words.hashes() % _WORD_TERMS).astype(np.intp)
    distance_terms = _recurrence_terms(words)
    data, byte_offsets = flatten_bytes(texts)
    char_classes = _BYTE_TO_CHAR_CLASS[data]
    shape_terms = (
        char_classes[:-2] * _CHAR_CLASS_COUNT + char_classes[1:-1]
    ) * _CHAR_CLASS_COUNT + char_classes[2:]

    counts = np.empty((len(texts), _TERM_COUNT), np.float32)
    for row, (first, stop), (start, end) in zip(
        counts, pairwise(words.bounds), pairwise(byte_offsets), strict=True
    ):
        doc_terms = (
            word_terms[first:stop],
            shape_terms[start : max(end - 2, start)],
            distance_terms[first:stop],
        )
        for group, terms in zip(_TERM_GROUP_SLICES, doc_terms, strict=True):
            row[group] = np.bincount(terms, minlength=group.stop - group.start)
    return counts


def _recurrence_terms(words: EncodedWords) -> np.ndarray:
    """Return the bit length of the distance to each word's previous occurrence in the same text, or 0 if none."""
    lengths = np.diff(words.bounds)
    keys = np.sort((words.codes.astype(np.int64) << 32) | np.arange(len(words.codes)))
    positions = keys & 0xFFFFFFFF
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)[positions]
    is_repeat = (np.diff(keys >> 32) == 0) & (np.diff(doc_indices) == 0)
    terms = np.zeros(len(positions), np.intp)
    terms[positions[1:][is_repeat]] = np.frexp(np.diff(positions)[is_repeat])[1]
    return terms


def _tfidf_weights(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequencies, L2-normalising each term group so all contribute equally."""
    weights = np.sqrt(counts) * idf
    return np.hstack([_l2_normalise(weights[:, group]) for group in _TERM_GROUP_SLICES])


def _project(weights: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return (
        np.rint(_l2_normalise(weights @ axes) * _QUANTISATION_SCALE)
        / _QUANTISATION_SCALE
    ).astype(np.float32)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
