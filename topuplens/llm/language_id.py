"""Language identification with string kernels (based on Ionescu, Popescu and Cahill, 2014).

The blended-spectrum presence kernel counts the distinct character n-grams of lengths 1 to 4 that
two texts share, normalized so that self-similarity is 1. The Nystroem method approximates the
kernel using a subset of landmark texts, and a one-vs-rest ridge regression is fitted for each
language. N-grams are hashed to feature slots, so every kernel evaluation is a matrix product.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from topuplens.llm.documents import (
    filter_texts,
    map_texts,
    sample_per_label,
    text_bytes,
    iter_text_chunks,
)
from topuplens.workspace import materialize

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 2000
LANDMARKS = 256
RIDGE = 0.01
MIN_SCORE = 0.5
MAX_LANGUAGES = 512
# Lower bound on the score denominator. Outputs for a text in a known language sum to about 1.
_MIN_SUPPORT = 0.5
_MAX_ORDER = 4
_HASH_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXT_BATCH_SIZE = 64
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose ``weights`` has a row per feature slot and a column per language.

    The weights are the product of the landmark presence vectors and the regression coefficients, so
    one product with a text's presence vector computes the weighted sum of all its kernel values.
    """

    languages: tuple[str, ...]
    weights: np.ndarray


def fit_language_model(
    labeled_docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    landmarks: int = LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Fit a model on up to ``examples_per_language`` distinct, untruncated texts per ``lang``.

    Rows with a null language or no letters are ignored. Landmarks are split evenly across
    languages. If there are no examples, the returned model has no languages.
    """
    valid_docs = labeled_docs.filter(_has_letter())
    examples = valid_docs.select(
        col("lang").cast("string").alias("label"), text_bytes()
    )
    sample = sample_per_label(examples, "text", examples_per_language)
    sample = materialize(sample.repartition(_TRAINING_TASKS))
    label_rows = sample.select("label").distinct().limit(MAX_LANGUAGES + 1).collect()
    languages = tuple(sorted(language for (language,) in label_rows))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not languages:
        return LanguageModel((), np.zeros((1 << _HASH_BITS, 0), np.float32))

    basis = _collect_presence_vectors(
        sample.filter(col("rank") * len(languages) < landmarks)
    )
    slots = np.flatnonzero(basis.any(axis=0))
    basis = basis[:, slots]
    gram, targets = _compute_normal_equations(sample, languages, slots, basis)
    basis = basis / np.sqrt(basis.sum(axis=1, keepdims=True))
    coefficients = np.linalg.lstsq(
        gram + ridge * basis @ basis.T, targets, rcond=1e-12
    )[0]
    weights = np.zeros((1 << _HASH_BITS, len(languages)), np.float32)
    weights[slots] = basis.T @ coefficients
    return LanguageModel(languages, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row's full text, returning ``doc``, ``lang_pred`` and ``score``.

    The score is the top language's share of all positive regression outputs, reduced for text that
    resembles no known language. Ties go to the language that sorts first. The result is ``und``
    with score 0 if the text is null or has no letters, or if the model has no languages. Duplicate
    rows get identical results. Other columns are ignored, and empty input returns an empty result.
    """
    predict = _make_predictor(docs.sparkSession, model)
    fields = "lang_pred string, score double"
    return map_texts(docs, lambda texts: predict(texts)[:2], fields, _TEXT_BATCH_SIZE)


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    A text whose score is split across allowed languages (e.g. it is short or contains a quotation)
    is also kept if their combined output exceeds the random n-gram baseline by ``min_score``. If
    ``languages`` is None and the model has no languages, only texts without letters are dropped.
    """
    if languages is None and not model.languages:
        return docs.filter(_has_letter())
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    allowed_indices = [
        i for i, language in enumerate(model.languages) if language in allowed
    ]
    predict = _make_predictor(docs.sparkSession, model)

    def is_allowed(texts: list[bytes]) -> np.ndarray:
        predicted, scores, adjusted_outputs = predict(texts)
        combined = adjusted_outputs[:, allowed_indices].sum(axis=1)
        return np.isin(predicted, list(allowed)) & (
            np.maximum(scores, combined) >= min_score
        )

    return filter_texts(docs, is_allowed, _TEXT_BATCH_SIZE)


def build_presence_matrix(texts: list[bytes]) -> np.ndarray:
    """Build a binary matrix with a row per text, marking the slots of its lowercased n-grams."""
    matrix = np.zeros((len(texts), 1 << _HASH_BITS), np.float32)
    for row, text in zip(matrix, texts):
        padded = f" {text.decode(errors='replace').lower()} "
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(_MAX_ORDER):
            hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
            row[(hashes >> (32 - _HASH_BITS)).astype(np.intp)] = 1
    return matrix


def _make_predictor(
    spark: SparkSession, model: LanguageModel
) -> Callable[[list[bytes]], list]:
    """Build an executor-side function that predicts languages and scores for a batch of texts.

    Its third result is each language's output minus the expected output for the same number of
    random slots. Long texts in an unknown script reach that baseline through hash collisions alone.
    """
    labels = np.array([UNDETERMINED, *model.languages])
    mean_weights = model.weights.mean(axis=0)
    weights = spark.sparkContext.broadcast(model.weights)

    def predict(texts: list[bytes]) -> list[np.ndarray]:
        label_indices = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        adjusted_outputs = np.zeros((len(texts), len(mean_weights)))
        has_letter = [
            any(map(str.isalpha, text.decode(errors="replace"))) for text in texts
        ]
        if len(labels) > 1:
            features = build_presence_matrix(texts)
            norms = np.sqrt(features.sum(axis=1, keepdims=True))
            outputs = (features @ weights.value / norms)[has_letter]
            adjusted_outputs[has_letter] = outputs - norms[has_letter] * mean_weights
            support = np.maximum(outputs, 0)
            label_indices[has_letter] = outputs.argmax(axis=1) + 1
            scores[has_letter] = support.max(axis=1) / np.maximum(
                support.sum(axis=1), _MIN_SUPPORT
            )
        return [labels[label_indices], scores, adjusted_outputs]

    return predict


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _collect_presence_vectors(landmarks: DataFrame) -> np.ndarray:
    """Collect the landmark presence vectors, whose size is fixed regardless of text length."""

    def pack_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _TEXT_BATCH_SIZE):
            rows = np.packbits(
                build_presence_matrix(chunk["text"].to_pylist()) > 0, axis=1
            )
            yield pa.record_batch({"bits": [row.tobytes() for row in rows]})

    packed = sorted(
        bits for (bits,) in landmarks.mapInArrow(pack_bits, "bits binary").collect()
    )
    return np.unpackbits(np.frombuffer(b"".join(packed), np.uint8)).reshape(
        len(packed), -1
    )


def _compute_normal_equations(
    sample: DataFrame, languages: tuple[str, ...], slots: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``K'K`` and ``K'Y`` for the text-landmark kernel ``K`` and one-hot labels ``Y``."""
    broadcast_basis = sample.sparkSession.sparkContext.broadcast((slots, basis))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, basis = broadcast_basis.value
        basis, basis_sizes = basis.astype(np.float32), basis.sum(axis=1)
        sums = np.zeros((len(basis), len(basis) + len(languages)))
        for chunk in iter_text_chunks(batches, _TEXT_BATCH_SIZE):
            features = build_presence_matrix(chunk["text"].to_pylist())
            overlap = features.take(slots, axis=1) @ basis.T
            kernels = overlap / np.sqrt(np.outer(features.sum(axis=1), basis_sizes))
            one_hot = np.array(chunk["label"].to_pylist())[:, None] == np.array(
                languages
            )
            sums += kernels.T @ np.hstack([kernels, one_hot])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = sample.mapInArrow(sum_partition, "sums binary").collect()
    sums = sum(np.frombuffer(partial) for (partial,) in partial_sums).reshape(
        len(basis), -1
    )
    return sums[:, : len(basis)], sums[:, len(basis) :]
