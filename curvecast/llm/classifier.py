"""Document quality classifier using an SVM with naive Bayes features (NBSVM).

Each text is represented by binary n-gram features, scaled by their log-count ratio between high- and low-quality
documents. A linear model is then trained with hinge loss (Wang and Manning, "Baselines and Bigrams", 2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.llm.frames import make_text_udf, text_or_empty
from curvecast.llm.linear_svm import fit_platt_scaling, dual_coordinate_descent, sigmoid
from curvecast.llm.words import (
    Words,
    slice_by_bytes,
    combine_hashes,
    from_blobs,
    mix64,
    to_blobs,
)
from curvecast.operators.skew import broadcast_if_small
from curvecast.session import checkpoint

FEATURE_BITS = 20
NUM_FEATURES = 2**FEATURE_BITS

_COUNT_BLOCKS = 512
_CALIBRATION_MODULUS = 5
# Byte classes for word shapes: punctuation maps to itself, everything else to lowercase, uppercase or digit.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[128:] = _BYTE_CLASSES[ord("a") : ord("z") + 1] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class ClassifierSettings:
    """Training settings. Log-count ratios use all labelled documents, while the SVM is trained on a sample.

    The sample is capped at ``sample_documents`` texts and ``sample_bytes`` bytes. A fifth of it is held out from both
    steps for probability calibration. ``cost`` is the SVM's C parameter, trading hinge loss against regularization.
    """

    sample_documents: int = 20_000
    sample_bytes: int = 64 * 2**20
    cost: float = 1.0


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays.

    Features are hashed n-grams of 1-2 words and 1-3 word shapes. A shape encodes the character classes of a word's
    first and last characters and whether it repeats the previous word, so it generalizes to unseen words. One extra
    feature encodes the text's length on a log scale.
    """
    words = Words(texts)
    hashes = words.hashes()
    text_indices = words.owners()
    is_repeat = np.zeros(len(words), np.uint64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    shapes = mix64(
        _BYTE_CLASSES[words.data[words.starts]] << 16
        | _BYTE_CLASSES[words.data[words.ends - 1]] << 8
        | is_repeat
    )

    def pack_keys(indices: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        return indices << FEATURE_BITS | (ngrams % NUM_FEATURES).view(np.int64)

    keys = [
        pack_keys(
            np.arange(len(texts)), mix64(np.log2(words.counts + 1).astype(np.uint64))
        )
    ]
    for tokens, max_length in ((hashes, 2), (shapes, 3)):
        ngrams = tokens
        keys.append(pack_keys(text_indices, ngrams))
        for length in range(2, max_length + 1):
            ngrams = combine_hashes(ngrams[:-1], tokens[length - 1 :])
            keys.append(
                pack_keys(text_indices[: len(ngrams)], ngrams)[
                    text_indices[: len(ngrams)] == text_indices[length - 1 :]
                ]
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> FEATURE_BITS, keys % NUM_FEATURES


def log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed log-count ratio between positive (``label`` 1) and negative (0) examples."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * NUM_FEATURES, np.int32)
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            text_indices, features = extract_ngram_features(chunk["text"])
            np.add.at(
                counts,
                chunk["label"].to_numpy()[text_indices] * NUM_FEATURES + features,
                np.int32(1),
            )
        if counts.any():
            blocks = to_blobs(
                counts, np.full(_COUNT_BLOCKS, len(counts) // _COUNT_BLOCKS)
            )
            yield pa.record_batch({"block": np.arange(_COUNT_BLOCKS), "counts": blocks})

    def merge_counts(partials: pa.Table) -> pa.Table:
        counts = from_blobs(partials["counts"].combine_chunks(), np.int32)[0].reshape(
            len(partials), -1
        )
        return pa.table(
            {
                "block": partials["block"][:1],
                "counts": [counts.sum(axis=0, dtype=np.int64).tobytes()],
            }
        )

    # Each task shuffles a full count table, so use only enough tasks to keep the cores busy.
    schema = "block bigint, counts binary"
    num_tasks = 2 * examples.sparkSession.sparkContext.defaultParallelism
    blocks = (
        examples.coalesce(num_tasks)
        .mapInArrow(count_features, schema)
        .groupBy("block")
        .applyInArrow(merge_counts, schema)
        .collect()
    )
    counts = np.ones((_COUNT_BLOCKS, 2 * NUM_FEATURES // _COUNT_BLOCKS))
    for block, block_counts in blocks:
        counts[block] += np.frombuffer(block_counts, np.int64)
    negative, positive = counts.reshape(2, NUM_FEATURES)
    return np.where(
        negative + positive > 2,
        np.log(positive / positive.sum()) - np.log(negative / negative.sum()),
        0,
    )


@dataclass(frozen=True)
class QualityModel:
    """Linear model whose log-odds of high quality are ``sum(weights[features]) / sqrt(len(features)) + bias``."""

    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null is scored as an empty string."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            text_indices, features = extract_ngram_features(texts)
            weight_sums = np.bincount(
                text_indices, broadcast_weights.value.take(features)
            )
            return pa.array(
                sigmoid(weight_sums / np.sqrt(np.bincount(text_indices)) + bias)
            )

        return make_text_udf(score_batch, "double")(text)


def _build_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join texts to labels, adding the byte ``size`` and ``draw``, a text hash so duplicates are sampled together."""
    labels_by_doc = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
    )
    consistent_labels = labels_by_doc.agg(
        F.min("quality").alias("label"), F.max("quality").alias("most")
    ).filter("label = most")
    label_lookup = broadcast_if_small(
        checkpoint(consistent_labels.select("doc_id", "label"))
    )
    # Compute the hash and size before the join, so steps that don't need the text can prune it from the shuffle.
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.withColumns(
        {"draw": F.xxhash64("text"), "size": F.octet_length("text")}
    ).join(label_lookup, "doc_id")


def _build_sample_filter(examples: DataFrame, settings: ClassifierSettings) -> Column:
    """Build a predicate that samples the lowest ``draw`` values. Duplicates count once towards the sample limits."""
    sizes = examples.select("draw", "label", "size").distinct()
    candidates = sizes.filter(F.col("size") <= settings.sample_bytes).orderBy(
        "draw", "label"
    )
    candidates = candidates.limit(settings.sample_documents + 1).toArrow()
    num_sampled = min(
        settings.sample_documents,
        int((np.cumsum(candidates["size"].to_numpy()) <= settings.sample_bytes).sum()),
    )
    is_below_cutoff = (
        F.col("draw") < candidates["draw"][num_sampled].as_py()
        if num_sampled < len(candidates)
        else F.lit(True)
    )
    return is_below_cutoff & (F.col("size") <= settings.sample_bytes)


def _collect_examples(sample: DataFrame) -> list[tuple[int, int, np.ndarray]]:
    """Collect the distinct examples to the driver as sorted ``(draw, label, features)`` tuples."""

    def encode_features(texts: pa.Array) -> pa.Array:
        text_indices, features = extract_ngram_features(texts)
        return to_blobs(features.astype(np.int32), np.bincount(text_indices))

    features = make_text_udf(encode_features, "binary")(F.col("text")).alias("features")
    rows = sample.distinct().select("draw", "label", features).toArrow()
    feature_arrays = [
        np.frombuffer(blob.as_buffer(), np.int32) for blob in rows["features"]
    ]
    return sorted(
        zip(rows["draw"].to_pylist(), rows["label"].to_pylist(), feature_arrays),
        key=lambda row: row[:2],
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Train a classifier on the texts in ``docs`` and the ``quality`` (0 or 1) in ``labels``, joined on ``doc_id``.

    Null ids, null or invalid labels, and ids with conflicting labels are ignored; duplicate labels count once. Every
    labelled row contributes to the ratios, with null text treated as empty, while the sample is deduplicated. With no
    labelled documents, every score is 0.5. The model does not depend on row order or partitioning.
    Extra columns in either table are ignored, regardless of name.
    """
    examples = _build_examples(docs, labels)
    in_sample = _build_sample_filter(examples, settings)
    ratios = log_count_ratios(
        examples.filter(~in_sample | (F.col("draw") % _CALIBRATION_MODULUS != 0))
    ).astype(np.float32)
    sample = _collect_examples(examples.filter(in_sample))
    train_set = [
        (label, features)
        for text_hash, label, features in sample
        if text_hash % _CALIBRATION_MODULUS
    ]
    calibration_set = [
        (label, features)
        for text_hash, label, features in sample
        if not text_hash % _CALIBRATION_MODULUS
    ]

    def scale_features(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return features, ratios.take(features) / len(features) ** 0.5

    signs = np.array([2 * label - 1 for label, _ in train_set])
    weights, bias = dual_coordinate_descent(
        lambda i: scale_features(train_set[i][1]), signs, NUM_FEATURES, settings.cost
    )
    margins = np.array(
        [
            weights[features] @ scale_features(features)[1] + bias
            for _, features in calibration_set
        ]
    )
    slope, intercept = fit_platt_scaling(
        margins, np.array([label for label, _ in calibration_set])
    )
    return QualityModel(
        (slope * weights * ratios).astype(np.float32), slope * bias + intercept
    )
