"""Text quality classifier that compares compression under Zstandard dictionaries trained on good and bad text.

Each text is split into blocks that are compressed independently against the dictionary. Otherwise, back-references
within a long text would outweigh dictionary matches, and the score would reflect length rather than quality.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.calibration import Calibration, fit_calibration
from filmlake.llm.corpus import (
    sample_texts_by_label,
    text_sampling_hash,
    configure_arrow_batch_size,
)
from filmlake.workspace import staged

COMPRESSION_LEVEL = 3
BLOCK_BYTES = 1_024
# Dictionary training parameters: the segment size (k) and the match size (d) used to select segments.
SEGMENT_BYTES, MATCH_BYTES = 200, 8
# Smooth each text with this many bytes at the mean savings rate, so a single match cannot dominate a short text.
SMOOTHING_BYTES = 300
NUM_FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries for good and bad text, the good dictionary's mean savings per byte, and the score calibration."""

    good: bytes
    bad: bytes
    usual_saving: float
    calibration: Calibration

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each full text is good quality. Null and empty texts score 0."""

        @F.arrow_udf("double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = _build_compressor(self.good), _build_compressor(self.bad)
            for batch in batches:
                savings, sizes = _compute_compression_savings(
                    (text.as_py() or b"" for text in batch.cast(pa.binary())),
                    *compressors,
                )
                yield pa.array(
                    self.calibration.probabilities(
                        _smoothed_savings_per_byte(savings, sizes, self.usual_saving)
                    )
                    * (sizes > 0)
                )

        return score_batches(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = 1_000,
    sample_bytes: int = 16 << 20,
    dictionary_bytes: int = 1 << 20,
) -> QualityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``quality`` of 1 (good) or 0 (bad) in ``labels``.

    Each class is trained on at most ``sample_texts`` distinct, untruncated texts, and sampling stops once their
    total size reaches ``sample_bytes``. The calibration is fitted on out-of-fold savings, and its intercept is
    then adjusted to the class prior of all labelled documents.

    Null or invalid labels, ids with conflicting labels and empty texts are ignored. If either class has fewer
    than two texts, the model predicts the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("share"))
    )
    doc_labels = doc_labels.filter(F.col("share").isin(0, 1)).select(
        "doc_id", (F.col("share") == 1).alias("label")
    )
    labelled_hashes = staged(
        docs.select("doc_id", text_sampling_hash()).join(doc_labels, "doc_id"), "labels"
    )
    label_counts = dict(labelled_hashes.groupBy("label").count().collect())
    prior_log_odds = math.log(
        (label_counts.get(True, 0) + 1) / (label_counts.get(False, 0) + 1)
    )

    size = F.octet_length("text")
    sample = sample_texts_by_label(docs, labelled_hashes, sample_texts)
    sample = sample.withColumn(
        "filled",
        F.sum(size).over(Window.partitionBy("label").orderBy("position")) - size,
    )
    sample = sample.filter(F.col("filled") < sample_bytes).select(
        "position", "label", F.col("text").cast("binary")
    )
    rows = sorted(sample.collect())
    good_texts, bad_texts = (
        [bytes(text) for _, label, text in rows if label is target_label]
        for target_label in (True, False)
    )
    if min(len(good_texts), len(bad_texts)) < 2:
        return QualityModel(b"", b"", 0.0, Calibration(0.0, prior_log_odds))

    savings, sizes, is_good = _compute_out_of_fold_savings(
        good_texts, bad_texts, dictionary_bytes
    )
    prior_correction = prior_log_odds - math.log(len(good_texts) / len(bad_texts))
    mean_savings = float(
        np.average(savings / sizes, weights=sizes * np.exp(prior_correction * is_good))
    )
    slope, intercept = fit_calibration(
        _smoothed_savings_per_byte(savings, sizes, mean_savings), is_good
    )
    dictionaries = (
        _train_dictionary(texts, dictionary_bytes) for texts in (good_texts, bad_texts)
    )
    return QualityModel(
        *dictionaries, mean_savings, Calibration(slope, intercept + prior_correction)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column. The score depends only on the text."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("score", model.score())


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the documents that score at least ``min_score``, preserving all columns."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(model.score() >= min_score)


def _compute_out_of_fold_savings(
    good_texts: list[bytes], bad_texts: list[bytes], dictionary_bytes: int
) -> list[np.ndarray]:
    """Return each text's compression savings, size and label, using dictionaries trained on the other folds."""
    fold_results = []
    for fold in range(NUM_FOLDS):
        training_sets = [
            [text for i, text in enumerate(texts) if i % NUM_FOLDS != fold]
            for texts in (good_texts, bad_texts)
        ]
        compressors = [
            _build_compressor(_train_dictionary(texts, dictionary_bytes))
            for texts in training_sets
        ]
        for label, held_out in (
            (True, good_texts[fold::NUM_FOLDS]),
            (False, bad_texts[fold::NUM_FOLDS]),
        ):
            fold_results.append(
                (
                    *_compute_compression_savings(held_out, *compressors),
                    np.full(len(held_out), label),
                )
            )
    return [np.concatenate(column) for column in zip(*fold_results)]


def _split_into_blocks(text: bytes) -> list[bytes]:
    num_blocks = math.ceil(len(text) / BLOCK_BYTES)
    return [
        text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
        for i in range(num_blocks)
    ]


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    # Shuffle the blocks, because the trainer stops early on a long run of redundant content.
    blocks = sorted(
        (block for text in texts for block in _split_into_blocks(text)), key=zlib.crc32
    )
    try:
        return zstandard.train_dictionary(
            size, blocks, k=SEGMENT_BYTES, d=MATCH_BYTES, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few blocks. Fall back to a raw content dictionary.
        return b"\n".join(texts)[-size:]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        compression_dict,
        write_content_size=False,
        write_dict_id=False,
    )


def _compute_compression_savings(
    texts: Iterable[bytes],
    good_compressor: zstandard.ZstdCompressor,
    bad_compressor: zstandard.ZstdCompressor,
) -> np.ndarray:
    """Return a two-row array: bytes saved per text by the good dictionary over the bad one, and text sizes."""

    def count_bytes_saved(text: bytes) -> int:
        return sum(
            len(bad_compressor.compress(block)) - len(good_compressor.compress(block))
            for block in _split_into_blocks(text)
        )

    return (
        np.array([(count_bytes_saved(text), len(text)) for text in texts], float)
        .reshape(-1, 2)
        .T
    )


def _smoothed_savings_per_byte(
    savings: np.ndarray, sizes: np.ndarray, mean_savings: float
) -> np.ndarray:
    return (savings + mean_savings * SMOOTHING_BYTES) / (sizes + SMOOTHING_BYTES)
