"""Row-level PII detection and redaction using only built-in Spark functions, with no shuffle.

Generators produce candidate spans. Strict-format candidates that pass validation are always accepted. Loose-format
candidates are scored by boosted trees on format and context, with a calibrated probability threshold per PII kind.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.boosting import BoostedTrees, fit_boosted_trees
from filmlake.llm.calibration import Calibration, fit_calibration
from filmlake.llm.expressions import bind_once, prefix_scan
from filmlake.llm.pii_candidates import (
    STRICT_GENERATORS,
    LOOSE_GENERATORS,
    candidates,
    features,
    passes_check,
)

STRICT_KINDS = [generator.kind for generator in STRICT_GENERATORS]
LOOSE_KINDS = list(dict.fromkeys(generator.kind for generator in LOOSE_GENERATORS))
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, probability: double>>"
# Hold out one in N labelled texts for calibration and threshold selection.
HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree classifier for loose candidates, with its calibration and per-kind probability thresholds."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def spans(self, text: Column) -> Column:
        """Return the ``kind``, ``start``, ``end`` and ``probability`` of every PII span in the text.

        Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, then kind.
        Strict spans have probability 1 and may overlap; a loose span is dropped if it is nested in another
        span. Null and empty texts have no spans.
        """
        strict_spans = F.filter(candidates(text, STRICT_GENERATORS), passes_check)
        strict_spans = F.transform(
            strict_spans, lambda candidate: _build_span(candidate, F.lit(1.0))
        )
        scored_spans = F.transform(
            candidates(text, LOOSE_GENERATORS),
            lambda candidate: _build_span(candidate, self._probability(candidate)),
        )
        thresholds = F.map_from_arrays(
            F.lit(list(self.thresholds)), F.lit(list(self.thresholds.values()))
        )
        accepted_spans = F.filter(
            scored_spans, lambda span: span["probability"] >= thresholds[span["kind"]]
        )
        return _sort_spans_by_position(
            _drop_nested_spans(F.concat(strict_spans, accepted_spans))
        )

    def _probability(self, candidate: Column) -> Column:
        margin = bind_once(features(candidate), self.trees.margin)
        return 1 / (
            1 + F.exp(-(self.calibration.slope * margin + self.calibration.intercept))
        )


def fit_pii_detector(
    labelled_df: DataFrame, max_candidates: int = 50_000, target_precision: float = 0.98
) -> PiiDetector:
    """Train a detector on rows of ``text`` and ground-truth ``spans``, each with a ``kind``, ``start`` and ``end``.

    A candidate is positive if it exactly matches a ground-truth span. Up to ``max_candidates`` are sampled by
    hash. Each kind's threshold is the lowest probability of at least 0.5 that achieves ``target_precision`` on
    the holdout set. If there are no training candidates, only strict formats are detected.
    """
    candidates_df = labelled_df.select(
        "text",
        "spans",
        F.explode_outer(candidates(F.col("text"), LOOSE_GENERATORS)).alias("proposal"),
    )
    kind, start, end = (F.col("proposal")[name] for name in ("kind", "start", "end"))
    is_match = F.exists(
        "spans",
        lambda span: (span["kind"] == kind)
        & (span["start"] == start)
        & (span["end"] == end),
    )
    features_df = candidates_df.filter(kind.isNotNull()).select(
        F.xxhash64("text", kind, start, end).alias("draw"),
        (F.pmod(F.xxhash64("text"), F.lit(HOLDOUT_MODULUS)) == 0).alias("held_out"),
        kind.alias("kind"),
        F.coalesce(is_match, F.lit(False)).alias("right"),
        features(F.col("proposal")).alias("features"),
    )
    rows = features_df.orderBy("draw").limit(max_candidates).collect()
    if all(row.held_out for row in rows):
        return PiiDetector(
            BoostedTrees([]),
            Calibration(0.0, 0.0),
            dict.fromkeys(LOOSE_KINDS, float("inf")),
        )

    _, is_holdout, kinds, labels, feature_matrix = map(np.array, zip(*rows))
    trees = fit_boosted_trees(feature_matrix[~is_holdout], labels[~is_holdout])
    margins, kinds, labels = (
        trees.margins(feature_matrix[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    calibration = fit_calibration(margins, labels)
    probabilities = calibration.probabilities(margins)
    thresholds = {
        name: _threshold_for_precision(
            probabilities[kinds == name], labels[kinds == name], target_precision
        )
        for name in LOOSE_KINDS
    }
    return PiiDetector(trees, calibration, thresholds)


def find_pii(docs_df: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add or replace the ``spans`` column with the detected PII spans, which depend only on ``text``."""
    return docs_df.withColumn("spans", detector.spans(F.col("text")))


def redact_pii(docs_df: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, preserving all rows and columns."""
    return docs_df.withColumn(
        "text",
        bind_once(
            detector.spans(F.col("text")),
            lambda spans: redact_spans(F.col("text"), spans),
        ),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace sorted spans with placeholders. Overlapping spans share one placeholder, and null text stays null."""

    def build_redacted_text(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips a leading byte order mark, so prepend one to preserve any BOM in the text.
            utf32_bytes = F.concat(
                F.unhex(F.lit("0000FEFF")),
                F.substr(encoded, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(utf32_bytes, "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(spans, redact_segment), ""),
            slice_text(F.array_max(max_ends), F.length(text)),
        )

    # Fixed-width UTF-32 allows constant-time code point indexing, keeping redaction linear with many spans.
    encoded = F.encode(F.make_valid_utf8(text), "UTF-32")
    redacted = bind_once(
        encoded,
        lambda utf32_bytes: bind_once(
            _running_max_end(spans),
            lambda max_ends: build_redacted_text(utf32_bytes, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.size and accepted_labels.mean() >= target_precision:
            return float(threshold)
    return float("inf")


def _build_span(candidate: Column, probability: Column) -> Column:
    fields = [candidate[name].alias(name) for name in ("kind", "start", "end")]
    return F.struct(*fields, probability.alias("probability"))


def _running_max_end(spans: Column) -> Column:
    """Return the inclusive running maximum of the span end offsets."""
    return prefix_scan(spans["end"], F.greatest)


def _sort_spans_by(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    keyed_spans = F.transform(
        spans,
        lambda span: F.struct(
            F.struct(*key_fn(span)).alias("keys"), span.alias("span")
        ),
    )
    return F.sort_array(keyed_spans)["span"]


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(sorted_spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return span["kind"].isin(STRICT_KINDS) | (
                span["end"] > F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            )

        return F.filter(sorted_spans, should_keep)

    outermost_first = _sort_spans_by(
        spans, lambda span: [span["start"], -span["end"], -span["probability"]]
    )
    return bind_once(
        outermost_first,
        lambda sorted_spans: bind_once(
            _running_max_end(sorted_spans),
            lambda max_ends: filter_spans(sorted_spans, max_ends),
        ),
    )


def _sort_spans_by_position(spans: Column) -> Column:
    kind_order = F.lit(STRICT_KINDS + LOOSE_KINDS)
    return _sort_spans_by(
        spans, lambda span: [span["start"], F.array_position(kind_order, span["kind"])]
    ).cast(SPANS_SCHEMA)
