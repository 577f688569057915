"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed into the longest phrases that occur in a language's reference text. The phrase count times
the logarithm of the reference length estimates the text's encoding cost in bits for that language, regardless
of reference size. The language with the lowest cost is predicted.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm import arrays
from filmlake.llm.arrays import RaggedArray
from filmlake.llm.corpus import (
    sample_texts_by_label,
    text_sampling_hash,
    configure_arrow_batch_size,
)
from filmlake.llm.suffix_automaton import SuffixAutomaton

UNDETERMINED = "und"
BATCH_BYTES = 8 << 20
NON_LETTER_BYTES = bytes(
    value for value in range(128) if chr(value) not in string.ascii_letters
)
NON_LETTERS_TO_SPACES = bytes.maketrans(NON_LETTER_BYTES, b" " * len(NON_LETTER_BYTES))
# This sentinel byte never occurs in normalised text, so phrases cannot cross text boundaries.
TEXT_END = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one suffix automaton per language."""

    automata: dict[str, SuffixAutomaton]

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct with the predicted ``language`` of the whole text and a ``score`` from 0 to 1.

        The score is a softmax probability, where each extra phrase makes a language e times less likely. Ties are
        broken by language name. The result is ``und`` with score 0 if the text is null or has no letters, or if
        the model has no languages.
        """

        @F.arrow_udf("language string, score double")
        def identified(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._identify(texts[rows])
                    for rows in arrays.slice_by_text_bytes(texts, BATCH_BYTES)
                ]
            )

        return identified(F.make_valid_utf8(text))

    def _identify(self, texts: pa.Array) -> pa.Array:
        language_indices = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        if self.automata:
            data, offsets = _normalise_texts(texts)
            automata = self.automata.values()
            n_phrases = np.stack(
                [
                    RaggedArray(automaton.phrase_starts(data), offsets).sums(np.int32)
                    - 1
                    for automaton in automata
                ]
            )
            phrase_bits = np.array(
                [[math.log2(automaton.text_length + 1)] for automaton in automata]
            )
            costs = n_phrases * phrase_bits / phrase_bits.mean()
            has_letters = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            language_indices = has_letters * (costs.argmin(axis=0) + 1)
            scores = has_letters / np.exp(costs.min(axis=0) - costs).sum(axis=0)
        languages = pa.array([UNDETERMINED, *self.automata]).take(language_indices)
        return pa.StructArray.from_arrays(
            [languages, pa.array(scores)], ["language", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    sample_size: int = 500,
    reference_bytes: int = 128 << 10,
) -> LanguageModel:
    """Fit a model on labelled documents, ignoring rows with a null label or no letters.

    Each language's reference text is built from the distinct lines of at most ``sample_size`` distinct documents,
    ordered by hash and truncated to ``reference_bytes``. Boilerplate therefore counts once, and the model uses
    at most 36 times ``reference_bytes`` per language.
    """
    has_letters = F.col("text").rlike(r"\p{L}")
    labelled = docs.select(
        F.col(label_col).cast("string").alias("label"),
        F.make_valid_utf8("text").alias("text"),
    )
    sample = sample_texts_by_label(
        labelled,
        labelled.filter(has_letters).select("label", text_sampling_hash()),
        sample_size,
    )
    lines = (
        sample.select("label", F.explode(F.split("text", "\n")).alias("text"))
        .filter(has_letters)
        .distinct()
    )

    line_bytes = F.octet_length("text") + 1
    byte_offset = (
        F.sum(line_bytes).over(
            Window.partitionBy("label").orderBy(F.xxhash64("text"), "text")
        )
        - line_bytes
    )
    lines = lines.select("label", byte_offset.alias("filled"), "text").filter(
        F.col("filled") < reference_bytes
    )
    references: dict[str, list[str]] = {}
    for language, _, line in sorted(lines.collect()):
        references.setdefault(language, []).append(line)

    def build_automaton(lines: list[str]) -> SuffixAutomaton:
        reference = _normalise_texts(pa.array([" ".join(lines)])).values[:-1]
        return SuffixAutomaton.of(reference[:reference_bytes].tobytes())

    return LanguageModel(
        {language: build_automaton(lines) for language, lines in references.items()}
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the ``lang_pred`` and ``score`` columns, predicting from ``text`` only."""
    configure_arrow_batch_size(docs.sparkSession)
    prediction = model.identify()
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def _normalise_texts(texts: pa.Array) -> RaggedArray:
    """Encode each text as lower-case bytes ending in ``TEXT_END``, collapsing ASCII non-letter runs to one space."""
    data, offsets = arrays.encode_texts(pc.utf8_lower(texts), NON_LETTERS_TO_SPACES)
    data = np.insert(data, offsets[1:], TEXT_END)
    is_separator = data <= ord(" ")
    data = data[~((data == ord(" ")) & np.roll(is_separator, 1))]
    return RaggedArray(
        data, np.concatenate([[0], np.flatnonzero(data == TEXT_END) + 1])
    )
