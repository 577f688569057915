"""Tokenize documents and split their token ids into pieces of bounded length."""

import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filmlake.llm import arrays
from filmlake.llm.arrays import RaggedArray
from filmlake.llm.corpus import configure_arrow_batch_size

BATCH_BYTES = 2 << 20
WORDS_PER_CALL = 4_096
# A task clears its encoding cache once the cached words exceed this size.
MAX_CACHE_BYTES = 12 << 20
# Punctuation that starts a new word when it follows an ASCII letter or digit.
TRAILING_PUNCTUATION = '.,;:!?")#$%&*'


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_token_id: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded without added special tokens and terminated with ``eos_token_id``; null or empty
    text yields only that id. Documents longer than ``max_tokens`` are split into full pieces and a remainder.
    ``start`` is the piece's token offset in the document, and ``ids`` holds little-endian unsigned 32-bit
    integers. Each input row is a separate document, even with a null or duplicate id. Other columns are ignored.

    ``word_by_word`` caches each distinct word's encoding per task, which is several times faster. It is exact for
    tokenizers that drop whitespace and never merge a letter or digit with a following punctuation mark.
    """
    configure_arrow_batch_size(docs.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json)
        encode = encoder.by_word if word_by_word else encoder.by_text
        for batch in arrays.split_batches_by_bytes(batches, BATCH_BYTES):
            yield _split_into_pieces(
                batch["doc_id"], encode(batch["text"]), max_tokens, eos_token_id
            )

    texts = docs.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )


class _Encoder:
    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.large_binary())

    def by_text(self, texts: pa.Array) -> RaggedArray:
        ids = [self._encode([text]).values for text in texts.to_pylist()]
        return RaggedArray(
            np.concatenate(ids),
            arrays.sizes_to_offsets([len(token_ids) for token_ids in ids]),
        )

    def by_word(self, texts: pa.Array) -> RaggedArray:
        data, text_offsets = arrays.encode_texts(texts)
        split_mask = arrays.ascii_char_mask(
            data[:-1], string.ascii_letters + string.digits
        ) & arrays.ascii_char_mask(data[1:], TRAILING_PUNCTUATION)
        starts, ends = arrays.find_word_spans(data, split_mask)
        word_bytes = np.frombuffer(
            data.tobytes().translate(None, string.whitespace.encode()), np.uint8
        )
        words = arrays.to_binary_column(
            RaggedArray(word_bytes, arrays.sizes_to_offsets(ends - starts))
        )
        ids, word_offsets = arrays.from_binary_column(
            self._word_ids(words.cast(pa.large_binary()))
        )
        return RaggedArray(
            ids.view("<u4"), word_offsets[np.searchsorted(starts, text_offsets)] // 4
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes.

        Dictionary encoding indexes words by first occurrence, so uncached words come last.
        """
        if self._words.nbytes > MAX_CACHE_BYTES:
            self._words = self._ids = self._ids[:0]
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        num_cached, self._words = len(self._words), dict_encoded.dictionary
        uncached_words = self._words[num_cached:].cast(pa.large_string())
        ids = [self._ids]
        for start in range(0, len(uncached_words), WORDS_PER_CALL):
            word_batch = (
                uncached_words[start : start + WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids.append(
                arrays.to_binary_column(self._encode(word_batch)).cast(
                    pa.large_binary()
                )
            )
        self._ids = pa.concat_arrays(ids)
        return self._ids.take(dict_encoded.indices[num_cached:])

    def _encode(self, texts: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return RaggedArray(
            ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
        )


def _split_into_pieces(
    doc_ids: pa.Array, tokens: RaggedArray, max_tokens: int, eos_token_id: int
) -> pa.RecordBatch:
    doc_lengths = tokens.sizes() + 1
    piece_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = arrays.positions_within_lists(piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    ids = RaggedArray(
        np.insert(tokens.values, tokens.offsets[1:], eos_token_id),
        arrays.sizes_to_offsets(piece_lengths),
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * max_tokens,
        piece_lengths,
        arrays.to_binary_column(ids),
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])
