"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus tables.
Every stage except the last preserves the document schema. Each result is materialised before the next stage
starts, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.corpus import read_table
from filmlake.llm.decontamination import drop_contaminated
from filmlake.llm.near_duplicates import drop_near_duplicates
from filmlake.llm.packing import pack_pieces
from filmlake.llm.pii import fit_pii_detector, redact_pii
from filmlake.llm.pii_examples import generate_synthetic_examples
from filmlake.llm.quality import drop_low_quality, fit_quality_model
from filmlake.llm.queries import (
    END_OF_DOCUMENT_ID,
    MIN_QUALITY,
    SEQUENCE_TOKENS,
    TOKENIZER_FILENAME,
)
from filmlake.llm.tokenizing import tokenize_documents, resolve_tokenizer_path
from filmlake.workspace import release_staged, staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and empty documents using a compression classifier trained on ``labels``."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels")), MIN_QUALITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text matches ``benchmark``. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. All rows are kept; null text stays null."""
    redacted = redact_pii(docs, fit_pii_detector(generate_synthetic_examples(spark)))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and sequence offset. Null text is treated as empty."""
    chunks = tokenize_documents(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
        word_by_word=True,
    )
    packed = pack_pieces(chunks, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = staged(stage(spark, docs, sf_dir), name)
        release_staged(previous_docs)
    return docs
