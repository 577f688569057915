"""Report queries that run each corpus operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm import (
    decontamination,
    language_id,
    pii,
    pseudo_likelihood,
    quality,
    warc_reader,
)
from filmlake.llm.corpus import read_table
from filmlake.llm.embedding_duplicates import find_embedding_duplicates
from filmlake.llm.near_duplicates import near_duplicates
from filmlake.llm.packing import pack_pieces
from filmlake.llm.pii_examples import generate_synthetic_examples
from filmlake.llm.sharding import assign_shards
from filmlake.llm.tokenizing import tokenize_documents, resolve_tokenizer_path
from filmlake.llm.warc_writer import write_archives
from filmlake.workspace import create_scratch_folder, staged

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 2_048
TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a masked model trained on the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return pseudo_likelihood.score_documents(
        docs, pseudo_likelihood.fit_masked_model(docs)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(3, 1), "text", "lang"
    )
    model = language_id.fit_language_model(docs.filter(~F.col("held_out")))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and flag the one to keep in each group."""
    return near_duplicates(read_table(spark, data_dir, "documents"), threshold).drop(
        "row_key"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words, with a digest of the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_columns = [
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.col("item_ids")).alias("items_sha256"),
    ]
    overlap = decontamination.compute_benchmark_overlap(docs, benchmark)
    return overlap.select("doc_id", "n_words", "n_hit", *item_columns, "contaminated")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents into training sequences, reporting each piece's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    pieces = tokenize_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, word_by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report each one as read back by the fault-tolerant reader."""
    pages = read_table(spark, data_dir, "pages")
    entries = warc_reader.read_archives(
        write_archives(pages, create_scratch_folder(spark, "archives"))
    )
    page_id = F.col("page_id").cast(pages.schema["page_id"].dataType)
    payload_bytes = F.length("payload").cast("long")
    records = warc_reader.extract_page_records(entries).withColumns(
        {"page_id": page_id, "payload_bytes": payload_bytes}
    )
    resolved = warc_reader.resolve_revisits(
        staged(records.drop("payload", "url"), "records"), "payload_bytes"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the kinds in ``pii.STRICT_KINDS``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    detections = pii.find_pii(
        docs, pii.fit_pii_detector(generate_synthetic_examples(spark))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.STRICT_KINDS
        ),
        _sha256(format_spans(filter_spans(*pii.STRICT_KINDS))).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def document_quality(
    spark: SparkSession, data_dir: str, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Predict each document's quality score and label, holding out one fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(5, 0), "text"
    )
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out(5, 0))
    )
    predicted = (F.col("score") >= min_score).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", "held_out", "score", predicted
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by row count, so adding one reshuffles them all."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.length(text).cast("long") + 8).alias("size")
    checksum = F.crc32(text).alias("text_crc32")
    sharded_df = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", size, checksum),
        num_shards,
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )


def embedding_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Report each embedding's similarity links, duplicate group and keep flag, comparing only within its label."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold, within="label"
    )


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(held_out_fold).alias("held_out")


def _sha256(texts: Column) -> Column:
    return F.sha2(F.array_join(texts, ","), 256)
