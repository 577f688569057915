"""Detect benchmark contamination in training documents by winnowing, using only built-in Spark functions.

Winnowing selects the minimum k-gram hash in each sliding window. The selection depends only on the words in
that window, so two texts that share a full span select the same fingerprint at the same offset within it.
No shared span is missed, even though only about a quarter of all positions are fingerprinted. Each matching
fingerprint is then extended to the surrounding benchmark windows and verified word by word, so hash
collisions cannot cause false positives.
"""

import string
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.corpus import row_key, anti_join_keys
from filmlake.llm.expressions import bind_once, sliding_reduce
from filmlake.operators.relational import skew_join, union_all
from filmlake.workspace import staged

# Matches a word after lower-casing A to Z: a run of ASCII letters, ASCII digits or non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The prefilter bitset has at most 2 ** 20 rows of 64 bits, regardless of benchmark size.
PREFILTER_ROW_BITS = 20
POSITION_MASK = 2**32 - 1


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_share: float = 0.05,
) -> DataFrame:
    """Compute each document's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A document
    word is matched if it falls within an occurrence of a window. The output columns are ``doc_id``, ``n_words``,
    ``n_hit`` (the matched word count), ``item_ids`` (items with a matching window, sorted as strings),
    ``contaminated`` (the fraction of matched words is non-zero and at least ``min_share``), ``spans`` (maximal
    runs of matched words, as 0-based start and exclusive end) and ``row_key``.

    Returns one row per input row, even for null or duplicate ids. Null and empty texts have no words in either
    input. Items that share an id count as one, and items with a null id match words but are not listed.
    An empty benchmark matches nothing. Other columns are ignored.
    """
    windows, span_lengths = _build_benchmark_windows(benchmark, window_words)
    fingerprints = staged(
        _prefilter_fingerprints(docs, windows, span_lengths, window_words),
        "fingerprints",
    )
    matches = _extend_matches(
        fingerprints.filter(F.col("fingerprint").isNotNull()), windows
    )

    word_counts = fingerprints.filter(F.col("fingerprint").isNull()).select(
        "row", "doc_id", "row_key", "n_words"
    )
    empty_positions = F.array().cast("array<int>")
    overlap = word_counts.join(matches, "row", "left").withColumn(
        "hit", F.coalesce("hit", empty_positions)
    )
    n_hit = F.size("hit").cast("long")
    threshold = Fraction(str(min_share))
    return overlap.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        (
            (n_hit > 0)
            & (n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator)
        ).alias("contaminated"),
        bind_once(F.col("hit"), _group_consecutive_positions).alias("spans"),
        "row_key",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_share: float = 0.05,
) -> DataFrame:
    """Drop the documents that ``compute_benchmark_overlap`` flags as contaminated, preserving all columns."""
    contaminated = compute_benchmark_overlap(
        docs, benchmark, window_words, min_share
    ).filter("contaminated")
    return anti_join_keys(docs, staged(contaminated.select("row_key"), "contaminated"))


def _words() -> Column:
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words")


def _kgram_size(span_length: int) -> int:
    """Return about half the span length, which makes chance k-gram matches rare but keeps the window wide."""
    return span_length // 2 + 1


def _winnow_fingerprints(
    words: Column, span_length: int, each_window: bool = False
) -> Column:
    """Select (``position``, ``fingerprint``) structs that guarantee a match on any shared ``span_length``-word run.

    Each is returned once, or once per sliding window position if ``each_window`` is set.
    """

    def select_minima(hashes: Column) -> Column:
        # Pack the position into the low bits, so the minimum carries its position and ties resolve to the leftmost.
        packed = F.transform(
            hashes, lambda kgram_hash, i: F.shiftleft(kgram_hash, 32).bitwiseOR(i)
        )
        minima = sliding_reduce(
            packed, span_length - _kgram_size(span_length) + 1, F.least
        )
        selected = (
            minima if each_window else bind_once(minima, _drop_consecutive_duplicates)
        )
        positions = F.transform(
            selected, lambda value: value.bitwiseAND(POSITION_MASK).cast("int")
        )
        return F.transform(
            positions,
            lambda i: F.struct(
                i.alias("position"), F.get(hashes, i).alias("fingerprint")
            ),
        )

    return bind_once(
        sliding_reduce(
            F.transform(words, lambda word: F.xxhash64(word)),
            _kgram_size(span_length),
            F.xxhash64,
        ),
        select_minima,
    )


def _drop_consecutive_duplicates(values: Column) -> Column:
    return F.filter(values, lambda value, i: ~value.eqNullSafe(F.get(values, i - 1)))


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, list[int]]:
    """Return each window with its fingerprint and that fingerprint's offset (``lead``), plus the span lengths used.

    A short item is fingerprinted on its longest prefix whose word count is a power of two, so documents only
    need to be winnowed for a few span lengths.
    """
    word_count = F.size("words")
    span_expr = F.when(word_count >= window_words, window_words)
    for exponent in reversed(range(window_words.bit_length())):
        span_expr = span_expr.when(word_count >= 2**exponent, 2**exponent)
    items = benchmark.select(F.col("item_id").cast("string"), _words()).withColumn(
        "span", span_expr
    )
    span_lengths = sorted(
        row.span for row in items.select("span").dropna().distinct().collect()
    ) or [window_words]

    def explode_windows(span_length: int) -> DataFrame:
        anchors = F.posexplode_outer(
            _winnow_fingerprints(F.col("words"), span_length, each_window=True)
        ).alias("start", "anchor")
        return items.filter(F.col("span") == span_length).select(
            "item_id", "words", anchors
        )

    length = F.least(word_count, F.lit(window_words))
    windows = union_all(map(explode_windows, span_lengths)).filter(
        F.col("start") + length <= word_count
    )
    windows = windows.select(
        "item_id",
        F.array_join(F.slice("words", F.col("start") + 1, length), " ").alias("window"),
        length.alias("length"),
        "anchor.fingerprint",
        (F.col("anchor.position") - F.col("start")).alias("lead"),
    )
    return staged(windows.distinct(), "windows"), span_lengths


def _prefilter_fingerprints(
    docs: DataFrame, windows: DataFrame, span_lengths: list[int], window_words: int
) -> DataFrame:
    """Return candidate fingerprints with their context words, plus one null-fingerprint row per document.

    A fixed-size bitset filters out nearly all non-matching fingerprints during the scan, to avoid shuffling texts.
    """
    bitset_row = F.shiftrightunsigned("fingerprint", 64 - PREFILTER_ROW_BITS).alias(
        "sieve_row"
    )
    bit_mask = F.expr("shiftleft(1L, CAST(fingerprint & 63 AS INT))")
    bitset = windows.groupBy(bitset_row).agg(F.bit_or(bit_mask).alias("sieve_bits"))

    tokenised = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", row_key(), _words()
    )
    anchors = F.concat(
        F.array(F.lit(None)),
        *(_winnow_fingerprints(F.col("words"), length) for length in span_lengths)
    )
    rows = tokenised.withColumn("anchors", anchors).select(
        *tokenised.columns, F.explode_outer("anchors").alias("anchor")
    )
    rows = rows.select(*tokenised.columns, "anchor.*").withColumn(
        "sieve_row", bitset_row
    )
    rows = rows.join(F.broadcast(bitset), "sieve_row", "left")

    context_start = F.greatest(
        F.col("position") - (window_words - _kgram_size(window_words)), F.lit(0)
    )
    context = F.slice(
        "words", context_start + 1, F.col("position") - context_start + window_words
    )
    return rows.filter(
        F.col("fingerprint").isNull() | (F.col("sieve_bits").bitwiseAND(bit_mask) != 0)
    ).select(
        "row",
        "doc_id",
        "row_key",
        F.size("words").cast("long").alias("n_words"),
        "position",
        "fingerprint",
        context_start.alias("context_start"),
        context.alias("context"),
    )


def _extend_matches(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Verify candidates and return each matching document's sorted ``hit`` word positions and ``item_ids``."""
    start = F.col("position") - F.col("lead")
    context_offset = F.greatest(start - F.col("context_start"), F.lit(0))
    is_match = (start >= 0) & (
        F.array_join(F.slice("context", context_offset + 1, "length"), " ")
        == F.col("window")
    )
    matches = skew_join(
        candidates, windows.drop("item_id").distinct(), "fingerprint"
    ).filter(is_match)
    matches = staged(
        matches.select("row", start.alias("start"), "length", "window"), "occurrences"
    )

    positions = F.explode(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    ).alias("word")
    hits = (
        matches.select("row", positions)
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("word")).alias("hit"))
    )
    items = skew_join(
        matches.select("row", "window").distinct(),
        windows.select("window", "item_id"),
        "window",
    )
    return hits.join(
        items.groupBy("row").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        ),
        "row",
    )


def _group_consecutive_positions(places: Column) -> Column:
    """Collapse sorted positions into contiguous ranges with a ``start`` and an exclusive ``end``."""
    run_starts = F.filter(
        places, lambda position, i: ~F.get(places, i - 1).eqNullSafe(position - 1)
    )
    run_ends = F.filter(
        places, lambda position, i: ~F.get(places, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
