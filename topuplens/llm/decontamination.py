"""Find benchmark passages in documents by winnowing, with built-in Spark functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the n-gram with the minimum hash in each
sliding window. Two texts that share a window select the same n-gram from it, so joining on the
selected n-grams finds every shared window while comparing only a fraction of them. Each match is
then extended word by word in both directions, and kept if it reaches the window length.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
They are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from topuplens.llm.documents import doc_key, drop_documents
from topuplens.llm.words import ALPHANUMERIC_TOKENIZER, ascii_lower
from topuplens.operators.scaling import skew_safe_join
from topuplens.workspace import materialize

WINDOW_WORDS = 10
NGRAM_WORDS = 5
# A fingerprint is only eight bytes, so the broadcast row limit can be much higher than usual.
MAX_BROADCAST_FINGERPRINTS = 4_000_000
_POSITION_MASK = 2**31 - 1


def find_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    ngram_size: int = NGRAM_WORDS,
) -> DataFrame:
    """Find the document spans that match windows of ``benchmark`` (item_id, text).

    A window is ``window_size`` consecutive words of an item, or all words of a shorter item.
    ``ngram_size`` only affects performance. Returns ``doc``, ``start`` and ``end`` (zero-based word
    offsets, end exclusive) and the matching ``item_ids`` as strings. Spans never overlap or touch.

    Null and empty texts have no words, so they match nothing. Duplicate documents and items count
    once. An item with a null id is matched like any other, but is omitted from ``item_ids``.
    """
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Deduplicate first so that a window partition holds the matches of only one copy of a text.
    return (
        _find_matches(docs, benchmark, window_size, ngram_size)
        .distinct()
        .withColumn("opens", col("start") > max_previous_end)
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            array_sort(collect_set("item_id")).alias("item_ids"),
        )
        .drop("span")
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    ngram_size: int = NGRAM_WORDS,
) -> DataFrame:
    """Return ``doc``, ``n_words`` and a summary of :func:`find_contaminated_spans` for each row.

    ``n_hit`` counts the contaminated words. ``spans`` and ``item_ids`` are sorted, and empty for a
    clean document. All documents are clean if the benchmark is empty. Texts are never truncated.
    Other columns are ignored, and empty ``docs`` gives empty output.
    """
    array_aggs = {
        "spans": collect_list(struct("start", "end")),
        "item_ids": array_distinct(flatten(collect_list("item_ids"))),
    }
    span_summary = (
        find_contaminated_spans(docs, benchmark, window_size, ngram_size)
        .groupBy("doc")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            *(array_sort(values).alias(name) for name, values in array_aggs.items()),
        )
    )
    n_words = size(ALPHANUMERIC_TOKENIZER.of(col("text"))).cast("long").alias("n_words")
    report = (
        docs.select(doc_key(docs), n_words)
        .join(span_summary, "doc", "left")
        .fillna({"n_hit": 0})
    )
    return report.withColumns({name: coalesce(name, array()) for name in array_aggs})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    ngram_size: int = NGRAM_WORDS,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contaminated_spans`. Other rows are unchanged."""
    return drop_documents(
        docs,
        _find_matches(docs, benchmark, window_size, ngram_size)
        .select("doc")
        .distinct(),
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Return extended matches (doc, item_id, start, end) that cover every shared window."""
    if window_size < 1 or ngram_size < 1:
        raise ValueError("window and gram must be at least 1")
    ngram_size = min(ngram_size, window_size)
    items = _hash_words(benchmark, col("item_id").cast("string").alias("item_id"))
    item_window_size = least(size("hashes"), lit(window_size))
    # Short items need one winnowing pass per length. There are at most `window_size` lengths.
    distinct_lengths = {
        length for (length,) in items.select(item_window_size).distinct().collect()
    }
    lengths = sorted(distinct_lengths - {0}) or [window_size]

    context_offsets = range(ngram_size - window_size, window_size)
    item_ngrams = _winnow(items, lengths, ngram_size).filter(
        col("length") == item_window_size
    )
    index = (
        _extract_fingerprints(item_ngrams, ngram_size, context_offsets)
        .drop("position")
        .distinct()
    )
    index = materialize(index.withColumnRenamed("context", "item_context"))
    item_fingerprints = materialize(index.select("fingerprint").distinct())

    doc_fingerprints = _extract_fingerprints(
        _winnow(_hash_words(docs, doc_key(docs)), lengths, ngram_size),
        ngram_size,
        context_offsets,
    )
    salt_by = ["doc", "position"]
    candidates = skew_safe_join(
        doc_fingerprints,
        item_fingerprints,
        ["fingerprint"],
        salt_by,
        "inner",
        MAX_BROADCAST_FINGERPRINTS,
    )
    pairs = skew_safe_join(
        candidates, index, ["fingerprint", "length"], salt_by, "inner"
    )

    anchor = context_offsets.index(0)
    start = col("position") - _common_prefix_length(reversed(range(anchor)))
    end = col("position") + _common_prefix_length(range(anchor, len(context_offsets)))
    extended = pairs.select(
        "doc", "item_id", "length", start.alias("start"), end.alias("end")
    )
    return extended.filter(col("end") - col("start") >= col("length")).drop("length")


def _hash_words(texts: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and word ``hashes``. A generator stops Catalyst inlining them at each use."""
    words = ALPHANUMERIC_TOKENIZER.of(ascii_lower(col("text")))
    hashes = transform(words, lambda word: xxhash64(word))
    return texts.select(key, explode(array(hashes)).alias("hashes"))


def _winnow(texts: DataFrame, lengths: Sequence[int], ngram_size: int) -> DataFrame:
    """Explode each text into one row per window ``length`` and selected n-gram ``position``."""
    per_length = [
        struct(
            lit(length).alias("length"),
            _window_min_hashes(length, min(ngram_size, length)).alias("kept"),
        )
        for length in lengths
    ]
    return (
        texts.select("*", inline(array(*per_length)))
        .withColumn("kept", explode("kept"))
        .withColumn("position", col("kept").bitwiseAND(_POSITION_MASK).cast("int"))
        .drop("kept")
    )


def _window_min_hashes(length: int, ngram_size: int) -> Column:
    """Return the minimum n-gram hash of each window of ``length`` words, deduplicated.

    The low bits of each hash are replaced by its position, so ties resolve to the leftmost n-gram.
    """
    hashes = col("hashes")

    def start_positions(n_words: int) -> Column:
        return sequence(lit(0), size(hashes) - n_words)

    def hash_with_position(start: Column) -> Column:
        ngram_hash = xxhash64(*(hashes[start + offset] for offset in range(ngram_size)))
        return ngram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

    def sliding_min(ngram_hashes: Column) -> Column:
        offsets = range(length - ngram_size + 1)
        return transform(
            start_positions(length),
            lambda start: least(*(ngram_hashes[start + i] for i in offsets)),
        )

    selected = transform(start_positions(ngram_size), hash_with_position)
    if length > ngram_size:
        # Bind the n-gram hashes to a lambda argument so they are computed once, not per window.
        selected = array_distinct(transform(array(selected), sliding_min)[0])
    return when(size(hashes) >= length, selected)


def _extract_fingerprints(
    ngrams: DataFrame, ngram_size: int, context_offsets: range
) -> DataFrame:
    """Replace ``hashes`` with the selected n-gram's ``fingerprint`` and surrounding ``context``."""

    def get_word_hash(offset: int) -> Column:
        return get("hashes", col("position") + offset)

    word_hashes = [
        when(col("length") > offset, get_word_hash(offset))
        for offset in range(ngram_size)
    ]
    return (
        ngrams.withColumn("fingerprint", xxhash64("length", *word_hashes))
        .withColumn("context", array(*map(get_word_hash, context_offsets)))
        .drop("hashes")
    )


def _common_prefix_length(indices: Iterable[int]) -> Column:
    """Count the matching words of the two contexts at ``indices``, up to the first mismatch."""
    matches = [col("context")[i] == col("item_context")[i] for i in indices]
    mismatch_positions = [
        when(~is_match.eqNullSafe(True), count)
        for count, is_match in enumerate(matches)
    ]
    return coalesce(*mismatch_positions, lit(len(matches)))
