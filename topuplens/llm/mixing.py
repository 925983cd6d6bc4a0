"""Mix sources to target weights in fixed-length blocks, using only built-in Spark functions.

1. :func:`allocate_source_targets` converts weights into a target word count for each source.
2. :func:`pack_blocks` concatenates each source's documents and splits them into blocks.
3. :func:`sample_slots` samples a source for each slot of each output shard, and maps a source's
   draws to its blocks through a pseudorandom permutation that changes every epoch.
4. :func:`mix_sources` joins slots and blocks by index.

Tokens are words separated by ASCII whitespace. All randomness comes from hashing the seed and the
data, so results are deterministic across reruns, task retries and input partitionings. Global
sorts are only applied to tables with one row per source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from topuplens.functions.columns import integer_divide
from topuplens.llm.documents import doc_key
from topuplens.llm.words import WHITESPACE_TOKENIZER
from topuplens.operators.scaling import (
    broadcast_if_small,
    skew_safe_join,
    with_running_aggregates,
)
from topuplens.workspace import materialize

WEIGHT_PATTERN = (5, 2, 1)
BLOCK_WORDS = 1024
SHARD_BLOCKS = 8192
# Documents are hashed into buckets ("runs"), so that no single task has to sort a large source.
MIN_RUNS = 256
DOCS_PER_RUN = 20_000
SHUFFLE_STEPS = 48
_RANGE_JOIN_BINS = 4096


@dataclass(frozen=True)
class Mix:
    """The result of :func:`mix_sources`.

    ``blocks`` has one row per slot: ``shard``, ``slot``, ``source``, ``epoch``, ``block``,
    ``n_words``, ``text`` (the words, joined by spaces), and the parallel arrays ``doc_ids`` and
    ``doc_words``, which give the contributing documents and the number of words from each.
    """

    blocks: DataFrame
    sizes: DataFrame
    targets: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its source's size and target.

        Rows with the same id and source are aggregated as one document.
        """
        segments = self.blocks.select(
            _source_join_key(), inline(arrays_zip("doc_ids", "doc_words"))
        )
        sampled_counts = segments.toDF("origin", "doc_id", "taken")
        doc_sizes = self.sizes.select(
            "origin", "doc.doc_id", "size", lit(0).alias("taken")
        )
        totals = (
            doc_sizes.unionByName(sampled_counts, allowMissingColumns=True)
            .groupBy("origin", "doc_id")
            .agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"))
        )
        report = skew_safe_join(totals, self.targets, ["origin"], ["doc_id"])
        return report.select(
            "doc_id", "size", "source_size", "target", "taken", "origin.source"
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.5,
    max_epochs: int = 2,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> Mix:
    """Mix ``docs`` (doc_id, text, source) by ``weights`` (source, weight).

    The mix has ``budget`` times the corpus word count, and uses no word more than ``max_epochs``
    times. Each source contributes its target, rounded to a whole word. All blocks have
    ``block_words`` words, except a source's last block and its last draw.

    Null is treated as a regular source. Sources without a positive weight contribute nothing. Null
    and empty texts have size 0, long texts span multiple blocks, and duplicate rows are each
    packed. A corpus without words produces no blocks. Other columns are ignored.
    """
    n_runs = max(MIN_RUNS, docs.count() // DOCS_PER_RUN)
    sized_docs = docs.select(
        _source_join_key(),
        pmod(xxhash64(lit(seed), doc_key(docs)), lit(n_runs)).alias("run"),
        doc_key(docs),
        F.size(WHITESPACE_TOKENIZER.of(col("text"))).cast("long").alias("size"),
        "text",
    )
    doc_sizes = materialize(sized_docs.drop("text"))
    targets = materialize(
        allocate_source_targets(doc_sizes, weights, budget, max_epochs)
    )
    slots = sample_slots(targets, block_words, shard_blocks, seed)
    filled_slots = slots.join(
        pack_blocks(sized_docs, doc_sizes, block_words), ["origin", "block"]
    )

    n_words = col("n_words")
    segments = F.filter("pieces", lambda segment: segment.at < n_words)
    text = array_join("pieces.text", " ")
    truncated_text = call_function("substring_index", text, lit(" "), n_words)
    doc_words = transform(
        segments, lambda segment: least(segment.n_words, n_words - segment.at)
    )
    blocks = filled_slots.select(
        "shard",
        "slot",
        "origin.source",
        "epoch",
        "block",
        "n_words",
        when(n_words == block_words, text).otherwise(truncated_text).alias("text"),
        segments.doc_id.alias("doc_ids"),
        doc_words.alias("doc_words"),
    )
    return Mix(blocks, doc_sizes, targets)


def write_shards(blocks: DataFrame, output_dir: str) -> None:
    """Write the blocks of a mix to a new directory, as one Parquet file per shard in slot order."""
    sorted_blocks = blocks.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_blocks.write.partitionBy("shard").parquet(str(output_dir))


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float] = WEIGHT_PATTERN
) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources, sorted by code point, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(value) for value in pattern])[source_index % len(pattern)]
    return docs.select("source").distinct().withColumn("weight", weight)


def allocate_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's ``max_epochs`` cap.

    Uses water-filling: sources saturate in order of capacity per unit weight. For each source,
    assuming all preceding ones are saturated gives a candidate level, in words per unit weight,
    for the rest. The highest candidate is the actual level.
    """
    source_weights = (
        weights.groupBy(_source_join_key())
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 0")
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    capacity = col("source_size") * float(max_epochs)
    saturation_order = Window.orderBy(capacity / col("weight"), "origin")
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    allocated_words = coalesce(
        F.sum(when(col("weight") > 0, capacity)).over(preceding_rows), lit(0)
    )
    remaining_words = (
        F.sum("source_size").over(all_rows) * float(budget) - allocated_words
    )
    remaining_weight = F.sum("weight").over(all_rows) - zeroifnull(
        F.sum("weight").over(preceding_rows)
    )
    allocation = zeroifnull(F.max("level").over(all_rows) * col("weight"))
    return (
        source_sizes.join(source_weights, "origin", "left")
        .withColumn("level", try_divide(remaining_words, remaining_weight))
        .select("origin", "source_size", least(capacity, allocation).alias("target"))
    )


def pack_blocks(
    sized_docs: DataFrame, doc_sizes: DataFrame, block_words: int
) -> DataFrame:
    """Pack each source into numbered blocks of ordered document segments (``pieces``)."""
    run_offset = F.sum("size").over(Window.partitionBy("origin").orderBy("run")) - col(
        "size"
    )
    run_sizes = doc_sizes.groupBy("origin", "run").agg(F.sum("size").alias("size"))
    run_starts = run_sizes.select("origin", "run", run_offset.alias("run_start"))
    run_window = Window.partitionBy("origin", "run").orderBy("doc")
    cumulative_size = F.sum("size").over(
        run_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    docs_with_offsets = (
        sized_docs.join(run_starts, ["origin", "run"])
        .withColumn("end", col("run_start") + cumulative_size)
        .withColumn("start", col("end") - col("size"))
        .withColumn("words", WHITESPACE_TOKENIZER.of(col("text")))
    )

    start, end = col("start"), col("end")
    spanned_blocks = sequence(
        integer_divide(start, block_words), integer_divide(end - 1, block_words)
    )
    block_start = col("block") * block_words
    segment_start = greatest(start, block_start)
    n_words = (least(end, block_start + block_words) - segment_start).cast("int")
    segment = struct(
        (segment_start - block_start).cast("int").alias("at"),
        n_words.alias("n_words"),
        "doc.doc_id",
        concat_ws(
            " ", F.slice("words", (segment_start - start + 1).cast("int"), n_words)
        ).alias("text"),
    )
    return (
        docs_with_offsets.withColumn(
            "block", explode(when(end > start, spanned_blocks))
        )
        .select("origin", "block", segment.alias("piece"))
        .repartition("origin", "block")
        .groupBy("origin", "block")
        .agg(sort_array(collect_list("piece")).alias("pieces"))
    )


def sample_slots(
    targets: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each ``slot`` of each ``shard`` a source ``block`` and the number of words to use."""
    source_size = col("source_size")
    n_blocks = col("n_blocks")
    target_words = col("wanted")
    partial_epoch_blocks = integer_divide(
        target_words % source_size + block_words - 1, block_words
    )
    quotas = materialize(
        targets.filter(source_size > 0)
        .withColumn(
            "n_blocks", integer_divide(source_size + block_words - 1, block_words)
        )
        .withColumn("wanted", F.round("target").cast("long"))
        .withColumn(
            "quota",
            integer_divide(target_words, source_size) * n_blocks + partial_epoch_blocks,
        )
    )
    draws = skew_safe_join(
        _sample_sources(quotas, shard_blocks, seed), quotas, ["origin"], ["slot"]
    )

    epoch = integer_divide(col("draw"), n_blocks)
    index = col("draw") % n_blocks
    # The partial block stays last in each epoch, so a draw's word offset follows from its index.
    n_full_blocks = integer_divide(source_size, block_words)
    key = xxhash64(lit(seed), "origin", epoch)
    block = when(
        index < n_full_blocks, permute_index(index, n_full_blocks, key)
    ).otherwise(index)
    remaining_words = (
        least(source_size, target_words - epoch * source_size) - index * block_words
    )
    return materialize(
        draws.select(
            integer_divide(col("slot"), shard_blocks).alias("shard"),
            (col("slot") % shard_blocks).cast("int").alias("slot"),
            "origin",
            epoch.cast("int").alias("epoch"),
            block.alias("block"),
            least(lit(block_words), remaining_words).cast("int").alias("n_words"),
        )
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size`` - 1.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - position, size)
        should_swap = xxhash64(key, step, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(sequence(lit(1), lit(SHUFFLE_STEPS)), index, swap_or_not)


def _sample_sources(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Assign a source to each ``slot`` of the mix, and index each source's slots by ``draw``.

    Slots are sampled independently in proportion to the quotas, so a shard's counts are
    multinomial. Where a source exceeds its quota, the few surplus slots, evenly spaced over the
    whole mix, are reassigned to sources that are under quota.
    """
    n_slots = quotas.agg(F.sum("quota")).first()[0] or 0
    slots = quotas.sparkSession.range(n_slots).toDF("slot")
    tickets = slots.withColumn(
        "ticket", pmod(xxhash64(lit(seed), "slot"), lit(n_slots))
    )
    sampled_slots = _range_join_tickets(
        tickets, quotas.select("origin", col("quota").alias("tickets")), n_slots
    )
    indexed_slots = with_running_aggregates(
        sampled_slots.select("slot", "origin", lit(1).alias("one")),
        ["origin"],
        order=["slot"],
        block=integer_divide(col("slot"), shard_blocks),
        preceding={"draw": (F.sum, "one")},
    )
    draws = materialize(
        indexed_slots.select("slot", "origin", zeroifnull("draw").alias("draw"))
    )

    count, quota, surplus, draw = map(col, ("count", "quota", "surplus", "draw"))
    quota_usage = materialize(
        quotas.select("origin", "quota")
        .join(draws.groupBy("origin").count(), "origin", "left")
        .fillna({"count": 0})
        .withColumn("surplus", greatest(count - quota, lit(0)))
        .withColumn("earlier_surplus", _exclusive_prefix_sum(surplus))
    )
    draws = skew_safe_join(draws, quota_usage, ["origin"], ["slot"])
    n_reassigned_before = integer_divide(draw * surplus, count)
    is_reassigned = integer_divide((draw + 1) * surplus, count) > n_reassigned_before
    ticket = (col("earlier_surplus") + n_reassigned_before).alias("ticket")
    deficits = quota_usage.select("origin", "count", (quota - count).alias("tickets"))
    reassigned = _range_join_tickets(
        draws.filter(is_reassigned).select("slot", ticket), deficits, n_slots
    )
    retained = draws.filter(~is_reassigned).select(
        "slot", "origin", (draw - n_reassigned_before).alias("draw")
    )
    return retained.union(reassigned.select("slot", "origin", count + col("ticket")))


def _range_join_tickets(
    tickets: DataFrame, sources: DataFrame, max_tickets: int
) -> DataFrame:
    """Range-join each ``ticket`` to a source, and replace it with its offset within that range.

    Each source covers a contiguous range of length ``tickets``. Splitting the ranges into
    equal-width bins turns this into an equi-join without a hot key.
    """
    bin_width = max_tickets // _RANGE_JOIN_BINS + 1
    range_start = col("first")
    ticket = col("ticket")
    range_end = range_start + col("tickets") - 1
    ranges = (
        sources.filter("tickets > 0")
        .withColumn("first", _exclusive_prefix_sum(col("tickets")))
        .withColumn(
            "range",
            explode(
                sequence(
                    integer_divide(range_start, bin_width),
                    integer_divide(range_end, bin_width),
                )
            ),
        )
    )
    return (
        tickets.withColumn("range", integer_divide(ticket, bin_width))
        .join(broadcast_if_small(materialize(ranges)), "range")
        .filter(ticket.between(range_start, range_end))
        .withColumn("ticket", ticket - range_start)
    )


def _exclusive_prefix_sum(value: Column) -> Column:
    """Sum ``value`` over the preceding sources. Expects a table with one row per source."""
    return F.sum(value).over(Window.orderBy("origin")) - value


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")
