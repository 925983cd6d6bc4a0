"""Find license notices by an exact set-similarity join of text blocks with templates.

A *token* is a word bigram, so scattered words don't cause false matches. A block matches a template
if it contains a given fraction of the template's distinct tokens. The join follows PPJoin (Xiao,
Wang, Lin and Yu, 2008). With tokens sorted by ascending corpus frequency, a matching block

- has enough tokens from the templates overall (the length filter),
- shares one of the template's first few tokens (the prefix filter),
- and has enough tokens left after the first shared one (the positional filter).

Candidate pairs are verified, so the result equals a brute-force comparison of every block with
every template. Blocks are sliding windows of words with 50% overlap. Their size depends on the
template, so that any passage up to 25% longer than the template fits within one block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    least,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from topuplens.llm.documents import ddl_to_arrow_schema, map_texts
from topuplens.llm.frequencies import count_units
from topuplens.llm.license_notices import PHRASES, TEMPLATES
from topuplens.llm.words import ALPHANUMERIC_TOKENIZER, group_by_parent_index
from topuplens.workspace import materialize

MIN_CONTAINMENT = 0.9
# Templates and phrases are shipped to every task, so their total length is capped.
MAX_NOTICE_WORDS = 500_000
_MIN_STRIDE = 8
_TEMPLATE_FIELDS = "label string, stride int, needed int, wanted array<int>"
_SCAN_FIELDS = (
    "n_words long, mentions array<struct<start: long, label: string>>, "
    "blocks array<struct<start: long, stride: int, tokens: array<int>>>"
)

Notices = Sequence[tuple[str, str]]


@dataclass(frozen=True)
class _Template:
    """An indexed template: sorted token ranks (``wanted``) and minimum overlap (``needed``)."""

    label: str
    stride: int
    needed: int
    wanted: list[int]

    @property
    def prefix(self) -> list[int]:
        return self.wanted[: len(self.wanted) - self.needed + 1]


@dataclass(frozen=True)
class _Occurrences:
    """Notice words or tokens found in a batch: parallel arrays of text index, position and id."""

    owners: np.ndarray
    places: np.ndarray
    numbers: np.ndarray


def block_stride(template_length: int) -> int:
    """Return the stride in words between a template's blocks. A block is two strides long."""
    return max(_MIN_STRIDE, 2 ** math.ceil(math.log2(1.25 * template_length)))


def scan_licenses(
    docs: DataFrame,
    templates: Notices = TEMPLATES,
    phrases: Notices = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return ``doc``, ``n_words``, and the sorted arrays ``mentions`` and ``matches`` for each row.

    A mention (start, label) is an exact occurrence of a phrase's words. A match (start, end, label,
    containment) is a block with at least ``min_containment`` of a template's tokens. Words are runs
    of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, and are indexed from
    0. Null and empty texts have no words. Duplicate rows get identical results. Long texts are not
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    notices = ALPHANUMERIC_TOKENIZER.lowered(
        [text.encode() for _, text in (*templates, *phrases)]
    )
    if len(notices.flatten()) > MAX_NOTICE_WORDS:
        raise ValueError(f"all notices together may have {MAX_NOTICE_WORDS} words")
    encoded = notices.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = pa.ListArray.from_arrays(notices.offsets, encoded.indices).to_pylist()
    encoded_notices = [
        (label, ids) for (label, _), ids in zip((*templates, *phrases), word_ids)
    ]
    encoded_templates = encoded_notices[: len(templates)]
    encoded_phrases = encoded_notices[len(templates) :]
    if not all(word_ids) or any(len(ids) < 2 for _, ids in encoded_templates):
        raise ValueError("a phrase needs a word, and a template two")

    sorted_tokens = _sort_tokens_by_frequency(
        docs,
        vocabulary,
        {code for _, ids in encoded_templates for code in _encode_tokens(ids)},
    )
    token_ranks = {code: rank for rank, code in enumerate(sorted_tokens.to_pylist())}
    template_index = [
        _build_template(label, ids, token_ranks, min_containment)
        for label, ids in encoded_templates
    ]

    def scan_batch(texts: list[bytes]) -> list[pa.Array]:
        words = ALPHANUMERIC_TOKENIZER.lowered(texts)
        word_hits = _find_known_words(words, vocabulary)
        mentions = [[] for _ in texts]
        blocks = [[] for _ in texts]
        for text_index, *mention in _find_mentions(word_hits, encoded_phrases):
            mentions[text_index].append(tuple(mention))
        for text_index, *block in _find_candidate_blocks(
            _find_known_tokens(word_hits, sorted_tokens), template_index
        ):
            blocks[text_index].append(tuple(block))
        return [words.value_lengths(), mentions, blocks]

    scanned = map_texts(docs, scan_batch, _SCAN_FIELDS)
    scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))
    matches = _join_blocks(
        scanned.select("row", "n_words", inline("blocks")), template_index
    )
    return scanned.join(matches, "row", "left").select(
        "doc",
        "n_words",
        sort_array("mentions").alias("mentions"),
        coalesce("matches", array()).alias("matches"),
    )


def _sort_tokens_by_frequency(
    docs: DataFrame, vocabulary: pa.Array, token_codes: set[int]
) -> pa.Array:
    """Sort the template tokens by ascending corpus frequency.

    Other tokens cannot contribute to an overlap, so they don't need a rank.
    """
    tokens = pa.array(sorted(token_codes), pa.int64())

    def tokenize(texts: list[bytes]) -> pa.ListArray:
        token_hits = _find_known_tokens(
            _find_known_words(ALPHANUMERIC_TOKENIZER.lowered(texts), vocabulary), tokens
        )
        return group_by_parent_index(
            pa.array(token_hits.numbers), token_hits.owners, len(texts)
        )

    counts = np.zeros(len(tokens), np.int64)
    for token_id, count in count_units(docs, tokenize, "int").collect():
        counts[token_id] = count
    return tokens.take(np.argsort(counts, kind="stable"))


def _encode_tokens(word_ids: Sequence[int]) -> np.ndarray:
    """Pack each pair of consecutive word ids into one 64-bit token code."""
    word_ids = np.asarray(word_ids, np.int64)
    return word_ids[:-1] << 32 | word_ids[1:]


def _build_template(
    label: str, word_ids: list[int], token_ranks: dict[int, int], min_containment: float
) -> _Template:
    ranks = sorted({token_ranks[code] for code in _encode_tokens(word_ids)})
    min_overlap = math.ceil(round(min_containment * len(ranks), 9))
    return _Template(label, block_stride(len(word_ids)), max(min_overlap, 1), ranks)


def _find_known_words(words: pa.ListArray, vocabulary: pa.Array) -> _Occurrences:
    word_ids = pc.index_in(words.flatten(), vocabulary)
    hit_indices = np.flatnonzero(word_ids.is_valid())
    offsets = words.offsets.to_numpy()
    text_indices = np.searchsorted(offsets, hit_indices, side="right") - 1
    return _Occurrences(
        text_indices,
        hit_indices - offsets[text_indices],
        word_ids.drop_null().to_numpy(),
    )


def _find_known_tokens(word_hits: _Occurrences, tokens: pa.Array) -> _Occurrences:
    adjacent = np.flatnonzero(
        (np.diff(word_hits.places) == 1) & (np.diff(word_hits.owners) == 0)
    )
    token_ids = pc.index_in(_encode_tokens(word_hits.numbers)[adjacent], tokens)
    hit_indices = adjacent[np.flatnonzero(token_ids.is_valid())]
    return _Occurrences(
        word_hits.owners[hit_indices],
        word_hits.places[hit_indices],
        token_ids.drop_null().to_numpy(),
    )


def _find_mentions(
    word_hits: _Occurrences, phrases: list[tuple[str, list[int]]]
) -> list[tuple]:
    """Return (text index, start, label) for each exact occurrence of a phrase."""
    mentions = []
    for label, word_ids in phrases:
        starts = np.flatnonzero(word_hits.numbers == word_ids[0])
        starts = starts[starts + len(word_ids) <= len(word_hits.numbers)]
        for offset, word_id in enumerate(word_ids):
            same_text = word_hits.owners[starts + offset] == word_hits.owners[starts]
            contiguous = (
                word_hits.places[starts + offset] == word_hits.places[starts] + offset
            )
            starts = starts[
                same_text & contiguous & (word_hits.numbers[starts + offset] == word_id)
            ]
        mentions += [(word_hits.owners[i], word_hits.places[i], label) for i in starts]
    return mentions


def _find_candidate_blocks(
    token_hits: _Occurrences, template_index: list[_Template]
) -> list[tuple]:
    """Return (text index, start, stride, tokens) for blocks passing the prefix and length filters."""
    blocks = []
    position_keys = token_hits.owners << 32 | token_hits.places
    for stride in {template.stride for template in template_index}:
        templates = [
            template for template in template_index if template.stride == stride
        ]
        min_overlap = min(template.needed for template in templates)
        in_prefix = np.isin(
            token_hits.numbers,
            [rank for template in templates for rank in template.prefix],
        )
        # Blocks overlap, so a token can be in the block starting at its stride and the previous one.
        aligned_starts = (position_keys - token_hits.places % stride)[in_prefix]
        starts = np.union1d(
            aligned_starts,
            aligned_starts[token_hits.places[in_prefix] >= stride] - stride,
        )
        lows, highs = np.searchsorted(position_keys, [starts, starts + 2 * stride - 1])
        for start, low, high in np.column_stack([starts, lows, highs])[
            highs - lows >= min_overlap
        ]:
            tokens = sorted(set(token_hits.numbers[low:high].tolist()))
            if len(tokens) >= min_overlap:
                blocks.append((*divmod(start, 1 << 32), stride, tokens))
    return blocks


def _join_blocks(blocks: DataFrame, template_index: list[_Template]) -> DataFrame:
    """Join candidate blocks to templates and return ``matches`` for each ``row`` that has any."""
    table = pa.Table.from_pylist(
        [asdict(template) for template in template_index],
        ddl_to_arrow_schema(_TEMPLATE_FIELDS),
    )
    table = table.append_column("template", pa.array(np.arange(len(table))))
    templates = blocks.sparkSession.createDataFrame(table)
    template_size = size("wanted")
    min_overlap = col("needed")
    prefixes = templates.select(
        "template",
        "stride",
        "needed",
        explode(F.slice("wanted", 1, template_size - min_overlap + 1)).alias("token"),
    )
    candidates = (
        blocks.select("*", posexplode("tokens").alias("place", "token"))
        .join(broadcast(prefixes), ["stride", "token"])
        .filter(size("tokens") - col("place") >= min_overlap)
        .join(broadcast(templates.drop("stride", "needed")), "template")
    )
    shared_tokens = array_intersect("tokens", "wanted")
    # The join emits a pair once per shared prefix token. Deduplicate by keeping the first.
    is_first_shared = array_min(shared_tokens) == col("token")
    verified = candidates.filter(is_first_shared & (size(shared_tokens) >= min_overlap))
    match = struct(
        "start",
        least(col("start") + 2 * col("stride"), "n_words").alias("end"),
        "label",
        (size(shared_tokens) / template_size).alias("containment"),
    )
    return verified.groupBy("row").agg(sort_array(collect_list(match)).alias("matches"))
