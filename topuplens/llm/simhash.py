"""Detect near-duplicate documents with SimHash (Charikar, 2002) and a binary trie join."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, lit, struct
from xxhash import xxh64_intdigest

from topuplens.llm.components import connected_components
from topuplens.llm.documents import doc_key, drop_documents, map_texts
from topuplens.llm.hamming_trie import find_hamming_edges
from topuplens.operators.scaling import broadcast_if_small, skew_safe_join
from topuplens.workspace import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42
# The largest batch whose per-bit counts fit in a 16-bit counter.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc`` and ``fingerprint``, the bitwise majority of its shingle hashes.

    Shingles are space-joined word n-grams, duplicates included, with A to Z lowercased. A shorter
    text forms a single shingle. Null and blank texts have fingerprint 0, and tied bits are 0.
    """

    def fingerprint_batch(texts: list[bytes]) -> list[np.ndarray]:
        packed = b"".join(_compute_simhash(text, shingle_words) for text in texts)
        return [np.frombuffer(packed, np.int64)]

    return map_texts(docs, fingerprint_batch, "fingerprint long")


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint``, and its cluster's ``keeper`` and ``class_size``.

    Documents are linked if their fingerprints (see :func:`compute_fingerprints`) differ in at most
    ``max_distance`` bits, and clusters are the connected components. ``keeper`` is the cluster's
    representative: the ``doc`` with the smallest id, nulls last. Texts without words are linked
    like any others. Duplicate rows each count towards the size. Long texts are not truncated.
    Other columns are ignored, and empty input returns no rows.

    Fingerprints are deduplicated before the similarity join, so exact duplicates don't slow it.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = struct(isnull("doc.doc_id").alias("unnamed"), "doc")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        )
    )
    edges = find_hamming_edges(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    clustered = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter("n > 1 or component is not null")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    clusters = clustered.groupBy("component").agg(
        F.min("first").doc.alias("keeper"), F.sum("n").alias("class_size")
    )
    membership = skew_safe_join(
        clustered, materialize(clusters), ["component"], ["fingerprint"]
    )
    membership = materialize(membership.select("fingerprint", "keeper", "class_size"))
    return skew_safe_join(fingerprints, membership, ["fingerprint"], ["doc"]).select(
        "doc",
        "fingerprint",
        coalesce("keeper", "doc").alias("keeper"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return one unchanged row of ``docs`` for each cluster from :func:`cluster_near_duplicates`.

    If several rows share the representative's id and text, an arbitrary one is kept.
    """
    clustered = cluster_near_duplicates(docs, shingle_words, max_distance).filter(
        "class_size > 1"
    )
    doc_counts = clustered.groupBy("doc", "keeper").count()
    duplicates = materialize(doc_counts.filter("doc != keeper or count > 1"))
    unique_docs = drop_documents(docs, duplicates)
    duplicated_representatives = duplicates.filter("doc = keeper").select("doc")
    if not duplicated_representatives.count():
        return unique_docs
    representative_rows = (
        docs.select(doc_key(docs), struct("*").alias("row"))
        .join(broadcast_if_small(duplicated_representatives), "doc", "left_semi")
        .dropDuplicates(["doc"])
    )
    return unique_docs.union(representative_rows.select("row.*"))


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
