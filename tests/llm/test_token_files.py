"""Test token files against the tokenizer and the separator scan against a reference loop."""

import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PySparkException

from tests.comparing import rows
from tests.llm.samples import (
    make_documents_df,
    generate_prose,
    make_rows_with_edge_cases,
)
from topuplens.llm.token_files import Vocabulary, scan_token_files, token_counts


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def test_tokens_at_scanned_offsets_match_tokenizer_output(spark, vocabulary, tmp_path):
    rng = random.Random(1)
    input_rows = make_rows_with_edge_cases(
        [
            generate_prose(rng, 30),
            generate_prose(rng, 5000),
            "<|endoftext|> is only text",
        ]
    )
    counts_df = token_counts(
        make_documents_df(spark, input_rows),
        tmp_path / "a b%20",
        vocabulary,
        block_tokens=50,
    )

    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    stored = Counter()
    for row in counts_df.collect():
        token_ids = np.fromfile(tmp_path / "a b%20" / row.file, "<u2")[row.start :]
        assert token_ids[row.n_tokens] == vocabulary.end_id
        stored[row.doc_id, tuple(token_ids[: row.n_tokens])] += 1
    assert stored == Counter(
        (doc_id, tuple(encoding.encode_ordinary(text or "")))
        for doc_id, text in input_rows
    )


def test_tokenizes_long_whitespace_run_without_truncation(spark, tmp_path):
    byte_vocabulary = Vocabulary({bytes([code]): code for code in range(256)})
    text = "a" + " " * 1_200_000 + "b"
    [result] = token_counts(
        make_documents_df(spark, [(1, text)]), tmp_path, byte_vocabulary
    ).collect()
    assert result.n_tokens == len(text)


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 1), (4, 7)])
def test_scan_handles_documents_spanning_multiple_blocks(
    spark, tmp_path, id_bytes, block_tokens
):
    rng, end_id = random.Random(2), 0x0101
    lengths = {
        "a.bin": [0, 0, 6, 7, 500, 0, *rng.choices(range(9), k=20)],
        "b.bin": [3, 14],
    }
    expected = []
    for name, sizes in lengths.items():
        token_ids = []
        for ordinal, size in enumerate(sizes):
            terminated = (name, ordinal) != ("b.bin", 1)
            expected.append((name, ordinal, len(token_ids), size, terminated))
            # When adjacent, these two IDs contain the bytes of the end ID at an unaligned offset.
            token_ids += rng.choices([0x0100, 0x0001], k=size) + [end_id] * terminated
        np.array(token_ids, f"<u{id_bytes}").tofile(tmp_path / name)
    (tmp_path / "empty.bin").touch()
    assert (
        rows(scan_token_files(spark, tmp_path, end_id, id_bytes, block_tokens))
        == expected
    )


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(PySparkException, match="ends inside a token id"):
        scan_token_files(spark, tmp_path, end_id=0)


def test_rejects_non_empty_output_directory(spark, vocabulary, tmp_path):
    (tmp_path / "other.bin").touch()
    with pytest.raises(FileExistsError):
        token_counts(make_documents_df(spark, []), tmp_path, vocabulary)
