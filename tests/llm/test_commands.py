"""Test round trips through the file CLI commands and resuming an interrupted pipeline."""

import json
from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import rows
from tests.llm.samples import make_documents_df, table
from topuplens.llm import warc
from topuplens.llm.__main__ import main


def command(*args):
    main([str(arg) for arg in args])


@pytest.fixture
def data(spark, tmp_path):
    docs = make_documents_df(spark, [(1, "abab"), (2, None), (3, "aabbb")])
    docs.write.parquet(str(tmp_path / "data" / "documents.parquet"))
    return str(tmp_path / "data")


def test_tokenize_and_scan_round_trip_with_custom_vocabulary(spark, data, tmp_path):
    ranks_file, tokens_dir, index_dir, counts_dir = (
        tmp_path / name for name in ("r", "t", "p", "c")
    )
    # The tokens a, b and ab, base64-encoded.
    ranks_file.write_text("YQ== 0\nYg== 1\nYWI= 2\n")
    command(
        "tokenize",
        "--data",
        data,
        "--tokens",
        tokens_dir,
        "--ranks",
        ranks_file,
        "--output",
        index_dir,
    )
    command(
        "scan_tokens", "--tokens", tokens_dir, "--end-id", 3, "--output", counts_dir
    )
    index_df, counts_df = (
        spark.read.parquet(str(path)) for path in (index_dir, counts_dir)
    )
    joined_df = index_df.join(counts_df, ["file", "ordinal"])
    assert rows(joined_df.select("doc_id", "n_tokens")) == [(1, 2), (2, 0), (3, 4)]


def test_deduplicated_archives_restore_all_pages(spark, tmp_path, capsys):
    input_dir, deduped_dir, restored_dir = (
        tmp_path / name for name in ("old", "new", "restored")
    )
    pages = [(1, None, "long"), (2, None, "long"), (3, None, "x"), (4, None, "x")]
    warc.write_archives(
        table(spark, "page_id long, url string, html string", pages), input_dir
    )
    command(
        "deduplicate_archives",
        "--archives",
        input_dir,
        "--output",
        deduped_dir,
        "--min-payload-bytes",
        2,
    )
    assert capsys.readouterr().out == "1 new revisits\n"
    command("read_archives", "--archives", deduped_dir, "--output", restored_dir)
    restored_df = spark.read.parquet(str(restored_dir)).select("page_id", "payload")
    assert rows(restored_df) == [(page_id, html.encode()) for page_id, _, html in pages]


def test_pipeline_resumes_from_failed_stage(spark, data, tmp_path, monkeypatch):
    calls = Counter()

    def first_stage(spark, docs, sf_dir):
        calls["first"] += 1
        return docs.filter("text is not null")

    def second_stage(spark, docs, sf_dir):
        calls["second"] += 1
        return docs.filter(
            "doc_id > 1" if calls["second"] > 1 else "raise_error(text) is null"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    stages_dir = tmp_path / "stages"
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run_stages(spark, data, stages_dir)
    for _ in range(2):
        assert rows(
            corpus_pipeline.run_stages(spark, data, stages_dir).select("doc_id")
        ) == [(3,)]
    assert calls == {"first": 1, "second": 2}
    assert [
        json.loads((stages_dir / f"{name}.json").read_text())["rows"] for name in calls
    ] == [2, 1]

    make_documents_df(spark, [(4, "a")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.run_stages(spark, str(tmp_path), stages_dir)
