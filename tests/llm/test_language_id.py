"""Test the string kernel against n-gram sets, and predictions on synthetic languages."""

import random

import pytest

from tests.llm.samples import make_documents_df, generate_prose
from topuplens.llm import language_id

SYLLABLES = {"aa": "ta ne ri mo su", "bb": "sch ung ei ta ber", "cc": "ра но ви же ка"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (None, generate_prose(rng, rng.randrange(5, 200), SYLLABLES[lang]), lang)
        for lang in ["aa"] * 200 + ["bb", "cc"] * 20
    ]
    rows += [rows[0]] * 50 + [
        (1, None, "no-text"),
        (2, "12 34", "no-letter"),
        (3, "tane", None),
    ]
    return language_id.fit_language_model(
        make_documents_df(spark, rows), 30, landmarks=24
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["Banana bandana", "BANDAGE é", "É"]
    padded = [f" {text.lower()} " for text in texts]
    ngrams = [
        {t[i : i + n] for n in (1, 2, 3, 4) for i in range(len(t))} for t in padded
    ]
    presence = language_id.build_presence_matrix([text.encode() for text in texts])
    assert (presence @ presence.T).tolist() == [
        [len(a & b) for b in ngrams] for a in ngrams
    ]


def test_identifies_unseen_texts_regardless_of_length_or_label(spark, model):
    rng = random.Random(2)
    cases = [(lang, size) for lang in SYLLABLES for size in (6, 80, 100_000)]
    rows = [
        (n, generate_prose(rng, size, SYLLABLES[lang]), "bb")
        for n, (lang, size) in enumerate(cases)
    ]
    predictions = sorted(
        language_id.identify_languages(make_documents_df(spark, rows), model).collect()
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in cases]
    assert all(0.6 < row.score <= 1 for row in predictions)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " 12 ?! 😀 ²", "0 " * 50_000 + "рано"]
    docs = make_documents_df(spark, enumerate(texts))
    predictions = sorted(language_id.identify_languages(docs, model).collect())
    assert [row[1:] for row in predictions[:3]] == [("und", 0.0)] * 3
    assert predictions[3].lang_pred == "cc"


def test_filter_keeps_target_language_rows_unchanged(spark, model):
    expected_rows = [(None, "Рано виже кара."), (1, "Кано жера."), (1, "Кано жера.")]
    docs = make_documents_df(
        spark, [*expected_rows, (1, "Tane rimo suta."), (None, None)]
    )
    filtered_df = language_id.keep_languages(docs, model, ["cc", "und"])
    assert filtered_df.collect() == make_documents_df(spark, expected_rows).collect()


def test_mixed_language_text_is_kept_only_if_target_languages_reach_min_score(
    spark, model
):
    rng = random.Random(4)
    docs = make_documents_df(
        spark,
        [
            (
                1,
                " ".join(
                    generate_prose(rng, 60, syllables)
                    for syllables in SYLLABLES.values()
                ),
            )
        ],
    )
    [prediction] = language_id.identify_languages(docs, model).collect()
    assert prediction.score < language_id.MIN_SCORE
    assert language_id.keep_languages(docs, model).count() == 1
    assert language_id.keep_languages(docs, model, min_score=0.9).count() == 1
    assert (
        language_id.keep_languages(
            docs, model, [prediction.lang_pred], min_score=0.9
        ).count()
        == 0
    )


def test_rejects_unknown_scripts(spark, model):
    rng = random.Random(3)
    texts = [generate_prose(rng, 200, "κα λο με σι")]
    texts.append("".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(100_000)))
    docs = make_documents_df(spark, enumerate(texts))
    assert language_id.keep_languages(docs, model).collect() == []


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs = make_documents_df(spark, [(1, "Tane rimo."), (2, "12")])
    model = language_id.fit_language_model(docs)
    predictions = language_id.identify_languages(docs, model).collect()
    assert [row[1:] for row in predictions] == [("und", 0.0)] * 2
    assert [
        row.doc_id for row in language_id.keep_languages(docs, model).collect()
    ] == [1]
