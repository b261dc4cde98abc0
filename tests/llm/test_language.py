"""Language identification. The small languages and their texts are made up for the tests."""

import re
import zlib

import numpy as np
import pytest

from labelmill.llm import language, queries
from labelmill.llm.language import (
    TrainingSettings,
    drop_rejected,
    identify_languages,
    train_language_model,
)
from tests.helpers import lookup, collect_rows, stored_rows
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
)

# The alphabets overlap so that short texts can be ambiguous.
ALPHABETS = {"aa": "abcdefghijkl", "bb": "cdefghijklmn", "cc": "abefghijmnéñ"}
SMALL_TRAINING_SETTINGS = TrainingSettings(max_passages=6000)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, random_text(n, 80, alphabet), lang)
        for n in range(200)
        for lang, alphabet in ALPHABETS.items()
    ]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, SMALL_TRAINING_SETTINGS)


def test_identifies_language_of_held_out_documents(spark, tables):
    results = collect_rows(queries.document_languages(spark, tables))
    docs = stored_rows(tables, "documents")
    texts = lookup(docs, "doc_id", "text")
    labels = lookup(docs, "doc_id", "lang")
    assert lookup(results, "doc_id", "held_out") == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in texts
    }
    assert all(
        (row["lang_pred"] == "und") != any(map(str.isalpha, texts[row["doc_id"]] or ""))
        for row in results
    )
    eval_rows = [
        row
        for row in results
        if row["held_out"] and row["lang_pred"] != "und" and labels[row["doc_id"]]
    ]
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in eval_rows])
        > 0.985
    )
    assert np.mean([row["rejected"] for row in eval_rows]) < 0.015 and all(
        0 <= row["score"] <= 1 for row in results
    )


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    rows = [
        (
            n,
            random_text(n, 30),
            "secret" if zlib.crc32(str(n).encode()) % 4 == 2 else "aa",
        )
        for n in range(40)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.lang_pred
        for row in queries.document_languages(spark, str(tmp_path)).collect()
    } == {"aa"}


def test_subwords_do_not_cross_word_boundaries():
    def get_buckets(text: str) -> list[int]:
        return sorted(language.subword_buckets(text, 1 << 18))

    assert (
        len(get_buckets("abc")) == 3 + 4 + 3 + 2
        and len(get_buckets("a")) == 4
        and get_buckets("12 ...") == []
    )
    assert get_buckets("Abc, 7 dÉ") == sorted(get_buckets("dé") + get_buckets("abc"))


def test_scores_are_calibrated_on_short_texts(model):
    cases = [
        (random_text(n, 2 + n % 8, alphabet), lang)
        for n in range(1000, 1600)
        for lang, alphabet in ALPHABETS.items()
    ]
    predictions = [(*model.judge(text), lang) for text, lang in cases]
    correct = np.array([predicted == lang for predicted, _, _, lang in predictions])
    rejected = np.array([rejected for _, _, rejected, _ in predictions])
    assert np.mean([score for _, score, _, _ in predictions]) == pytest.approx(
        correct.mean(), abs=0.05
    )
    assert rejected[correct].mean() < 0.02 < rejected[~correct].mean()


def test_rejects_unknown_script_and_does_not_truncate_long_text(spark, model):
    mixed_text = (
        random_text(1, 15_000, ALPHABETS["aa"])
        + " "
        + random_text(2, 150_000, ALPHABETS["bb"])
    )
    docs_df = documents(
        spark, [(1, random_text(3, 200, "абвгдежзиклмнопрстуф")), (2, mixed_text)]
    )
    unknown_row, long_row = sorted(identify_languages(docs_df, model).collect())
    assert (
        unknown_row.rejected
        and unknown_row.lang_pred in ALPHABETS
        and long_row.lang_pred == "bb"
    )
    assert [row.doc_id for row in drop_rejected(docs_df, model).collect()] == [2]


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled, model):
    assert len(
        language._sample_passages(labelled, TrainingSettings(max_passages=100))
    ) in range(60, 101)
    assert np.array_equal(
        train_language_model(
            labelled.repartition(3), SMALL_TRAINING_SETTINGS
        ).embeddings,
        model.embeddings,
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = language.LanguageModel.load(spark, str(tmp_path / "model"))
    assert all(
        loaded_model.judge(random_text(n, 3)) == model.judge(random_text(n, 3))
        for n in range(50)
    )


def test_handles_unlabelled_edge_case_rows_and_column_name_collisions(spark):
    docs_df = edge_case_documents(spark)
    empty_model = train_language_model(docs_df)
    assert [
        tuple(row[1:3]) for row in identify_languages(docs_df, empty_model).collect()
    ] == [("und", 0.0)] * len(EDGE_CASE_ROWS)
    filtered_df = drop_rejected(docs_df, empty_model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        text for _, text in EDGE_CASE_ROWS if text and text.strip()
    )


def test_handles_texts_without_letters_and_empty_input(spark, model):
    result_df = identify_languages(
        documents(spark, enumerate([None, "", "12 ½ Ⅷ ²!", "漢"])), model
    )
    assert [row.lang_pred == "und" for row in sorted(result_df.collect())] == [
        True,
        True,
        True,
        False,
    ]
    assert identify_languages(
        documents(spark, []), train_language_model(documents(spark, []))
    ).isEmpty()


def test_predictions_match_mean_subword_embedding_reference(spark, model):
    def hash_subword(subword: str) -> int:
        value = (ord(subword[0]) + 1) * 0x9E3779B1 % 2**32
        for char in subword[1:]:
            value = ((value ^ value >> 15) + ord(char)) * 0x9E3779B1 % 2**32
        return value >> 14

    def predict_reference(text: str) -> tuple:
        words = [
            f"\0{word}\0" for word in re.findall(r"[a-z\x80-\U0010FFFF]+", text.lower())
        ]
        ngrams = [
            word[n : n + size]
            for word in words
            for size in range(1, 5)
            for n in range(len(word) - size + 1)
        ]
        embedding = model.embeddings[
            [hash_subword(gram) for gram in ngrams if gram != "\0"]
        ].mean(axis=0, dtype=float)
        exp_logits = np.exp(embedding @ model.softmax / model.temperature)
        return model.languages[exp_logits.argmax()], pytest.approx(
            exp_logits.max() / exp_logits.sum(), abs=1e-4
        )

    texts = [random_text(n, 1 + n % 5, "efghij").title() for n in range(40)] + [
        random_text(7, 13_000, "efghij")
    ]
    predictions = sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )
    assert [(row.lang_pred, row.score) for row in predictions] == list(
        map(predict_reference, texts)
    )


@pytest.mark.parametrize("n_documents", [20, 2000])
@pytest.mark.parametrize("n_languages", [1, 4])
def test_rejects_unknown_scripts_regardless_of_training_set_size(
    spark, n_documents, n_languages
):
    alphabets = [*ALPHABETS.values(), "opqrstuvwxyz"][:n_languages]
    rows = [
        (n, random_text(n, 40, alphabets[n % n_languages]), f"l{n % n_languages}")
        for n in range(n_documents)
    ]
    trained_model = train_language_model(
        documents(spark, rows), TrainingSettings(max_passages=2000)
    )
    assert all(
        trained_model.judge(random_text(1, 100, script))[2]
        for script in ("абвгдежзиклм", "αβγδεζηθικλμ")
    )
    assert not any(
        trained_model.judge(random_text(-1, 100, alphabet))[2] for alphabet in alphabets
    )


def test_single_language_model_rejects_other_languages_in_same_script(
    spark, clean_tables
):
    english_model = train_language_model(
        queries.read_table(spark, clean_tables, "documents").filter("lang = 'en'")
    )
    docs = [
        row for row in stored_rows(clean_tables, "documents") if row["n_chars"] > 300
    ]
    text_groups = (
        [row["text"] for row in docs if (row["lang"] == "en") == is_english]
        for is_english in (True, False)
    )
    rejected = [
        [english_model.judge(text)[2] for text in texts] for texts in text_groups
    ]
    assert np.mean(rejected[0]) < 0.02 and np.mean(rejected[1]) > 0.9


def test_learns_languages_from_mostly_numeric_texts(spark):
    rows = [(n, "1234567890 " * 3000 + "two words", "en") for n in range(8)]
    rows += (
        [(n, str(n), "fr") for n in range(3000)]
        + [(0, "0" * 500 + "é", "fr")]
        + [(0, "Kopie", "de")] * 3000
    )
    trained_model = train_language_model(
        documents(spark, rows), TrainingSettings(max_passages=30)
    )
    assert trained_model.languages == ("de", "en", "fr")
