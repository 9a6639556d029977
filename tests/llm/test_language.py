"""Tests for language identification on held-out documents and for classifier training on synthetic vectors."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from reviewmart.llm import queries
from reviewmart.llm.language import LanguageModel
from reviewmart.llm.softmax import Ftrl, fit_temperature
from reviewmart.llm.training import balanced_sample, class_sizes, is_held_out
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df

EXAMPLES_SCHEMA = "label long, draw long, features array<int>, values array<float>"
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def identified(spark, sample_data):
    return queries.document_languages(spark, sample_data).collect()


def test_held_out_predictions_are_accurate_and_calibrated(identified, sample_docs):
    language_by_id = {doc["doc_id"]: doc["lang"] for doc in sample_docs}
    held_out = [row for row in identified if row.held_out and row.lang_pred != "und"]
    accuracy = np.mean(
        [row.lang_pred == language_by_id[row.doc_id] for row in held_out]
    )
    assert len(identified) == len(sample_docs) and accuracy >= 0.97
    assert abs(np.mean([row.score for row in held_out]) - accuracy) < 0.05


def test_held_out_labels_do_not_leak_into_training(
    spark, sample_data, identified, tmp_path
):
    docs_df = queries.read_table(spark, sample_data, "documents").repartition(3)
    masked_lang = when(is_held_out(col("doc_id")), "xx").otherwise(col("lang"))
    docs_df.withColumns({"lang": masked_lang, "source": lit("other")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        queries.document_languages(spark, str(tmp_path)).collect(),
        identified,
        tolerance=1e-6,
    )


def test_handles_edge_cases_and_long_text_with_misleading_prefix(spark):
    examples = [
        (text * n, lang)
        for text, lang in [("abc cab ", "latin"), ("где же ", "cyrillic")]
        for n in range(9)
    ]
    model = LanguageModel.fit(
        make_df(
            spark,
            [*examples * 2, (None, "x"), ("123", "y"), ("abc", None)],
            LABELLED_SCHEMA,
        )
    )
    assert model.languages == ("cyrillic", "latin")
    texts = [*EDGE_CASE_TEXTS, "ГДЕ", "abc cab " + "где же " * 200_000, "CAB!"]
    docs_df = make_df(spark, enumerate(texts)).selectExpr("*", "'old' AS score")
    predictions = [
        row[1:]
        for row in collect_sorted_rows(
            model.identify(docs_df), "doc_id", "lang_pred", "score"
        )
    ]
    assert [language for language, _ in predictions[-3:]] == [
        "cyrillic",
        "cyrillic",
        "latin",
    ]
    for text, (language, score) in zip(texts, predictions):
        assert (
            0.5 <= score <= 1
            if any(map(str.isalpha, text or ""))
            else (language, score) == ("und", 0)
        )


def test_model_fit_on_one_document_per_language_keeps_all_of_them(spark, sample_docs):
    text_by_language = {
        doc["lang"]: doc["text"] for doc in sample_docs if len(doc["text"]) > 500
    }
    docs_df = make_df(
        spark,
        [(text, lang) for lang, text in text_by_language.items()],
        LABELLED_SCHEMA,
    )
    assert (
        LanguageModel.fit(docs_df).keep_identified(docs_df).count()
        == len(text_by_language)
        > 2
    )


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs_df = make_df(spark, [("words", None), ("123", None)], LABELLED_SCHEMA)
    model = LanguageModel.fit(docs_df)
    assert (
        collect_sorted_rows(model.identify(docs_df), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_sorted_rows(model.keep_identified(docs_df)) == [("words", None)]


def test_l1_penalty_zeroes_uninformative_features(spark):
    examples_df = make_df(
        spark,
        [(i % 2, i, [i % 2, 2 + i // 2], [1.0, 0.1]) for i in range(2400)],
        EXAMPLES_SCHEMA,
    )
    weights = Ftrl(l1=0.5, epochs=2).fit(examples_df, 1202, 2)
    assert weights[0, 0] > 1 and weights[1, 1] > 1 and not weights[2:].any()


def test_temperature_scaling_calibrates_confidence_to_accuracy(spark):
    examples_df = make_df(
        spark, [(int(i % 5 == 0), i, [0], [1.0]) for i in range(1000)], EXAMPLES_SCHEMA
    )
    temperature = fit_temperature(examples_df, np.array([[6.0, 0.0]], np.float32))
    assert 1 / (1 + np.exp(-6 / temperature)) == pytest.approx(0.8, abs=0.01)


def test_balanced_sample_caps_class_size_and_keeps_all_minority_rows(spark):
    columns = [
        "IF(id < 30, 'rare', 'common') AS label",
        "IF(id % 3 = 1 AND id > 30, 99, id) AS key",
    ]
    df = spark.range(50_000).selectExpr(*columns)
    sample_sizes = class_sizes(balanced_sample(df, class_sizes(df), "key", 500))
    assert sample_sizes["rare"] == 30 and 400 < sample_sizes["common"] <= 500
