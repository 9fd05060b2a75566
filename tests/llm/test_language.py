"""Tests for language identification: training, prediction and rejection of unknown languages."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispense_recon.llm.language import fit_language_model, identify_languages
from dispense_recon.llm.queries import document_languages
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    table,
    with_conflicting_columns,
)

# Synthetic languages, one of which is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", "ka ki ku ta ti na ni ma".split()),
    ("bb", "sho rel por que ez dro gel".split()),
    ("bb", "шо рел пор ке ез дро гел".split()),
]
EXAMPLES_SCHEMA = "lang string, text string"


def generate_text(rng: random.Random, syllables: list[str], num_words: int) -> str:
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(9)
    rows = [
        (lang, generate_text(rng, syllables, rng.randint(3, 80)))
        for lang, syllables in LANGUAGE_SYLLABLES * 100
    ]
    rows += [
        (None, "kaki"),
        ("aa", None),
        ("cc", "12 + 3"),
        ("cc", ""),
        *[rows[0]] * 150,
    ]
    return with_conflicting_columns(table(spark, EXAMPLES_SCHEMA, rows))


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, max_examples=60)


def test_each_script_of_a_language_has_a_nearby_centroid(spark, model):
    rng = random.Random(10)
    rows = [
        (n, generate_text(rng, LANGUAGE_SYLLABLES[n % 3][1], 60).upper())
        for n in range(30)
    ]
    predictions = to_sorted_rows(identify_languages(documents(spark, rows), model))
    assert model.languages == ("aa", "bb")
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)
    assert [row[4] for row in predictions] == [
        LANGUAGE_SYLLABLES[n % 3][0] for n in range(30)
    ]
    assert all(0.9 < score <= 1 for _, _, score, _, _ in predictions)


def test_cosine_scores_match_unhashed_tfidf_reference(spark):
    train_rows = [
        ("aa", "kaki ku"),
        ("aa", "Taki, tiku!"),
        ("bb", "sho rel ka"),
        ("bb", "por rel"),
    ]
    test_texts = ["KUKA 7 rel", "relpor", "tiki xyz"]

    def count_ngrams(text: str) -> Counter:
        letters = "".join(char if char.isalpha() else " " for char in text.lower())
        padded = f" {' '.join(letters.split())} "
        return Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )

    vocabulary = sorted(
        {
            ngram
            for text in [*test_texts, *(row[1] for row in train_rows)]
            for ngram in count_ngrams(text)
        }
    )
    doc_freqs = np.array(
        [
            sum(ngram in count_ngrams(text) for _, text in train_rows)
            for ngram in vocabulary
        ]
    )

    def compute_unit_vector(*texts: str) -> np.ndarray:
        counts = np.array(
            [[count_ngrams(text)[ngram] for ngram in vocabulary] for text in texts]
        )
        weights = (
            (counts > 0)
            * (1 + np.log(counts.clip(1)))
            * (1 + np.log(5 / (1 + doc_freqs)))
        )
        summed = (weights / np.linalg.norm(weights, axis=1, keepdims=True)).sum(axis=0)
        return summed / np.linalg.norm(summed)

    centroids = {
        train_rows[i][0]: compute_unit_vector(train_rows[i][1], train_rows[i + 1][1])
        for i in (0, 2)
    }
    model = fit_language_model(table(spark, EXAMPLES_SCHEMA, train_rows), centroids=1)
    for row in identify_languages(
        documents(spark, enumerate(test_texts)), model
    ).collect():
        cosine, lang = max(
            (compute_unit_vector(test_texts[row.doc_id]) @ centroid, label)
            for label, centroid in centroids.items()
        )
        assert (row.nearest_lang, row.score) == (lang, pytest.approx(cosine, abs=1e-4))


def test_rejects_unknown_language_and_accepts_short_text_in_known_language(
    spark, model
):
    rows = [
        (1, "the quick brown fox jumps over a lazy dog and runs away from it"),
        (2, "kita"),
    ]
    predictions = (
        identify_languages(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert predictions[0].nearest_lang in model.languages
    assert [(row.rejected, row.language) for row in predictions] == [
        (True, "und"),
        (False, "aa"),
    ]


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(11)
    text = "sho " * 5000 + generate_text(rng, LANGUAGE_SYLLABLES[0][1], 200_000)
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().language
        == "aa"
    )


def test_only_texts_without_letters_have_no_nearest_language(spark, model):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "12 ½ \U0001f9e4 _"), (2, "漢")]
    predictions_df = identify_languages(documents(spark, rows), model)
    assert predictions_df.where("score BETWEEN 0 AND 1").count() == len(rows)
    assert to_sorted_rows(
        predictions_df.where("nearest_lang = 'und'"), "doc_id", "score"
    ) == [(doc_id, 0.0) for doc_id in (None, 1, 1000, 1001, 1002)]


def test_model_is_independent_of_partitioning(examples, model):
    refitted_model = fit_language_model(examples.repartition(7), max_examples=60)
    assert np.array_equal(refitted_model.centroids, model.centroids)
    assert np.allclose(refitted_model.radii, model.radii, atol=1e-5)


def test_empty_training_set_labels_all_texts_undetermined(spark):
    model = fit_language_model(table(spark, EXAMPLES_SCHEMA, []))
    predictions_df = identify_languages(documents(spark, [(1, "kaki")]), model)
    assert to_sorted_rows(predictions_df) == [(1, "und", 0.0, True, "und")]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_sample, tmp_path
):
    docs_df = spark.read.parquet(f"{medium_sample}/documents.parquet")
    true_labels = dict(to_sorted_rows(docs_df, "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    predictions = to_sorted_rows(
        document_languages(spark, medium_sample), "doc_id", "held_out", "lang_pred"
    )
    assert [
        doc_id for doc_id, is_held_out, _ in predictions if is_held_out
    ] == held_out_ids
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, is_held_out, lang in predictions
                if is_held_out
            ]
        )
        > 0.97
    )

    corrupted_lang = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    docs_df.withColumn("lang", corrupted_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rerun_df = document_languages(spark, str(tmp_path))
    assert to_sorted_rows(rerun_df, "doc_id", "held_out", "lang_pred") == predictions
