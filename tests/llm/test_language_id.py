import random

import pytest

from tests.llm.corpus import SYLLABLES, create_documents_df, generate_words
from tests.support import plan_of, collect_sorted_rows
from tripwell.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)

# Synthetic languages. The last one is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", SYLLABLES),
    ("bb", ("sch", "ei", "ün", "ge", "lich", "ta", "au", "ren", "pf")),
    ("cc", ("qui", "eau", "é", "ol", "pa", "oux", "mi", "ç")),
    ("cc", ("жи", "ко", "ра", "нов", "ду", "ст", "я")),
]


def generate_labelled_rows(seed, num_rows):
    rng = random.Random(seed)
    return [
        (
            doc_id,
            " ".join(generate_words(rng, rng.randint(8, 100), syllables)),
            language,
        )
        for doc_id, (language, syllables) in enumerate(
            rng.choices(LANGUAGE_SYLLABLES, k=num_rows)
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_rows(0, 800),
        (1, None, "aa"),
        (2, "123", "zz"),
        (None, "unlabelled", None),
    ]
    return fit_language_model(
        create_documents_df(spark, rows, "lang"), sample_per_language=100
    )


def test_unseen_texts_are_classified_correctly_and_not_rejected(spark, model):
    rows = generate_labelled_rows(1, 200)
    predictions_df = identify_languages(
        create_documents_df(spark, [row[:2] for row in rows]), model
    )
    predicted = sorted(
        collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "rejected")
    )
    assert predicted == [(doc_id, language, False) for doc_id, _, language in rows]


def test_each_language_has_multiple_centroids(model):
    assert set(model.languages) == {"aa", "bb", "cc"}
    assert all(
        2 <= model.languages.count(language) <= 4 for language in model.languages
    )


def test_texts_far_from_every_centroid_are_dropped(spark, model):
    rng = random.Random(2)
    rows = [
        (1, " ".join(generate_words(rng, 80, ("λο", "γα", "θε", "ος")))),
        (2, " ".join(generate_words(rng, 80, "abcdefghijklmnopqrstuvwxyz"))),
        (3, None),
        (4, " ".join(generate_words(rng, 200_000)).upper()),
        (5, "Tasterwen"),
    ]
    docs = create_documents_df(spark, rows)
    filtered_df = drop_unidentified(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(4,), (5,)]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (2, ""), (3, "12 ½ € 😀"), (None, "漢"), (None, "漢")]
    *non_alphabetic_rows, first, second = collect_sorted_rows(
        identify_languages(create_documents_df(spark, rows), model)
    )
    assert non_alphabetic_rows == [(doc_id, "und", 0.0, True) for doc_id in (1, 2, 3)]
    assert first == second and first[1] in model.languages


def test_model_without_training_data_rejects_only_texts_without_letters(spark):
    model = fit_language_model(create_documents_df(spark, [], "lang"))
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "word"), (2, "?")]), model
    )
    assert collect_sorted_rows(predictions_df) == [
        (1, "und", 0.0, False),
        (2, "und", 0.0, True),
    ]


def test_prediction_runs_in_single_pass_without_shuffle(spark, model, sample_archive):
    docs = spark.read.parquet(f"{sample_archive}/documents.parquet")
    for plan in map(
        plan_of, (identify_languages(docs, model), drop_unidentified(docs, model))
    ):
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rare_language_quotation_does_not_override_majority_language(spark):
    rng = random.Random(3)
    common, rare = LANGUAGE_SYLLABLES[:2]
    doc_languages = enumerate([common] * 500 + [rare] * 20)
    rows = [
        (doc_id, " ".join(generate_words(rng, 100, syllables)), language)
        for doc_id, (language, syllables) in doc_languages
    ]
    model = fit_language_model(create_documents_df(spark, rows, "lang"))
    mixed_text = " ".join(
        generate_words(rng, 120, common[1]) + generate_words(rng, 40, rare[1])
    )
    assert (
        identify_languages(create_documents_df(spark, [(1, mixed_text)]), model)
        .first()
        .lang_pred
        == "aa"
    )


def test_near_duplicates_in_training_data_do_not_cause_false_rejections(spark):
    rng = random.Random(4)
    template = " ".join(generate_words(rng, 8))[:40]
    clean_rows = [
        (doc_id, " ".join(generate_words(rng, rng.randint(4, 30))), "aa")
        for doc_id in range(300)
    ]
    near_duplicates = [
        (doc_id, f"{template} {doc_id}", "aa") for doc_id in range(300, 3000)
    ]
    model = fit_language_model(
        create_documents_df(spark, clean_rows + near_duplicates, "lang")
    )
    assert drop_unidentified(
        create_documents_df(spark, clean_rows, "lang"), model
    ).count() == len(clean_rows)


def test_exact_duplicates_do_not_dominate_language_sample(spark):
    rows = generate_labelled_rows(5, 200)
    duplicate_row = next(row for row in rows if row[2] == "bb")
    docs = create_documents_df(spark, rows + [duplicate_row] * 5000, "lang")
    assert fit_language_model(docs, sample_per_language=20).languages.count("bb") == 4
