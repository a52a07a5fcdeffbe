from random import Random

import numpy as np
import pytest

from moundline.llm.kernels import lengths_to_offsets
from moundline.llm.ordinal import fit_ordinal
from moundline.llm.toxicity import score_severity, train_severity_model
from moundline.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)

# Synthetic insults, keyed by the severity grade of texts that contain them.
INSULTS_BY_GRADE = {
    0: [""],
    1: ["grumph", "snarfle"],
    2: ["blorkish", "fwibble"],
    4: ["xaggoth", "quorx"],
}


def make_grades(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, grade int")


def generate_examples(count, seed):
    rng = Random(seed)
    grades = rng.choices(list(INSULTS_BY_GRADE), [5, 2, 2, 1], k=count)
    word_lists = (
        generate_words(rng, 40) + rng.choices(INSULTS_BY_GRADE[grade], k=2)
        for grade in grades
    )
    return [" ".join(rng.sample(words, len(words))) for words in word_lists], grades


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.5, 0.0])
    thresholds = np.array([-0.5, 0.7, 2.5])
    features = rng.random((8000, 4)) < 0.5
    ranks = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    sparse_features = np.nonzero(features)[1], lengths_to_offsets(features.sum(axis=1))
    model = fit_ordinal(*sparse_features, ranks, np.ones(8000), np.full(4, 5.0))
    assert model.weights == pytest.approx(weights, abs=0.15)
    assert model.thresholds == pytest.approx(thresholds, abs=0.15)
    assert model.probabilities(*sparse_features).sum(axis=1) == pytest.approx(1)


def test_predicts_holdout_grades_and_scores_edge_cases_as_non_toxic(spark):
    texts, grades = generate_examples(500, 1)
    labels = [*enumerate(grades), (0, grades[0]), (None, 4), (1, None), (9999, 4)]
    model = train_severity_model(
        with_conflicting_columns(make_documents(spark, texts)),
        make_grades(spark, labels),
    )
    holdout_texts, expected_grades = generate_examples(200, 2)
    holdout_texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(3, 40)} " * 5000 + "XAGGOTH, quorx!",
    ]
    expected_grades += [0] * len(EDGE_CASE_TEXTS) + [4]
    scored_df = score_severity(
        with_conflicting_columns(make_documents(spark, holdout_texts)), model
    )
    predicted_grades, severity, p_toxic = np.array(
        collect_by_doc_id(scored_df, "grade", "severity", "p_toxic")
    ).T
    assert np.mean(predicted_grades == expected_grades) > 0.95
    assert np.abs(severity - expected_grades).mean() < 0.2
    assert ((p_toxic > 0.5) == (np.array(expected_grades) > 0)).all()


def test_refines_binary_labels_into_severity_grades(spark):
    rng = Random(4)
    insults = [word for words in INSULTS_BY_GRADE.values() for word in words if word]
    insult_counts = [rng.choice([0, 0, 0, 2, 3, 5, 6]) for _ in range(400)]
    texts = [
        " ".join(generate_words(rng, 30) + rng.sample(insults, count))
        for count in insult_counts
    ]
    docs = make_documents(spark, texts)
    labels = make_grades(spark, enumerate(min(n, 1) for n in insult_counts))
    model = train_severity_model(docs, labels, max_documents=300, top_grades=2)
    severity = np.array(collect_by_doc_id(score_severity(docs, model), "severity"))
    means = [severity[np.equal(insult_counts, count)].mean() for count in (0, 2, 6)]
    assert means == pytest.approx([0, 1, 2], abs=0.15)


@pytest.mark.parametrize(("labels", "grade"), [([], 0), ([(0, 3), (1, 3)], 3)])
def test_prediction_is_constant_with_fewer_than_two_grades(spark, labels, grade):
    docs = make_documents(spark, ["some words", None])
    model = train_severity_model(docs, make_grades(spark, labels), top_grades=2)
    assert (
        collect_by_doc_id(score_severity(docs, model), "severity", "grade")
        == [(grade, grade)] * 2
    )
    assert score_severity(make_documents(spark, []), model).collect() == []


def test_severity_is_mean_grade_without_predictive_words(spark):
    docs = make_documents(spark, ["one", "two", "three", "four"])
    model = train_severity_model(
        docs, make_grades(spark, enumerate([0, 0, 0, 1])), top_grades=2
    )
    assert collect_by_doc_id(score_severity(docs, model), "severity")[
        0
    ] == pytest.approx((0.25,), abs=0.01)
