"""Tests for the ordinal quality classifier."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from mansard.llm.lbfgs import minimize
from mansard.llm.ordinal import fit_ordinal_model
from mansard.session import create_local_df
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_documents_df,
    generate_words,
    make_edge_case_texts,
)

GRADES = (1, 2, 3, 5)


def generate_rated_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate (text, grade) pairs in which higher grades contain fewer spam words."""
    rng = Random(seed)
    clean_words = generate_words(Random(10), 300)
    spam_words = generate_words(Random(11), 6, "xyz")
    examples = []
    for n in range(count):
        grade_index = n % len(GRADES)
        words = rng.choices(spam_words, k=(60, 28, 8, 0)[grade_index])
        examples.append(
            (
                " ".join(words + rng.choices(clean_words, k=80 - len(words))),
                GRADES[grade_index],
            )
        )
    return examples


def make_ratings_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def training(spark):
    examples = generate_rated_texts(1, 400)
    grades = [(n, grade) for n, (_, grade) in enumerate(examples)]
    edge_cases = [(0, None), (None, 1), (10**6, 1), grades[1], (400, 1)]
    return documents(spark, [text for text, _ in examples] + [None]), make_ratings_df(
        spark, grades + edge_cases
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_ordinal_model(*training)


def test_predicts_grades_of_held_out_texts(spark, model):
    examples = generate_rated_texts(2, 200)
    predictions = collect_by_id(
        model.rate(documents(spark, [text for text, _ in examples]), min_grade=3)
    )

    errors = [
        abs(predictions[n].expected_grade - grade)
        for n, (_, grade) in enumerate(examples)
    ]
    assert np.mean(errors) < 0.1
    assert all(
        predictions[n].kept == (grade >= 3) for n, (_, grade) in enumerate(examples)
    )


def test_thresholds_increase_and_tail_probabilities_decrease(model):
    assert (
        model.grades.tolist() == list(GRADES) and (np.diff(model.thresholds) > 0).all()
    )
    tail_probabilities = model.tails(
        pa.array([text for text, _ in generate_rated_texts(3, 40)])
    )
    assert (tail_probabilities[:, 0] == 1).all() and (
        np.diff(tail_probabilities) <= 0
    ).all()


def test_rates_all_edge_case_rows_and_gives_blank_documents_lowest_grade(spark, model):
    docs = make_documents_df(
        spark, [(None, text) for text in make_edge_case_texts()] * 2
    )
    rated_df = model.rate(docs, min_grade=2)

    assert rated_df.columns == [*docs.columns, "expected_grade", "tail_probability"]
    rows = rated_df.collect()
    assert len(rows) == 2 * len(make_edge_case_texts()) and all(
        1 <= row.expected_grade <= 5 for row in rows
    )
    blank_rows = [row for row in rows if not (row.text or "").split()]
    assert {(row.expected_grade, row.tail_probability) for row in blank_rows} == {
        (1, 0)
    }
    assert not any(row.kept for row in blank_rows)


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    docs, ratings_df = training
    assert len(fit_ordinal_model(docs, ratings_df, max_rows=1).grades) == 1
    assert len(fit_ordinal_model(docs, ratings_df, max_cells=300).grades) < 3
    first_model, second_model = (
        fit_ordinal_model(docs.repartition(n), ratings_df, max_rows=100) for n in (1, 5)
    )
    assert np.array_equal(first_model.weights, second_model.weights)


def test_model_without_ratings_keeps_all_documents(spark, model):
    docs = documents(spark, ["some text"])
    prediction = (
        fit_ordinal_model(docs, make_ratings_df(spark, []))
        .rate(docs, min_grade=1)
        .first()
    )
    assert prediction.kept and prediction.expected_grade is None
    assert model.rate(documents(spark, []), min_grade=1).isEmpty()


def test_lbfgs_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(gradient)

    assert minimize(rosenbrock, np.zeros(2), 200) == pytest.approx([1, 1], abs=1e-3)
