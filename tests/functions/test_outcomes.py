from pyspark.sql.functions import expr

from moundline.functions.outcomes import (
    OUTCOMES,
    register_sql_functions,
    standardize_outcome,
)
from tests.support.spark import evaluate_on_texts


def test_known_labels_are_mapped_and_others_pass_through(spark):
    passthrough = ["foul tip", "Ball ", "Automatic Ball", None, *OUTCOMES]
    labels = ["Foul Tip", "Foul Bunt", "In play, run(s)", "Pitchout", *passthrough]
    expected = ["swinging_strike", "foul", "hit_into_play", "ball", *passthrough]
    assert (
        evaluate_on_texts(spark, lambda _: standardize_outcome("text"), labels)
        == expected
    )


def test_sql_function_applies_same_mapping(spark):
    register_sql_functions(spark)
    results = evaluate_on_texts(
        spark, lambda _: expr("standardize_description(text)"), ["Foul", "?", None]
    )
    assert results == ["foul", "?", None]
