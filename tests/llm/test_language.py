from random import Random

import numpy as np
import pyarrow as pa
import pytest

from moundline.llm import gru
from moundline.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from moundline.operators.frames import create_literal_df
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    generate_words,
    with_conflicting_columns,
)

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"fore": "abc def ghi", "back": "cba fed ihg", "cyr": "да не ко мы"}


def generate_language_text(language, word_count, seed=0):
    return " ".join(generate_words(Random(seed), word_count, SYLLABLES[language]))


def make_labelled_texts(spark, rows):
    return create_literal_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(language, 30, seed), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    rows += [(None, "null"), ("123", "digits"), ("no label", None), rows[0]]
    return train_language_model(
        with_conflicting_columns(make_labelled_texts(spark, rows)), steps=80
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.Network(
        *(param.astype(float) for param in gru.init_network(3, 4, rng))
    )
    symbols = rng.integers(0, 3, (6, 5))
    labels = np.array([0, 1, 2, 0, 1])
    symbols[4:, 0] = gru.PADDING

    def compute_loss():
        true_label_probs = gru.predict_positions(network, symbols)[
            :, labels, np.arange(5)
        ]
        return -np.log(true_label_probs[symbols != gru.PADDING]).mean()

    for weights, gradient in zip(
        network, gru.compute_gradients(network, symbols, labels), strict=True
    ):
        assert gradient.any()
        for index in zip(*np.nonzero(gradient), strict=True):
            weights[index] += 1e-6
            perturbed_loss = compute_loss()
            weights[index] -= 1e-6
            assert gradient[index] == pytest.approx(
                (perturbed_loss - compute_loss()) / 1e-6, abs=1e-6
            )


def test_classifies_held_out_texts_by_byte_sequence(spark, model):
    labels = [language for language in SYLLABLES for _ in range(40)]
    texts = [
        generate_language_text(language, 3 + i % 20, 100 + i)
        for i, language in enumerate(labels)
    ]
    predictions_df = identify_language(
        with_conflicting_columns(make_documents(spark, texts)), model
    )
    predicted, scores = zip(
        *collect_by_doc_id(predictions_df, "lang_pred", "score"), strict=True
    )
    assert model.languages == ("back", "cyr", "fore")
    assert list(predicted) == labels
    assert 0.7 < min(scores) <= max(scores) <= 1


def test_probabilities_use_full_text_and_ignore_other_texts_in_batch(model):
    mixed_text = f"{generate_language_text('fore', 5000)} {generate_language_text('back', 15_000)}"
    unbatched_probs = model.probabilities(pa.array([mixed_text]))[0]
    assert unbatched_probs == pytest.approx([0.75, 0, 0.25], abs=0.05)
    assert model.probabilities(pa.array(["да", "", mixed_text, "abc"]))[
        2
    ] == pytest.approx(unbatched_probs, 1e-5)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    ambiguous_text = f"{generate_language_text('fore', 50)} {generate_language_text('back', 50)} {generate_language_text('cyr', 40)}"
    docs_df = with_conflicting_columns(
        make_documents(
            spark,
            [None, "", "12 + 30 🙂", ambiguous_text, generate_language_text("cyr", 9)],
        )
    )
    assert (
        collect_by_doc_id(identify_language(docs_df, model), "lang_pred", "score")[:3]
        == [("und", 0.0)] * 3
    )
    assert filter_by_language_score(docs_df, model).collect() == docs_df.collect()[-1:]
    assert identify_language(make_documents(spark, []), model).collect() == []


def test_training_supports_zero_or_one_language(spark):
    docs_df = make_documents(spark, ["words", "42"])
    empty_model = train_language_model(make_labelled_texts(spark, []))
    assert collect_by_doc_id(identify_language(docs_df, empty_model), "lang_pred") == [
        ("und",),
        ("und",),
    ]
    assert collect_by_doc_id(
        filter_by_language_score(docs_df, empty_model), "text"
    ) == [("words",)]
    single_language_model = train_language_model(
        make_labelled_texts(spark, [("x", "only")]), steps=2
    )
    assert collect_by_doc_id(
        identify_language(docs_df, single_language_model), "lang_pred", "score"
    ) == [("only", 1), ("und", 0)]
