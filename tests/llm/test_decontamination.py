import re
from random import Random

import numpy as np
import pytest

from moundline.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_overlaps,
    winnow,
)
from moundline.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(texts, items):
    """Yield each text's word count, matched word positions and matched benchmark item IDs."""
    ids_by_ngram = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 10, 0) + 1 if words else 0):
            ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    lengths = {len(ngram) for ngram in ids_by_ngram}
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ids_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), sorted(matched_positions), sorted(matched_ids - {None})


def make_benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


@pytest.fixture(scope="module")
def planted():
    """Generate benchmark items and texts with excerpts on either side of the minimum match length."""
    rng = Random(7)
    items = [
        (item_id, generate_text(item_id, rng.randint(2, 40))) for item_id in range(40)
    ]
    items += [
        (40, None),
        (41, "?!"),
        (None, generate_text(90, 15)),
        (3, generate_text(91, 15)),
        items[0],
    ]
    items += [
        (42, items[1][1]),
        (43, "la " * 12),
        (44, " ".join(rng.choices("xy", k=40))),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 3000,
        " ".join(rng.choices("xy", k=3000)),
        generate_text(1, 50_000),
    ]
    for _ in range(250):
        words = []
        for _ in range(rng.randint(1, 3)):
            item_words = (rng.choice(items)[1] or "").split()
            start = rng.choice([0, 0, rng.randint(0, 20)])
            words += generate_words(rng, rng.choice([0, 1, 30]))
            words += item_words[start : start + rng.randint(8, 14)]
        texts.append(rng.choice([" ", ", ", "\n"]).join(words).title())
    return items, texts


@pytest.mark.parametrize("gram_words", [3, 7, 10])
def test_overlaps_match_brute_force_reference(spark, at_scale, planted, gram_words):
    items, texts = planted
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    benchmark_df = with_conflicting_columns(make_benchmark(spark, items))
    overlaps_df = find_overlaps(docs_df, benchmark_df, WinnowingConfig(10, gram_words))
    rows = collect_by_doc_id(overlaps_df, "n_words", "n_hit", "spans", "item_ids")
    expected = brute_force_contamination(texts, items)
    for (n_words, n_hit, spans, item_ids), expected_row in zip(
        rows, expected, strict=True
    ):
        assert (
            n_words,
            [position for span in spans for position in range(*span)],
            item_ids,
        ) == expected_row
        assert n_hit == len(expected_row[1])


def test_drops_only_contaminated_rows(spark, planted):
    items, texts = planted
    # Duplicate and null document IDs must not affect the result.
    rows = [(i % 7 or None, text) for i, text in enumerate(texts * 2)]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    cleaned_df = drop_contaminated(docs_df, make_benchmark(spark, items))
    overlaps = brute_force_contamination(texts * 2, items)
    expected = [
        row
        for row, (_, matched_positions, _) in zip(rows, overlaps, strict=True)
        if not matched_positions
    ]
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)


def test_find_overlaps_handles_empty_documents_or_benchmark(spark):
    overlaps_df = find_overlaps(
        make_documents(spark, ["two words"]), make_benchmark(spark, [])
    )
    assert [tuple(row) for row in overlaps_df.collect()] == [(0, 2, 0, [], [])]
    assert (
        find_overlaps(
            make_documents(spark, []), make_benchmark(spark, [(1, "item")])
        ).collect()
        == []
    )


def test_winnowing_selects_rightmost_minimum_of_each_window():
    hashes = np.array([5, 3, 3, 9, 8, 7, 1, 4], np.uint64)
    assert winnow(hashes, 3, np.ones(8, bool)).tolist() == [2, 5, 6]
