import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from moundline.llm import near_duplicates
from moundline.llm.minhash import BandingConfig, Sketches, compute_table_keys
from moundline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def get_shingles(text, shingle_size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + 1)
    }
    return shingles - {()}


def meets_jaccard_threshold(left, right):
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


def brute_force_near_duplicates(texts, shingle_size):
    shingle_sets, groups = [get_shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for left, right in combinations(range(len(texts)), 2):
        if groups[left] != groups[right] and meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right]
        ):
            low, high = sorted((groups[left], groups[right]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def family(rng, num_words, num_variants, max_edits):
    """Generate variants of one text by editing earlier variants, forming near-duplicate chains."""
    variants = [generate_words(rng, num_words)]
    for _ in range(num_variants - 1):
        variant = list(rng.choice(variants))
        for _ in range(rng.randint(0, max_edits)):
            variant[rng.randrange(num_words)] = generate_words(rng, 1)[0]
        variants.append(variant)
    return [" ".join(variant) for variant in variants]


def make_mixed_corpus():
    rng = Random(5)
    texts = family(rng, 60, 150, 6) + family(rng, 12, 40, 2) + family(rng, 3000, 6, 250)
    texts += [
        text for _ in range(30) for text in family(rng, rng.randint(5, 300), 3, 12)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Été",
        "été",
        "a b c d e",
        "A  b\tc\nd e f",
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = make_mixed_corpus()
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, texts))
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(texts, 5))


def test_groups_match_brute_force_with_salted_joins_and_many_tiles(spark, at_scale):
    texts = make_mixed_corpus() + [generate_text(1, 30)] * 150
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), BandingConfig(2), tile_bytes=8_000
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(texts, 2))


def test_bucket_search_matches_brute_force_with_hubs_disabled(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_HUBS_TRIED", 0)
    texts = make_mixed_corpus()
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), BandingConfig(2), tile_bytes=8_000
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(texts, 2))


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 80) for seed in range(4))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (None, text_a),
        (3, f"{text_a} more"),
    ]
    rows += [
        (None, text_b),
        (None, text_b),
        (5, text_c),
        (5, f"{text_c} more"),
        (5, text_d),
    ]
    rows += [(6, None), (7, None), (8, "")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [
        (row[0], row[1] and row[1].removesuffix(" more"))
        for row in collect_sorted_rows(deduplicated_df)
    ]
    expected = [
        (1, text_a),
        (None, text_b),
        (5, text_c),
        (5, text_d),
        (6, None),
        (7, None),
        (8, ""),
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_half_key_collision_rate_matches_expected_probability():
    banding, collision_counts = BandingConfig(1), []
    for pair in range(300):
        words = [f"w{pair}x{i}" for i in range(100)]
        _, keys = banding.sketch(pa.array([" ".join(words[:90]), " ".join(words[10:])]))
        collision_counts.append(np.equal(*keys.to_pylist()).sum())
    probability = 0.8**4
    assert np.mean(collision_counts) == pytest.approx(32 * probability, rel=0.05)
    assert np.var(collision_counts) == pytest.approx(
        32 * probability * (1 - probability), rel=0.3
    )
    assert banding.miss_chance(0.8) < 2e-6


def test_each_half_key_pair_has_distinct_table_key():
    half_keys = np.array(
        BandingConfig().sketch(pa.array([generate_text(0, 50)]))[1].to_pylist()
    )
    assert (
        len({key for i in range(32) for key in compute_table_keys(half_keys, i)[0]})
        == 496
    )


def test_candidate_pairs_are_unique_and_have_no_false_negatives():
    # Bitmap length changes at around 128 shingles, so these texts exercise bitmap folding.
    banding, texts = BandingConfig(2), family(Random(3), 140, 40, 5)
    texts = [" ".join(text.split()[: 118 + i % 23]) for i, text in enumerate(texts)]
    sizes, keys = banding.sketch(pa.array(texts))
    parities = np.array(banding.parities(pa.array(texts)), object)
    sketches = Sketches(
        np.arange(len(texts)), sizes, np.array(keys.to_pylist()), parities
    )
    candidate_pairs = []
    for half_key in np.unique(sketches.half_keys):
        bucket = sketches.take((sketches.half_keys == half_key).any(axis=1))
        candidate_pairs += map(
            tuple, bucket.groups[banding.candidates(half_key, bucket, bucket)].T
        )
    shingle_sets = [get_shingles(text, 2) for text in texts]
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    }
    assert len(candidate_pairs) == len(set(candidate_pairs)) < 4 * len(similar_pairs)
    assert similar_pairs <= set(candidate_pairs)
