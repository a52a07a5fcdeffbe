import re
from collections import defaultdict
from hashlib import sha256
from itertools import permutations
from random import Random

import pytest

from moundline.llm import alike_lines
from moundline.llm.line_templates import (
    TemplateTreeConfig,
    drop_template_lines,
    report_template_lines,
)
from moundline.llm.shared_passages import find_redundant_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.spark import get_physical_plan, settings, measure_shuffle_bytes


def brute_force_clean_texts(texts, config):
    """Compute the expected cleaned texts by building the full template tree in memory."""
    leaves = defaultdict(lambda: defaultdict(set))
    docs_by_line = defaultdict(set)
    for text in set(texts) - {None}:
        for line in text.split("\n"):
            if raw_tokens := re.findall(r"\S+", line, re.ASCII):
                tokens = tuple(
                    "<*>" if re.search("[0-9]", token) else token
                    for token in raw_tokens
                )
                words = frozenset(
                    word for word in enumerate(tokens) if word[1] != "<*>"
                )
                parsed_line = line, tuple(raw_tokens), words, len(tokens)
                leaves[len(tokens), tokens[: config.leading_tokens]][parsed_line].add(
                    text
                )
    for lines in leaves.values():
        for line, raw_tokens, words, token_count in lines:
            for (_, other_raw_tokens, other_words, _), docs in lines.items():
                shared_count = len(words & other_words)
                fixed_count = (
                    token_count - max(len(words), len(other_words)) + shared_count
                )
                if raw_tokens == other_raw_tokens or (
                    fixed_count >= config.similarity * token_count
                    and 2 * shared_count >= token_count
                ):
                    docs_by_line[line] |= docs
    boilerplate_lines = {
        line for line, docs in docs_by_line.items() if len(docs) >= config.min_documents
    }
    duplicate_lines = brute_force_duplicate_lines(texts, config)

    def should_keep(line, text):
        return (
            line not in boilerplate_lines
            and (text, tokens_of(line)) not in duplicate_lines
        )

    return [
        t and "\n".join(line for line in t.split("\n") if should_keep(line, t))
        for t in texts
    ]


def tokens_of(text):
    return tuple(text.encode().split())


def are_near_duplicates(*texts):
    token_lists = ([token.lower() for token in tokens_of(text)] for text in texts)
    left_shingles, right_shingles = (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in token_lists
    )
    return 100 * len(left_shingles & right_shingles) >= 80 * len(
        left_shingles | right_shingles
    )


def brute_force_duplicate_lines(texts, config):
    """Return (text, line tokens) pairs for long lines dropped because another document keeps them."""
    docs_by_line = defaultdict(set)
    duplicate_lines = set()
    for text in set(texts) - {None}:
        for tokens in map(tokens_of, text.split("\n")):
            docs_by_line[tokens].add(text)
    for tokens, docs in docs_by_line.items():
        if len(tokens) > config.passage_tokens and len(docs) < config.min_documents:
            near_duplicates = {
                left
                for left, right in permutations(docs, 2)
                if are_near_duplicates(left, right)
            }
            docs_keeping_line = near_duplicates or {
                min(docs, key=lambda text: sha256(text.encode()).digest())
            }
            duplicate_lines |= {(text, tokens) for text in docs - docs_keeping_line}
    return duplicate_lines


def test_masks_variable_fields_in_templates_and_preserves_prose(spark):
    # The names and dates are synthetic.
    names = "Ada Ben Cyd Dov Eli Fay".split()
    bodies = [
        f"Posted by {generate_text(i, 5)}\n\n  {generate_text(i + 9, 30)}\r"
        for i in range(6)
    ]
    texts = [
        f"Posted by {name} on 2021-03-0{i} in News\n{body}\n"
        f"Page {i}  of 12\nAll\trights reserved."
        for i, (name, body) in enumerate(zip(names, bodies, strict=True))
    ]
    report_df = report_template_lines(
        with_conflicting_columns(make_documents(spark, texts))
    )
    templates = [
        "Posted by <*> on <*> in News",
        "Page <*> of <*>",
        "All rights reserved.",
    ]
    expected = [(body, 6, 3, templates) for body in bodies]
    assert (
        collect_by_doc_id(report_df, "text", "n_lines", "n_dropped", "templates")
        == expected
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report_df))


@pytest.mark.parametrize("search", [{}, {"_SMALL_LEAF_FORMS": 0, "_HUBS": 1}])
def test_cleaned_texts_match_brute_force_reference(
    spark, at_scale, monkeypatch, search
):
    for setting, value in search.items():
        monkeypatch.setattr(alike_lines, setting, value)
    rng = Random(11)
    patterns = [
        generate_words(rng, rng.choice([1, 3, 8, 16, 17, 50])) for _ in range(25)
    ]

    def generate_line():
        tokens = list(
            rng.choice(
                [*patterns, generate_words(rng, 4, "a"), generate_words(rng, 12), []]
            )
        )
        for _ in range(rng.choice([0, 0, 1, 2, 6]) if tokens else 0):
            tokens[rng.randrange(len(tokens))] = rng.choice(
                [*generate_words(rng, 1), "v2", "77"]
            )
        return rng.choice([" ", " ", "  ", "\t"]).join(tokens)

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 6))) for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *texts[:10],
        f"{' '.join(patterns[0])}\n" * 5000,
        generate_text(1, 50_000),
    ]
    config = TemplateTreeConfig(min_documents=3)
    rows = collect_by_doc_id(
        report_template_lines(make_documents(spark, texts), config), "text"
    )
    assert [text for (text,) in rows] == brute_force_clean_texts(texts, config) != texts


def test_preserves_exact_duplicates_and_drops_only_documents_emptied_by_cleaning(spark):
    duplicates = [(1, "a copied text\nof two lines")] * 9
    rows = [(None, f"Share this\n{generate_text(i, 9)}") for i in range(5)]
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [*duplicates, *rows, (2, "Share this\n"), (3, ""), (4, None)]
        )
    )
    cleaned_df = drop_template_lines(docs_df)
    expected = [
        *duplicates,
        *((None, generate_text(i, 9)) for i in range(5)),
        (3, ""),
        (4, None),
    ]
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)


def test_long_document_is_not_resplit_for_each_line(spark):
    long_text = "\n".join(["a line that only this text has"] * 60_000)
    docs_df = make_documents(
        spark, [f"Share this\n{text}" for text in (long_text, "a", "b", "c", "d")]
    )
    assert collect_by_doc_id(drop_template_lines(docs_df), "text") == [
        (long_text,),
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_empty_input_yields_empty_report(spark):
    assert report_template_lines(make_documents(spark, [])).collect() == []


def name(number):
    """Encode a number as a unique alphabetic word."""
    return "".join(chr(ord("a") + int(digit)) for digit in str(number)).title()


def count_dropped_lines(spark, lines):
    """Put each line in its own document and return the dropped line count per document."""
    texts = [f"{line}\n{name(i)}" for i, line in enumerate(lines)]
    return [
        n
        for (n,) in collect_by_doc_id(
            report_template_lines(make_documents(spark, texts)), "n_dropped"
        )
    ]


def test_detects_rare_template_in_leaf_dominated_by_another(spark):
    # The bylines are synthetic.
    timestamped_lines = [f"Posted by admin at {i}:00 under Sports" for i in range(500)]
    rare_lines = [f"Posted by {name(i)} from our Paris desk" for i in range(5)]
    common_lines = [f"Posted by {name(i % 200)} in the main forum" for i in range(5000)]
    below_threshold_lines = [f"Posted by {name(i)} as a guest writer" for i in range(4)]
    counts = count_dropped_lines(
        spark, [*timestamped_lines, *rare_lines, *common_lines, *below_threshold_lines]
    )
    assert (sum(counts[:505]), sum(counts[505:-4]), sum(counts[-4:])) == (505, 5000, 0)


def test_detects_many_templates_sharing_leaf_and_variable_tokens(spark, at_scale):
    lines = [
        f"Sent by {name(i % 7)} {name(i % 11)} {generate_text(i // 5, 6)}"
        for i in range(60 * 5)
    ]
    assert sum(count_dropped_lines(spark, lines)) == 300


def test_drops_numeric_lines_only_when_values_repeat(spark):
    lines = [f"{i} {i + 1} {i + 2} kg" for i in range(6)] + ["9 9 9 kg"] * 5
    assert count_dropped_lines(spark, lines) == [0] * 6 + [1] * 5


@pytest.mark.parametrize(
    ("length", "varying", "expected"),
    [
        (17, [3, 8, 13], 1000),
        (60, [5, 17, 29, 41, 53], 1000),
        (60, range(6, 60, 3), 1000),
        (60, range(41, 60), 0),
    ],
)
def test_long_lines_are_compared_token_by_token(spark, length, varying, expected):
    def fill_template(word):
        tokens = enumerate(generate_text(1, length).split())
        return " ".join(
            word if position in varying else token for position, token in tokens
        )

    docs_df = make_documents(spark, [fill_template(name(i)) for i in range(1000)])
    matched_templates = [
        template
        for (templates,) in collect_by_doc_id(
            report_template_lines(docs_df), "templates"
        )
        for template in templates
    ]
    assert len(matched_templates) == expected
    assert set(matched_templates) <= {fill_template("<*>")}


def test_infrequent_shared_passage_is_kept_in_one_document_or_near_duplicates(spark):
    def make_group(seed, shared_line_words, doc_count):
        return [
            f"{generate_text(seed + i, 40)}\n{generate_text(seed + 9, shared_line_words)}"
            for i in range(doc_count)
        ]

    def add_near_duplicate(texts):
        return [*texts, f"Updated {texts[0]}"]

    groups = [
        make_group(0, 51, 2),
        make_group(10, 51, 4),
        make_group(20, 51, 5),
        make_group(30, 50, 4),
    ]
    groups += [make_group(40, 51, 1) * 3, add_near_duplicate(make_group(50, 51, 2))]
    texts = [text for group in groups for text in group]
    rows = collect_by_doc_id(
        report_template_lines(make_documents(spark, texts)), "text", "templates"
    )
    templates_per_doc = iter(templates for _, templates in rows)
    assert [sum(len(next(templates_per_doc)) for _ in group) for group in groups] == [
        1,
        3,
        5,
        0,
        0,
        1,
    ]
    assert [templates for _, templates in rows[-3:]] == [
        [],
        [generate_text(59, 51)],
        [],
    ]
    assert [text for text, _ in rows] == brute_force_clean_texts(
        texts, TemplateTreeConfig()
    )


def test_near_duplicate_search_does_not_shuffle_texts_without_shared_passages(spark):
    # Build the texts from hash digests so they do not compress.
    text_expr = "array_join(transform(sequence(1, 60), n -> md5(concat(id, ' ', n))), ' ') AS text"
    texts_df = spark.range(4000).selectExpr("id AS text_key", text_expr)
    passages_df = spark.range(200).selectExpr(
        "id AS text_key", "0 AS line_no", "id div 2 AS passage"
    )
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, texts_df.repartition("text_key").checkpoint
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        actual_shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: find_redundant_passages(passages_df, texts_df, 4).count()
        )
    assert actual_shuffle_bytes < full_shuffle_bytes / 2
