"""Synthetic texts and DataFrame helpers for testing the corpus operators."""

from random import Random

from pyspark.sql.functions import lit

from moundline.operators.frames import create_literal_df

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id row row_no row_hash text_key node component component_id kept n_shingles n_words n_hit "
    "marks lines cuts templates n_dropped leaf label weight grade severity signatures n_tokens "
    "token_ids decoded score LANG_PRED content original digest _group_rows _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "It's 'tis we'll THEY'RE ''s 'sé x'd!'ve",
    "a  b   c\n\n d \n",
    "ΟΔΟΣ İstanbul ǅ e\N{COMBINING ACUTE ACCENT} ẞ ½ ² ४२ 12345",
    "日本語のテキスト、中文。 한국어 🙂👩\N{ZERO WIDTH JOINER}🚀 𐐀",
    "no\N{NO-BREAK SPACE}break\N{IDEOGRAPHIC SPACE}wide\x85next\x1cfile\x00nul\x0bv",
    "before<|endoftext|>after <|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "a" * 20_000,
]


def generate_words(rng, word_count, syllables="ba de ki lo mu na po ri su ta ve zo"):
    """Return a list of `word_count` words built from random syllables."""
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(word_count)
    ]


def generate_text(seed, word_count):
    """Return `word_count` synthetic words joined by spaces."""
    return " ".join(generate_words(Random(seed), word_count))


def make_documents(spark, rows):
    """Build a (`doc_id`, `text`) DataFrame from pairs, or from texts using their index as the ID."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_literal_df(spark, pairs, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df):
    """Add a column for each name in `CONFLICTING_COLUMNS`, plus one with a dot in its name."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def collect_by_doc_id(df, *columns):
    """Collect the given columns as tuples, sorted by `doc_id`."""
    rows = df.select("doc_id", *columns).collect()
    return [tuple(values) for _, *values in sorted(rows, key=lambda row: row[0])]
