"""Synthetic test documents, including edge cases."""

import random

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Edge cases for tokenizers and word splitters.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\t\r\n\x0b\x0c",
        "x",
        "Same Text",
        "same text",
        "same text ",
        "ÉCOLE école",
        "12 345.6 ?!",
    ),
    *(
        "it's I'LL 'tis o''clock",
        "two  blanks \n\n and a tail  ",
        "no\xa0break line \x1c\x85 end",
        "nul\0byte",
    ),
    *(
        "é ́ ΣΟΦΟΣ İi",
        "日本語のテキスト 🚌🚏",
        "<|endoftext|> <|ENDOFTEXT|>",
        "a" * 3001,
        "-" * 700 + "=" * 300,
    ),
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "kept",
        "size",
        "copies",
        "copy",
        "row",
        "file",
        "position",
        "digest",
        "node",
        "component_id",
        "ids",
    ),
    *(
        "lot",
        "rank",
        "start",
        "host",
        "path",
        "version",
        "shared",
        "vector",
        "part",
        "planned_copies",
        "_metadata",
    ),
)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples, adding columns that operators must ignore."""
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))


def generate_text(n_words, seed, syllables="ka lo mi ren tu sa vi no el dor"):
    """Generate a text of `n_words` pseudo-words from random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return (doc_id, text) rows: edge-case texts, a very long text, a null ID, a duplicate row and a duplicate ID."""
    rows = [
        (index - 3, text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, generate_text(60_000, 0)])
    ]
    return [*rows, (None, "no id"), rows[5], (5, "another text with this id")]


def words(text):
    return (text or "").encode().lower().split()


def in_order(rows):
    """Sort rows with nulls last, matching the order returned by `values`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
