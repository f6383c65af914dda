import pytest

#: Made-up texts with null, empty, white-space-only, repeated, non-ASCII and long ones.
TEXTS = [
    None, "", " ", "one", "the quick brown fox jumps over the lazy dog again and again today",
    "the quick  brown fox\njumps over the lazy dog again and again today",
    "The quick brown fox jumps over the lazy dog again and again", "été déjà vu à la plage, où il fait beau",
    "a b " * 3000, "12 34 !!", "x" * 20000, "<|endoftext|> tail\n \n", "Licensed under CC BY-NC 4.0. All rights reserved.",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """(doc_id, text, source, lang, and columns named like those of results); the last rows repeat or lack an id."""
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "en", 1, "x") for i, t in enumerate(TEXTS)]
    rows += [rows[4], (None, "one", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, slot int, kept string")
