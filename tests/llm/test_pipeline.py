"""The stages of the training corpus on small tables (all texts made up for the tests)."""

import corpus_pipeline as corpus

COLUMNS = "doc_id long, text string, source string, lang string, mix string"
WORDS = [f"word{i}" for i in range(60)]


def _ids(docs):
    return sorted((r.doc_id for r in docs.collect()), key=str)


def test_documents_without_a_clear_language_go(spark):
    english, german = "the house and the garden of the man ", "das Haus und der Garten des Mannes "
    rows = [(i, (english if i % 2 else german) * 5, "s", "en" if i % 2 else "de", "x") for i in range(40)]
    odd = [(40, None, "s", "en", None), (41, "12 34 !!", "s", None, None), (42, english, None, None, None)]
    kept = corpus.known_language(spark, spark.createDataFrame(rows + odd, COLUMNS), "")
    assert _ids(kept) == sorted([*range(40), 42], key=str)


def test_documents_stay_where_no_language_is_named(spark):
    docs = spark.createDataFrame([(1, "some text", "s", None, "x"), (2, None, "s", None, "y")], COLUMNS)
    assert _ids(corpus.known_language(spark, docs, "")) == [1, 2]


def test_one_of_each_group_of_near_copies_stays(spark):
    whole = " ".join(WORDS)
    rows = [(3, whole, "s", "en", "x"), (1, whole + " more", "s", "en", "x"), (2, " ".join(reversed(WORDS)), "s", "en", "x"),
            (4, None, "s", "en", "x"), (5, "", "s", "en", "x"), (9007199254740993, whole, "s", "en", "x")]
    kept = corpus.without_near_copies(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert kept.columns == ["doc_id", "text", "source", "lang", "mix"]
    assert _ids(kept) == [1, 2, 4, 5]


def test_the_mix_keeps_every_row_and_column(spark):
    rows = [(i, f"t{i}", "big" if i % 3 else None, "en", f"own {i}") for i in range(200)]
    mixed = corpus.mixed(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sorted(map(tuple, mixed.select("doc_id", "text", "source", "lang", "mix").collect())) == sorted(
        rows, key=lambda r: r[0])
    assert _ids(corpus.mixed(spark, spark.createDataFrame([], COLUMNS), "")) == []
