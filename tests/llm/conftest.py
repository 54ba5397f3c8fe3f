import os

import pytest

KINDS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _words string, size string, label int"

# Made-up rows for the tests: missing values, empty and blank texts, copies, repeated rows and odd characters.
ODD = [
    (1, None, "en", "a", None),
    (2, "", "en", "a", 0),
    (3, " \n\t ", None, None, 4),
    (4, "One text that stands here twice, with the same words in it.", "en", "a", 1),
    (5, "One text that stands here twice, with the same words in it.", "en", None, 1),
    (6, "###", "xx", "b", 3),
    (7, "Wörter mit Ümlauten und ß, dazu 漢字 und  Leerraum  .", "de", "b", 1),
    (8, "word " * 30_000, "en", "c", 1),
    (9, "<|endoftext|> a  b \n c", "en", "c", 1),
    (None, "A row without a number.", "en", "c", 1),
    (4, "One text that stands here twice, with the same words in it.", "en", "a", 1),
    (4, "Another text under a number that is taken, which can happen.", "en", "a", 1),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd values, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", "y", 1) for r in ODD], KINDS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], KINDS)


@pytest.fixture(scope="session")
def tables(data_dir):
    """The folder with a few hundred documents."""
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def more_tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(data_dir):
    return os.path.join(data_dir, "odd")
