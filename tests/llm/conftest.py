import pytest

from pyspark.sql import functions as F

# Made-up texts with the odd cases that every operator must bear.
WORDS = "the river runs past an old stone mill where grain was ground for the whole valley each autumn".split()
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(start: int, length: int) -> str:
    return " ".join(f"{WORDS[(start * 7 + i * i) % len(WORDS)]}{(start + i) % 5}x" for i in range(length))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, copies, a repeated row and an extra column."""
    rows = [(i, sentence(i, 20 + i), "en", f"s{i % 3}", 1) for i in range(20)]
    rows += [(30, sentence(3, 23), "en", "s1", 1), (31, None, None, None, None), (32, "", "en", "s0", 0), (33, " \t\n ", "en", None, 4),
             (None, "no id at all here", "en", "s1", 3), (35, sentence(5, 60_000), "en", "s2", 9), (36, "é", "fr", "s1", 1)]
    rows += [rows[4]] * 2
    return spark.createDataFrame(rows, DOCUMENTS).withColumn("size", F.lit("kept")).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
