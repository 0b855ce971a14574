import os

import pytest

# Made-up documents: odd, empty, repeated and nearly equal ones.
LONG = " ".join(f"word{i % 97} of{i % 13}" for i in range(900))
DOCS = [
    (1, "Released under the MIT License.", "en"),
    (2, "mit license mit LICENSE, Apache\nLicense; GNU General-Public License", "en"),
    (3, None, None),
    (4, "", "en"),
    (5, "   \n\t ", None),
    (6, "Émile said: token = 'abcdef123' and password:x", "fr"),
    (7, LONG, "en"),
    (8, LONG + " end", "en"),
    (9, LONG, "en"),
    (9, LONG, "en"),
    (10, "the quick brown fox jumps over the lazy dog and runs away from the hunter", "en"),
    (11, "Yes: THE QUICK brown-fox jumps over the lazy dog and runs, away!", "en"),
    (12, "short item", "en"),
    (None, "no id here", "en"),
    (13, "x" * 5000, None),
    (14, "KEY AKIA" + "ABCDEFGH12345678" + " 0123456789abcdef0123456789abcdef", "en"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with columns whose names operators might use themselves."""
    rows = [(i, t, lang, "a", 1, None) for i, t, lang in DOCS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, `digest` string, `key` int, `row` string").repartition(3)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
