import pytest

#: Text that no operator may stumble over; all made up for these tests.
ODD_TEXTS = [None, "", "  \n\t ", "a", "déjà vu ß 漢字 🙂", "x" * 5000, "word " * 3000, "two\r\nlines\n\ttab", "\x0b\x0c \x00 end"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, some repeated, with nulls elsewhere and columns named like the operators' own."""
    rows = [(i, t, "en" if i % 3 else None, None if i % 4 == 0 else f"s{i % 2}", i, -i) for i, t in enumerate(ODD_TEXTS * 2)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score long"
    return spark.createDataFrame([*rows, rows[3]], schema)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
