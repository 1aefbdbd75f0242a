import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, blanks, a very long text, repeated rows and a clashing column."""
    words = [f"w{i}" for i in range(400)]
    rows = [
        (1, " ".join(words[:80])), (1, " ".join(words[:80])), (2, " ".join(words[:79]) + " other"), (3, None), (4, ""),
        (5, " \n\t "), (6, "one"), (None, " ".join(words[100:180])), (None, None), (7, "x" * 200_000), (8, " ".join(words) * 20),
        (9, "Ärger über + 1 @ 2 . . # | <|user|> " * 30),
    ]
    return spark.createDataFrame([(i, t, "kept?", None) for i, t in rows],
                                 "doc_id long, text string, n_words string, n_chars long")
