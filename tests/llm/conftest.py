"""Small tables for the text operators."""

from __future__ import annotations

import pytest

# White space, capitals, characters outside ASCII, a control string, and a text longer than most.
TEXTS = [None, "", " \n\t ", "word", "Two Words", "two words", "Größe über alles  \n\nEnde", "it's 's!'s <|endoftext|> don't",
         "all rights reserved\nAll Rights Reserved", "x" * 3000 + " y" * 3000, "naïve 日本語 text 12345 ...\r\n"]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd texts, a repeated row, a missing id, and columns named like results."""
    rows = [(i, text, "mine", 0.5) for i, text in enumerate(TEXTS)]
    rows += [(4, "Two Words", "mine", 0.5), (None, "no id here at all", "mine", 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, score double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
