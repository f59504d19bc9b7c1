import pytest

from tests.conftest import sf001, spark

#: Made-up rows: nulls, empty and blank texts, copies, repeated words and a long text without a space.
ODD = [(1, None), (2, ""), (3, "   \n\t"), (4, "One two three four five."), (5, "ONE two three four five."), (6, "one two three four five"),
       (7, "x" * 30_000), (8, "é É ß, wörter und Wörter. " * 40), (9, "a  b   c \n d e"), (10, "One two three four five."), (11, "...!?"),
       (12, " ".join(f"w{i}" for i in range(3000)))]


@pytest.fixture()
def odd(spark):
    """Documents with null and clashing columns beside the text."""
    return spark.createDataFrame([(i, t, None, "s", 1, "x") for i, t in ODD], "doc_id long, text string, lang string, print string, part int, words string")


@pytest.fixture()
def keyless(odd):
    """The same without any id."""
    return odd.selectExpr("cast(null as long) as doc_id", "* except (doc_id)")


@pytest.fixture()
def none(odd):
    return odd.limit(0)
