import hashlib

import pytest

#: Invented texts with the odd cases that every operator must stand: nothing, white space, repeats, other scripts, long words.
TEXTS = [
    "the cat sat on the mat and the dog lay by the door while rain fell on the old town all night long again",
    "the cat sat on the mat and the dog lay by the door while rain fell on the old town all night long again",
    None, "", "   \t\n ", "one", "The Cat\x0bsat  on\rthe mat",
    "und der hund schlief im garten éßü 漢字 \U0001f600",
    "go " * 60, "x" * 3000, "a\x00b \x85 c d",
    "a line that is long enough to be counted as a shared line\nshort\n  A LINE that is long enough to be counted as a shared line \n",
]


@pytest.fixture(scope="session")
def texts():
    return TEXTS


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The texts under ids with a gap, a row without an id, and columns whose names operators use themselves."""
    rows = [(10 * i, t, "en" if i % 3 else None, "x", i) for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, n_lines long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def sha():
    return lambda data: hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
