import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, word string, row string, id string, kept string"


def sentence(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(words))


def table(spark, texts, langs=None):
    """Documents with made-up texts and further columns whose names operators also use inside."""
    rows = [(i, text, langs[i] if langs else "en", None, len(text or ""), "a", None, "b", "c") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Random texts with copies, near copies, shared passages, and odd ones, all made up for the tests."""
    rng = random.Random(3)
    long = [sentence(rng, rng.randint(30, 300)) for _ in range(40)]
    passage = sentence(rng, 60)
    near = [" ".join(word if i != place else "changed" for i, word in enumerate(long[0].split())) for place in (5, 20)]
    shared = [f"{text[:200]} {passage} {text[200:400]}" for text in long[5:15]]
    odd = [None, "", " \n\t ", "one", "É é 日本 ▁ 🙂", "a" * 5000, "la la " * 900, "x\n\ny\nx\ny", None, ""]
    return [*long, *near, *shared, *long[:3], *odd]
