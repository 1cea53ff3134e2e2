"""Small tables with odd rows, made up for the tests."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, size long, key string, bucket int, ids string"


def prose(seed: int, words: int, vocabulary: int = 900) -> str:
    """Invented words with fixed randomness."""
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghiou", k=2 + chosen.randrange(vocabulary) % 7)) for _ in range(words))


def odd_texts() -> list[str | None]:
    base = prose(1, 300)
    return [base, base, base.upper(), base.replace(" ", "\n", 40), base + " end", prose(2, 60) + " " + base, None, "", " \t\n",
            "one", "Ünïcode wörds  and spaces ", "a b c d", "a b c d", "go " * 400, prose(3, 6000), "x" * 3000, prose(4, 120)]


def documents(spark, texts=None, extra=()):
    """The odd texts as documents with columns whose names could clash, and ``extra`` (doc_id, text) rows."""
    rows = list(enumerate(odd_texts() if texts is None else texts)) + list(extra)
    return spark.createDataFrame([(i, t, ("en", None)[i is not None and i % 5 == 0], f"s{(i or 0) % 3}" if i != 4 else None, 1, "k", 2, "z")
                                  for i, t in rows], COLUMNS)
