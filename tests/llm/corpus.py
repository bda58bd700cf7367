"""Made-up documents with odd rows for the corpus operators."""

import random

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha", "ki", "lo", "mu", "ne") for b in
         ("ran", "sel", "tim", "vor", "wus", "zan", "lek", "mip", "nor", "pud")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def texts() -> list[str | None]:
    base = prose(1, 120)
    edited = [" ".join(w if (i + k) % 60 else "changed" for i, w in enumerate(base.split())) for k in range(12)]
    passage = prose(2, 60)
    return [base, base, base.upper(), *edited, *(prose(i, 40) + "\n" + passage + "\n" + prose(i + 50, 30)
                                                  for i in range(10, 20)),
            None, "", " \n\t ", "one two three", "One  two\nthree", "a b c d e f g h " * 30,
            "same line here\n" * 40, prose(3, 5000), "é ß 😀 " * 40, "x" * 5000]


def documents(spark):
    """Texts with ids, a repeated row, a null id and a column whose name clashes with results."""
    rows = [(i, t, "en", i) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "row without an id " * 10, None, None)],
                                 "doc_id long, text string, lang string, length long").repartition(3)
