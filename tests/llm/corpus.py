"""Small invented documents for the operator tests, with odd rows among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone cloud winter garden copper lantern meadow thunder ribbon harbour violet".split()


def prose(seed: int, n: int, words=WORDS) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", ","]) for _ in range(n)).capitalize() + "."


def row(doc_id, text, lang="en", source="a"):
    return (doc_id, text, lang, source, None if text is None else len(text))


#: Invented for the tests: NULLs in every column, empty and blank texts, ties, repeated rows.
ODD = [
    row(900, None), row(901, ""), row(902, " \t\n "), row(903, "!!! 12 34 ???"), row(904, "word", None, None),
    row(905, "Straße École ÑANDÚ ǅ İstanbul ΣΑΣ \x01   日本語 🙂"), row(906, "twin text here today", source=None),
    row(906, "twin text here today", source=None), row(None, "no id for this text"), row(None, None, None, None),
    row(907, prose(5, 30000), source="b"),
]


def documents(spark, n=60, extra=()):
    rows = [row(i, prose(i, 5 + 7 * i % 90), "en", "abc"[i % 3]) for i in range(n)]
    return spark.createDataFrame([*rows, *ODD, *extra], SCHEMA).repartition(5)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
