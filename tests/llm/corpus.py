"""Small made-up corpora for the tests of the corpus operators."""

import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
        # Clashes with names that the operators use themselves.
        T.StructField("node", T.StringType()),
        T.StructField("component", T.IntegerType()),
    ]
)
SYLLABLES = {"en": ["the", "ing", "and", "tion", "er", "wh", "of"], "de": ["ung", "ich", "sch", "ein", "ver", "zu", "ü"]}


def words(rng: random.Random, n: int, lang: str = "en") -> list[str]:
    return ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def frame(spark, texts, langs=None, ids=None):
    """A documents table with one row per text; ``ids`` may hold nulls and repeats."""
    ids = list(range(len(texts))) if ids is None else ids
    langs = ["en"] * len(texts) if langs is None else langs
    rows = [(i, t, lang, None, None if t is None else len(t), "x", 1) for i, t, lang in zip(ids, texts, langs)]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_texts(rng: random.Random) -> list[str | None]:
    """Nulls, blanks, single characters, other scripts and one very long text."""
    return [None, "", " \t\n ", "a", "Ünï çödé 日本語 😀", "\x1c", " ".join(words(rng, 30_000)), None, ""]
