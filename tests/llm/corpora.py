"""Small documents made up for the tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, node string, size int"


def odd_documents(spark):
    """Null, empty and long texts, repeated rows, and columns named like those the operators make."""
    rng = random.Random(5)
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()
    long = "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(400))
    texts = [None, "", "   \n\t", "one", "Ünï çödé 漢字 🎉", long, long, long + " tail", "a" * 5000, "same line\nsame line"]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 0, "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[0]], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
