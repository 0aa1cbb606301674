"""Small text tables for the tests. All texts, names and numbers are made up."""

import random
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORDS.findall((text or "").translate(LOWER))


def prose(seed, n=60, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


#: NULL id and text, blank, one word, repeated rows, letters outside ASCII, odd white space, and a very long text
ODD = [
    (None, "id is missing here"), (901, None), (902, ""), (903, " \t\n "), (904, "one"), (905, "Same row"), (905, "Same row"),
    (906, "É é\x0bA\xa0b\x85c"), (907, "long " * 50_000),
]


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)
