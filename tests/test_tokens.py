"""Tokenising matches a plain Python reading of the rules on random texts."""

import random

from pyspark.sql import functions as F

from wordtide.functions import tokens as tk

# Characters chosen to hit the edge cases: spaces, tabs, newlines, markers,
# punctuation, accents and an emoji.
ALPHABET = [" ", " ", " ", "\t", "\n", "#", "#", "@", "@", "a", "b", "Z", ",", ":", "é", "ß", "😀", "x"]


def python_tokens(text, prefix):
    if text is None:
        return None
    return [t for t in text.split(" ") if t.startswith(prefix)]


def test_tokens_match_python_split(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    texts += [None, "", " ", "#", "@", "# @", "a#b c@d", " #lead", "trail# ", "x\n#y"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id INT, text STRING")
    got = df.select("id", tk.hashtags("text").alias("h"), tk.mentions("text").alias("m"),
                    tk.joined(tk.hashtags("text")).alias("hj"), tk.counted(tk.mentions("text")).alias("mc"))
    for row in got.collect():
        text = texts[row.id]
        assert row.h == python_tokens(text, "#")
        assert row.m == python_tokens(text, "@")
        assert row.hj == " ".join(python_tokens(text, "#") or [])
        assert row.mc == len(python_tokens(text, "@") or [])
