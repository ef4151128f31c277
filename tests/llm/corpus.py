"""A small made-up corpus with copies, near-copies and odd rows."""

import random

SCHEMA = "doc_id long, text string, score string, id string, shard int"


def rows(seed: int = 1, n: int = 60) -> list[tuple]:
    """Documents with extra columns whose names operators use themselves."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 6))) for _ in range(120)]
    passage = " ".join(draw.choice(words) for _ in range(40))
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(0, 90))) for _ in range(n)]
    texts = [t + ". " + passage if i % 7 == 3 else t for i, t in enumerate(texts)]
    texts += [texts[5], texts[5].replace(" ", "\t\n"), texts[5] + " end", texts[5].upper(), None, None, "", " ", "\n \n", "\x1f\xa0",
              "a " * 40, "a " * 41, " ".join(draw.choice(words) for _ in range(6000)), passage, passage + " x " + passage]
    return [(i * 3 - 20, t, "x", "y", 1) for i, t in enumerate(texts)]


def frame(spark, found=None):
    return spark.createDataFrame(rows() if found is None else found, SCHEMA).repartition(5)
