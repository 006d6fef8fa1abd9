"""Small made-up documents for the corpus operators, odd rows among them."""

import random

SCHEMA = "doc_id long, text string, source string, size int, shard string, measures int"


def prose(seed: int, n: int) -> str:
    """``n`` words of invented prose in lines of twelve words."""
    rng = random.Random(seed)
    found = [rng.choice(("the", "of", "and", "to", "in")) if i % 3 == 0 else "".join(rng.choice(("ba", "lo", "ri", "ten", "mu", "sho")) for _ in range(3)) for i in range(n)]
    return "\n".join(" ".join(found[i : i + 12]) + "." for i in range(0, n, 12))


def documents(spark, texts, ids=None):
    """A table with extra columns whose names operators might want for themselves."""
    rows = [(ids[i] if ids else i, t, ("a", "b", None)[i % 3], 7, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """A long text, an exact and a near copy, blank, null and very short texts."""
    long = prose(1, 6000)
    near = prose(2, 400)
    return [prose(2, 400), long, near, near.replace("the", "The", 1) + " end", "", None, " \n\t", "one", "a b", "ß ñ 🙂 " * 60, prose(3, 80)]
