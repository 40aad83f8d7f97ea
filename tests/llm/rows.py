"""Small made-up tables for the corpus tests, with nulls, repeated rows and clashing column names."""

import random

EXTRA = "key string, block string, row string, found string"


def documents(spark, texts, first=1):
    """One document per text; ids count up, the last row is repeated, and a null id is added."""
    rows = [(first + k, text, "a", "b", None, "d") for k, text in enumerate(texts)]
    rows += [rows[-1], (None, texts[0], "a", "b", None, "d")] if rows else []
    return spark.createDataFrame(rows, f"doc_id long, text string, {EXTRA}")


def mixed_texts(seed, count=40, words=60):
    """Texts from few words that share passages, beside odd ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)] + ["Éa", "ß", "x-y", "日本"]
    shared = [rng.choices(vocabulary, k=45) for _ in range(4)]
    texts = []
    for _ in range(count):
        own = rng.choices(vocabulary, k=rng.randint(1, words))
        at = rng.randint(0, len(own))
        part = rng.choice(shared)
        cut = rng.randint(0, 30)
        texts.append(" ".join(own[:at] + (part[cut:] if rng.random() < 0.6 else []) + own[at:]))
    return [*texts, None, "", " \n ", "!?", "one", texts[0], texts[1] + "  tail"]
