"""Small document tables with odd rows, made up for the tests."""

import random

DOCUMENTS = "doc_id long, text string, source string, size string, carried int"


def odd_documents(seed: int = 3, count: int = 60) -> list[tuple]:
    """Random texts with copies, near copies, nulls, blanks, one very long text, and extra
    columns named like the operators' own."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["Ärger", "naïve", "日本語", "don't", "A", "a"]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(count)]
    texts += texts[:10] + [t.replace(" ", " \t ", 1) for t in texts[10:15]]
    texts += [t + " extra" for t in texts[:10]] + [None, None, "", " ", "\n\n", "x", " lead", "tail ", "a  b\n c"]
    texts.append(" ".join(pick.choices(words, k=30_000)))
    return [(i, text, pick.choice(["a", "b", "c", None]), "extra", i) for i, text in enumerate(texts)]
