import random
import re
from collections import Counter

from scoreboard.llm import spelling


def near(a, b):
    """Whether the words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_spellings(texts):
    small = str.maketrans(spelling.CAPITALS, spelling.SMALL)
    counts = Counter(w.translate(small) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    best = {w: sorted((-m, v) for v, m in counts.items() if near(w, v)) for w in counts}
    form = {w: found[0][1] if found and -found[0][0] >= 2 * counts[w] else None for w, found in best.items()}
    out = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(best[w]), counts.get(form[w])))
    return sorted(out)


def made_up_texts(seed):
    """Words of few letters, so that many are near, in made-up texts with odd ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aabéÉ", k=rng.randint(4, 8))) for _ in range(300)]
    texts = [" ".join(rng.choice(words[: rng.randint(1, 300)]) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    chain = " ".join(w + " " for i, w in enumerate(["letter", "lettex", "lettyx", "letzyx", "lekzyx"]) for _ in range(3 << (4 - i)))
    return texts + [None, "", "123 $$ ×÷", "LETTER, letter; Letter's", chain, "z" * 100_000 + " long" * 3]


def test_forms_equal_all_pairs_of_words(spark):
    for seed in (1, 2):
        texts = made_up_texts(seed)
        docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int").repartition(4)
        found = sorted((tuple(r) for r in spelling.group_spellings(docs).collect()), key=lambda r: r[0])
        assert found == plain_spellings(texts)
        assert any(r[1] and r[1] != r[2] for r in found)  # some forms have a form themselves


def test_no_documents(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
