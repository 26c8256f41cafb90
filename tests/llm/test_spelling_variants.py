"""Spelling variants against a comparison of every word with every other."""

import random
import re
from collections import Counter
from itertools import combinations

from starmart.llm.spelling_variants import one_edit_pairs, spelling_variants


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _expected(texts, least_letters=7, ratio=10):
    counts = Counter(_lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= 2}
    near = {w: [] for w in words}
    for a, b in combinations(words, 2):
        if _near(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        forms[word] = best if best and words[best] >= ratio * words[word] else None
    rows = set()
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), words[forms[word]] if forms[word] else None))
    return rows


def _variants(rng, word, letters):
    """A made-up misspelling."""
    i, letter = rng.randrange(len(word)), rng.choice(letters)
    return rng.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1:]])


def _texts(rng):
    texts = []
    for letters in ("ab", "aé", "abcdefghÀÿ"):
        for _ in range(12):
            word = "".join(rng.choice(letters) for _ in range(rng.randint(6, 14)))
            times = 400
            while times > 1:
                texts.append(" ".join([word] * times))
                texts += [" ".join([_variants(rng, word, letters)] * max(2, times // 15)) for _ in range(6)]
                word, times = _variants(rng, word, letters), times // 11
    return texts


def test_pairs_equal_comparing_all(spark):
    rng = random.Random(4)
    for letters, size in (("ab", 5), ("abc", 3), ("abcdef", 4), ("a", 1)):
        short = {"".join(rng.choice(letters) for _ in range(size)) for _ in range(40)}
        long = {"".join(rng.choice(letters) for _ in range(size + 1)) for _ in range(40)}
        got = list(one_edit_pairs(list(short), list(long), True))
        want = {frozenset(p) for p in combinations(short, 2) if _near(*p)} | {
            frozenset((a, b)) for a in short for b in long if _near(a, b)}
        assert len(got) == len(want) and set(map(frozenset, got)) == want


def test_variants_equal_comparing_all_words(spark):
    texts = [*_texts(random.Random(6)), None, "", "Straße Größere GRÖSSERE", "x" * 3000 + " " + "x" * 3000,
             "x" * 1500 + "y" + "x" * 1500 + " " + "x" * 1500 + "y" + "x" * 1500]
    docs = spark.createDataFrame([(t, "other") for t in texts], "text string, word string")
    want = _expected(texts)
    assert any(form and root != form for _, form, root, *_ in want)
    for large in (10_000, 4):
        assert {tuple(r) for r in spelling_variants(docs, large=large).collect()} == want


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
