"""Quality, toxicity, near duplicates and benchmark passages against brute force or known answers."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

from starmart.llm import decontamination, line_quality, simhash, toxicity, weak_labels
from starmart.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_text_statistics(docs, texts):
    def measure(text):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(repeated))

    rows = line_quality.judge_documents(docs).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: measure(t) for i, t in texts.items()}


def test_template_lines_deplete_but_copies_stay(spark):
    """Made up: one menu over many short pages, and many copies of one text, some with a changed line."""
    def own(name, words):
        return " ".join(f"{name}w{i}" for i in range(words))

    menu = own("menu", 60)
    pages = [(i, f"{menu}\n{own(f'p{i}', 40)}") for i in range(10)]
    pages += [(i, f"{menu}\n{own(f'p{i}', 80)}") for i in range(10, 40)]
    copies = [(i, "\n".join([own("c1", 40), own("c2", 40), own(f"c3x{i % 9}", 20)])) for i in range(100, 160)]
    rows = line_quality.judge_documents(
        spark.createDataFrame(pages + copies, "doc_id long, text string").selectExpr("*", "'host' as source"))
    assert {r.doc_id for r in rows.where("not kept").collect()} == set(range(10))


def test_template_lines_on_a_host_without_other_pages(spark):
    """Made up: every page is mostly menu, on one host a long one; near copies have a word changed in each."""
    def own(name, words):
        return " ".join(f"{name}w{i}" for i in range(words))

    pages = [(i, f"{own('menu', 60)}\n{own(f'p{i}', 40)}", "short") for i in range(30)]
    pages += [(i, f"{own('menu', 400)}\n{own(f'p{i}', 40)}", "long") for i in range(100, 130)]
    edited = [own("c", 120).split(" ") for _ in range(90)]
    for i, words in enumerate(edited):
        words[i] = f"edit{i}"
    pages += [(200 + i, " ".join(w[:50]) + "\n" + " ".join(w[50:]), "copies") for i, w in enumerate(edited)]
    rows = line_quality.judge_documents(spark.createDataFrame(pages, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in rows.where("kept").collect()} == {i: t for i, t, _ in pages if i >= 200}


def test_pages_built_from_shared_blocks(spark):
    """Made-up pages of one host: a menu and four of ten blocks, so no text is on one page alone."""
    lines = {name: " ".join(f"{name}w{i}" for i in range(30)) for name in ("menu", *"abcdefghij")}
    pages = [(i, "\n".join([lines["menu"], *(lines[b] for b in blocks)]), "host")
             for i, blocks in enumerate(combinations("abcdefghij", 4))]
    rows = line_quality.judge_documents(spark.createDataFrame(pages, "doc_id long, text string, source string"))
    assert rows.where("kept").count() == 0
    assert rows.count() == len(pages) == 210


def test_quality_of_odd_tables(spark, docs):
    """NULL texts fail, rows that repeat an id are judged alone, and an empty table gives no rows."""
    rows = spark.createDataFrame([(None, None, None), (1, " ".join(f"w{i}" for i in range(60)), None), (1, "short", "x")],
                                 "doc_id long, text string, source string")
    assert sorted((r.doc_id or 0, r.n_words, r.kept) for r in line_quality.judge_documents(rows).collect()) == [
        (0, 0, False), (1, 1, False), (1, 60, True)]
    assert line_quality.judge_documents(docs.limit(0)).count() == 0


def test_kept_texts_lose_their_template_lines(spark):
    """Made-up pages with a menu line at the start, amid and at the end."""
    def page(i):
        return " ".join(f"p{i}w{n}" for n in range(70)), " ".join(f"é{i}w{n}" for n in range(9))

    rows = [(i, "\n".join(["Home  News", page(i)[0], "", "Home News ", page(i)[1], "Contact us"]), "x", "de")
            for i in range(25)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    want = {(i, f"{page(i)[0]}\n\n{page(i)[1]}\n", "x", "de") for i in range(25)}
    assert {tuple(r) for r in line_quality.kept_documents(docs).collect()} == want
    assert {r.text for r in line_quality.judge_documents(docs).collect()} == {w[1] for w in want}


def test_fingerprint_groups(docs, texts):
    def fingerprint(text):
        words = WORD.findall(_lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42)
                  for i in range(max(1, len(words) - 3))] if words else []
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    want = {(i, f"{prints[i]:016x}", group[i]) for i in prints}
    for large in (256, 2):
        assert {tuple(r) for r in simhash.near_duplicate_groups(docs, large=large).collect()} == want


def test_crowded_shards_are_split_until_small(spark):
    """Made-up fingerprints around one centre: every close pair shares a part, and no part stays large."""
    random = np.random.default_rng(11)
    prints = list({int(sum(1 << int(b) for b in random.choice(64, random.integers(0, 9), replace=False)))
                   for _ in range(1500)})
    points = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)), i) for i, p in enumerate(prints)],
                                   "fingerprint long, id long")
    parts = {}
    for row in simhash._shards(points, 4, 40).collect():
        parts.setdefault(row.part, set()).add(row.id)
    assert max(map(len, parts.values())) <= 40
    together = {pair for part in parts.values() for pair in combinations(sorted(part), 2)}
    close = {(i, j) for i, j in combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4}
    assert len(close) > 1000 and close <= together


def test_groups_of_odd_tables(spark, docs):
    """Rows that repeat an id are kept one by one; an empty table gives no rows."""
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None), (0, "")], "doc_id long, text string")
    groups = simhash.near_duplicate_groups(rows).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, groups)) == [(0, 0), (1, 1), (1, 1), (2, 0)]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_tree_finds_what_a_scan_finds():
    values = np.random.default_rng(1).integers(0, 1 << 12, 300).tolist()
    tree = simhash.BKTree()
    for value in set(values):
        tree.add(value)
    for value in values[:50]:
        assert sorted(tree.within(value, 3)) == sorted(v for v in set(values) if (v ^ value).bit_count() <= 3)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200) if i != 99] + [(5, 5)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {
        (i, 0 if i < 100 else 100) for i in range(1, 201) if i != 100}


def test_passages(spark):
    """Made-up item and texts: the item whole, with a word put in, and without its first word."""
    item = "One two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([
        (1, f"Before. {item.upper()}! After"), (2, item.replace("six", "six more")), (3, "two three"),
        (4, None), (5, "Yes, no."), (6, f"{item} {item}")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "yes no"), (9, None), (7, item)], "item_id long, text string")
    rows = {r.doc_id: tuple(r)[1:4] for r in decontamination.contamination(docs, benchmark).collect()}
    assert rows == {1: (14, 12, 1), 2: (13, 0, 0), 3: (2, 0, 0), 4: (0, 0, 0), 5: (2, 2, 1), 6: (24, 24, 1)}
    near = decontamination.find_passages(decontamination.build_index(docs), benchmark, slop=1, block=1)
    assert {r.doc_id for r in near.where("size(passages) > 0").collect()} == {1, 2, 5, 6}


def test_passages_match_a_word_by_word_search(spark, docs, texts):
    """Short items over few words, in one block and in blocks of one; rows repeat ids and lack them."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    rows = [(i // 2 if i % 5 else None, t) for i, t in texts.items()]
    items = [(i, " ".join(word.findall(_lower(t))[i:i + 14])) for i, t in texts.items() if t and i % 6 == 0]

    def measure(text):
        words, hit, found = word.findall(_lower(text)), set(), set()
        for item, phrase in items:
            wanted = phrase.split(" ") if phrase else []
            n = min(10, len(wanted))
            for part in {tuple(wanted[k:k + n]) for k in range(len(wanted) - n + 1)} if n else ():
                for at in range(len(words) - n + 1):
                    if tuple(words[at:at + n]) == part:
                        hit.update(range(at, at + n))
                        found.add(item)
        return len(words), len(hit), len(found)

    want = Counter((i, *measure(t)) for i, t in rows)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sum(n for row, n in want.items() if row[2]) > 10
    for block in (10_000, 1):
        found = decontamination.contamination(table, benchmark, block=block)
        assert Counter(tuple(r)[:4] for r in found.collect()) == want
    assert decontamination.contamination(docs.limit(0), benchmark).count() == 0


def test_toxic_words_are_learnt(spark):
    """Made-up labels: texts with one of three words are toxic; a fifth is held out."""
    bad, rows = ["grunk", "blarg", "snorf"], []
    random = np.random.default_rng(3)
    for i in range(900):
        words = [f"w{n}" for n in random.integers(0, 300, 30)]
        if i % 3 == 0:
            words[int(random.integers(0, 30))] = bad[i // 3 % 3]
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.toxicity_scores(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    held = scores.join(table, "doc_id").where("held_out")
    assert held.count() > 100 and held.where("predicted = toxic").count() >= 0.97 * held.count()
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {r.score for r in toxicity.toxicity_scores(empty, table.limit(0)).collect()} == {0.5}


def test_labellers_are_weighed_by_agreement():
    """Three good heuristics and one that guesses: the guess must not move a clear verdict."""
    random, truth = np.random.default_rng(5), np.arange(4000) % 4 > 0
    votes = np.stack([np.where(random.random(4000) < p, truth, ~truth) for p in (0.9, 0.9, 0.9, 0.5)], 1).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    good = weak_labels.vote_posteriors(patterns, counts.astype(float))
    by_pattern = {tuple(p): g for p, g in zip(patterns.tolist(), good)}
    assert by_pattern[1, 1, 1, 0] > 0.95 and by_pattern[0, 0, 0, 1] < 0.2
    assert np.mean([(by_pattern[tuple(v)] > 0.5) == t for v, t in zip(votes.tolist(), truth)]) > 0.95


def test_quality_scores_cover_all_rows(docs, texts):
    assert weak_labels.quality_scores(docs).count() == len(texts)
    assert weak_labels.quality_scores(docs.limit(0)).count() == 0
