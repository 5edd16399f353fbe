import random
import re
from collections import Counter

import numpy as np
import pytest

from salesledger.llm import near_duplicates as module
from salesledger.llm.components import connected_components
from salesledger.llm.near_duplicates import near_duplicates
from salesledger.llm.shingles import shingle_set

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text, width=5):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, percent=75):
    sets = [plain_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


def corpus(seed):
    rng = random.Random(seed)
    say = lambda n: [f"w{rng.randrange(4000)}é" for _ in range(n)]
    line, base, chain = say(30), say(120), say(60)
    texts = [None, "", " \t", "one two", "ONE  two", "one two three", "a b c d e", "a b c d e f", " ".join(say(30_000))]
    texts += [" ".join(base)] * 5
    for _ in range(70):
        copy = list(base)
        for _ in range(rng.randint(1, 7)):
            copy[rng.randrange(len(copy))] = say(1)[0]
        texts.append(" ".join(copy))
    for _ in range(25):
        chain = chain[2:] + say(2)
        texts.append(" ".join(chain).upper())
    texts += [" ".join(say(rng.randint(1, 80)) + line) for _ in range(60)]
    return [(i * 3 % 1009, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(("seed", "block"), [(1, 4000), (2, 20)])
def test_groups_match_brute_force(spark, monkeypatch, seed, block):
    monkeypatch.setattr(module, "BLOCK_MEMBERS", block)
    rows = corpus(seed)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, hood string").repartition(3)
    assert sorted(tuple(r) for r in near_duplicates(df).collect()) == brute_force(rows)


@pytest.mark.parametrize("percent", [50, 75, 90])
def test_short_texts_share_few_shingles(spark, percent):
    rng = random.Random(percent)
    rows = []
    for i in range(700):
        words = [f"v{rng.randrange(60)}_{w}" for w in range(rng.randint(5, 13))] if i % 4 == 0 else list(words)
        if i % 4:
            words[rng.choice([0, -1])] = f"x{rng.randrange(3)}"
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(tuple(r) for r in near_duplicates(df, percent=percent).collect()) == brute_force(rows, percent)


def test_large_families_are_compared_two_blocks_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_MEMBERS", 50)
    rows = [(1, i, 10, 1, [i], b"", i % 3 == 0) for i in range(600)] + [(2, 1000 + i, 10, 1, [i], b"", i > 0) for i in range(9)]
    matched = spark.createDataFrame(rows, "hood int, class bigint, n bigint, matches int, prefix array<bigint>, codes binary, linked boolean")
    tasks, pairs = {}, Counter()
    for r in module.deal_pairs(matched).collect():
        tasks.setdefault((r.hood, r.row, r.column), []).append(r)
    assert max(map(len, tasks.values())) < 3 * 50
    for (_, row, column), held in tasks.items():
        for a in held:
            pairs.update(frozenset((a["class"], b["class"])) for b in held if a.block == row and b.block == column
                         and not (a.linked and b.linked) and (row < column or a["class"] < b["class"]))
    wanted = {frozenset((a[1], b[1])) for a in rows for b in rows if a[0] == b[0] and a[1] < b[1] and not (a[6] and b[6])}
    assert pairs == dict.fromkeys(wanted, 1)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_shingles_of_texts_beyond_one_block():
    text = " ".join(f"W{i % 977}" for i in range(90_000))
    assert len(shingle_set(text, 5)) == len(plain_set(text))
    assert len(shingle_set("x" * 600_000 + " y", 5)) == 1
    assert np.array_equal(shingle_set("AB c", 5), shingle_set(" ab\n\tc ", 5))


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
