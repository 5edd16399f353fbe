import pickle
import random
import re

from salesledger.llm.decontamination import BenchmarkIndex, find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        size = min(window, len(own))
        for a in range(len(own) - size + 1 if own else 0):
            for b in range(len(doc) - size + 1):
                if doc[b : b + size] == own[a : a + size]:
                    hit |= set(range(b, b + size))
                    found |= {str(item)} if item is not None else set()
    return len(doc), len(hit), sorted(found)


def cases():
    rng = random.Random(5)
    vocabulary = ["the", "of", "été", "ab1", "x", "Ñandú", "re", "thing", "in", "on"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(rng.choice([10, 12, 25, 40]))) for i in range(12)] + [(50, "Short, ITEM!"), (51, "..."), (52, None)]
    items += [items[3], (60, items[3][1]), (None, items[4][1])]
    docs = [None, "", " .,", "short item", "a short-item x short  item", "shorted item"]
    for i in range(60):
        own = words(items[i % 12][1])
        a = rng.randrange(max(1, len(own) - 12))
        passage = rng.choice([", ", " ", "\n"]).join(own[a : a + rng.randint(8, 20)]).replace("thing", "THING")
        docs.append(f"{say(rng.randint(0, 80))} {passage} {say(rng.randint(0, 30))}")
    docs.append(f"{say(5000)} {items[0][1]} {say(3000)}")
    return docs, items


def test_hits_match_brute_force_in_one_pass_and_in_several(spark):
    texts, items = cases()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, benchmark_hits int")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = {i: brute_force(t, items) for i, t in enumerate(texts)}
    for bound in (1 << 20, 700):
        rows = find_benchmark_text(docs, benchmark, max_pattern_bytes=bound).collect()
        got = {r.doc_id: (r.benchmark_hits.n_words, r.benchmark_hits.n_hit, r.benchmark_hits.items) for r in rows}
        assert got == expected
    assert sum(hit > 0 for _, hit, _ in expected.values()) > 20


def test_no_benchmark_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    assert find_benchmark_text(docs, benchmark.limit(0)).first().benchmark_hits.n_hit == 0
    assert find_benchmark_text(docs.limit(0), benchmark).count() == 0


def test_index_size_follows_the_text_not_its_windows():
    rng = random.Random(3)
    texts = [" ".join(str(rng.random())[2:8] for _ in range(200)) for _ in range(400)]
    index = BenchmarkIndex(enumerate(texts), 10)
    assert len(pickle.dumps(index)) < 20 * sum(map(len, texts))
    assert index.scan(f"so {texts[7]}")[1:] == ([(first, 10) for first in range(1, 192)], {7})
