import random

import numpy as np
import pytest

from salesledger.llm.language import codewords, fit_languages, identify_language
from salesledger.llm.learning import labelled_sample
from salesledger.llm.quality import score_quality, train_network
from salesledger.llm.toxicity import LexiconAutomaton, score_toxicity, train_toxicity

# All texts, insults included, are made up for the tests.
WORDS = {
    "en": "the of and thing with that from over house water under people".split(),
    "de": "der die und nicht auch über haus wasser unter leute schön werden".split(),
    "fr": "le la et pas aussi sur maison eau sous gens très être".split(),
    "es": "el los y no también sobre casa agua bajo gente muy estar".split(),
}
RNG = random.Random(11)


def say(language="en", n=40):
    return " ".join(RNG.choice(WORDS[language]) for _ in range(n)).capitalize() + "."


def edits(a, b):
    """Edit distances of ``a`` to every beginning of ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = next_row(row, i, x, b)
    return row


def next_row(row, i, x, b):
    new = [i]
    for j, y in enumerate(b, 1):
        new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (x != y)))
    return new


def test_codewords_differ():
    for languages in (2, 4, 5, 9):
        code = codewords(languages)
        assert len({tuple(row) for row in code}) == languages
    assert codewords(4).shape == (4, 7)


def test_language_of_held_out_texts(spark):
    model = fit_languages(sorted((say(lang), lang) for lang in WORDS for _ in range(60)))
    cases = [(say(lang, n), lang) for lang in WORDS for n in (8, 40, 3000)] + [(None, "und"), ("", "und"), ("12 ½ --", "und")]
    df = spark.createDataFrame(cases, "text string, expected string")
    rows = df.select("expected", identify_language(model)("text").alias("found")).collect()
    assert all(r.found.lang == r.expected and 0 <= r.found.score <= 1 for r in rows)
    assert all(r.found.ambiguous == (r.expected == "und") for r in rows)
    nothing = df.select(identify_language(fit_languages([]))("text").alias("found")).collect()
    assert {r.found.lang for r in nothing} == {"und"}


def test_quality_of_held_out_texts(spark):
    def junk():
        word = RNG.choice(WORDS["en"])
        return RNG.choice([" | ".join(say(n=1) for _ in range(40)), f"{word} " * 60, say().replace(" ", "$$$ ")])

    sample = [(say(), 1) for _ in range(80)] + [(say() * RNG.randint(0, 2) + junk(), 0) for _ in range(80)]
    net = train_network(sorted(sample))
    cases = [(say(n=200), 1), (say(n=30_000), 1), (say(n=20_000) + "word " * 200, 0), ("a | b | c | " * 30, 0)]
    df = spark.createDataFrame([*cases, (None, None), ("", None)], "text string, label int")
    rows = df.select("label", score_quality(net)("text").alias("score")).collect()
    assert all((r.score >= 0.5) == bool(r.label) for r in rows if r.label is not None)
    assert rows[-1].score == rows[-2].score and 0 <= rows[-1].score <= 1
    assert train_network([("only one label", 1)]).score("x") > 0.9
    assert train_network([]).score("x") == 0.5


def test_automaton_accepts_exactly_one_edit():
    automaton = LexiconAutomaton({"idiot", "scum"}, {"idiot"})
    letters = "idotscum"
    for _ in range(3000):
        word = list(RNG.choice(["idiot", "scum", "idiotic", "xidiot"]))
        for _ in range(RNG.randint(0, 2)):
            word[RNG.randrange(len(word)) : RNG.randrange(len(word)) + 1] = RNG.choice(letters)
        word = "".join(word)
        near = min(edits("idiot", word))
        expected = 2 if word.startswith(("idiot", "scum")) else 1 if near <= 1 else 0
        assert automaton.match(word) == expected, word


def test_toxicity_misspelled_and_quoted(spark):
    def rude(text, *terms):
        words = text.split()
        for term in terms:
            words.insert(RNG.randrange(1, len(words)), term)
        return " ".join(words)

    sample = [(say(), 0) for _ in range(150)] + [(rude(say(), *RNG.sample(["dumbhead", "scumbag", "nitwit"], 2)), 1) for _ in range(150)]
    model = train_toxicity(sorted(sample))
    assert len(model.exact) == 3
    cases = [(say(), 0), (rude(say(), "dumbhead", "nitwit"), 1), (rude(say(), "dumbhaed", "dumbhea", "dummbhead"), 1),
             (say() + ' They said "dumbhead" ' + say(), 0), (say(n=20_000), 0), (None, 0), ("", 0)]
    df = spark.createDataFrame(cases, "text string, label int")
    rows = df.select("text", "label", score_toxicity(model)("text").alias("score")).collect()
    assert [(r.score >= 0.5) for r in rows] == [bool(r.label) for r in rows]
    assert np.all(train_toxicity([]).score(["x"]) < 0.5)


@pytest.mark.parametrize("per_label", [2, 100])
def test_sample_is_bounded_and_skips_nulls(spark, per_label):
    docs = spark.createDataFrame([(i, f"t{i}") for i in range(50)] + [(None, "t"), (60, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)] + [(None, 1), (3, None), (60, 1)], "doc_id bigint, label int")
    sample = labelled_sample(docs, labels, per_label)
    assert len(sample) <= 2 * per_label and {y for _, y in sample} == {0, 1}


def test_long_documents_take_no_place_in_the_sample(spark):
    docs = spark.createDataFrame([(i, "x" * (100 if i % 2 else 3)) for i in range(50)], "doc_id bigint, text string")
    assert labelled_sample(docs, docs.selectExpr("doc_id", "1 AS label"), 20, max_bytes=10) == [("xxx", 1)] * 20
