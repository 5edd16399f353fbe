"""Language identification by error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier on
byte trigrams says which half of the languages a text belongs to. The codeword
with the least weighted loss wins, so a few wrong bits do no harm; a close
runner-up marks the text as ambiguous.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.learning import fit_logistic, fold, labelled_sample

UNKNOWN = "und"
BUCKETS = 4096
RESULT = "struct<lang:string,score:double,runner_up:string,ambiguous:boolean>"


def codewords(languages: int, most_bits: int = 31) -> np.ndarray:
    """A row of 0/1 per language; no two columns split the languages alike, none leaves them together.

    Up to ``most_bits`` all splits are taken. Beyond, the best of 50 seeded draws by least row distance.
    """
    if languages < 2:
        return np.ones((languages, 1), dtype="int8")
    if 2 ** (languages - 1) - 1 <= most_bits:
        splits = [s for s in itertools.product((0, 1), repeat=languages - 1) if any(s)]
        return np.array([[0, *s] for s in splits], dtype="int8").T
    rng = np.random.default_rng(0)
    draws = [rng.integers(0, 2, (languages, most_bits), dtype="int8") for _ in range(50)]
    return max(draws, key=lambda code: min((a != b).sum() for a, b in itertools.combinations(code, 2)))


def trigram_profile(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams of the lower-cased text; anything but letters is a gap."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    data = np.where(((data >= 97) & (data <= 122)) | (data >= 128), data, 32).astype(np.uint32)
    data = np.concatenate([[32, 32], data, [32]]).astype(np.uint32)
    grams = (data[:-2] * 65_599 + data[1:-1] * 257 + data[2:]) * np.uint32(2_654_435_761) >> 20
    keep = (data[1:-1] != 32) | ((data[:-2] != 32) & (data[2:] != 32))
    counts = np.bincount(grams[keep], minlength=BUCKETS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def losses(self, profiles: np.ndarray) -> np.ndarray:
        """Weighted logistic loss of every text against every codeword."""
        votes = profiles @ self.weights[:-1] + self.weights[-1]
        signs = 2.0 * self.code - 1
        return np.stack([(np.logaddexp(0, -votes * sign) * self.trust).sum(axis=1) for sign in signs], axis=1)

    def predict(self, texts: list[str | None], margin: float) -> list[dict]:
        known = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        rows = [{"lang": UNKNOWN, "score": 0.0, "runner_up": None, "ambiguous": True} for _ in texts]
        if not known or not self.languages:
            return rows
        losses = self.losses(np.stack([trigram_profile(texts[i]) for i in known]))
        chances = np.exp(losses.min(axis=1, keepdims=True) - losses)
        chances /= chances.sum(axis=1, keepdims=True)
        for i, chance in zip(known, chances, strict=True):
            best, *others = np.argsort(-chance, kind="stable")
            second = others[0] if others else None
            gap = chance[best] - (chance[second] if others else 0)
            rows[i] = {"lang": self.languages[best], "score": float(chance[best]),
                       "runner_up": self.languages[second] if others else None, "ambiguous": bool(gap < margin)}
        return rows


def fit_languages(pairs: list[tuple[str, str]]) -> LanguageModel:
    """Trains one classifier per codeword bit. A bit's trust is how far its accuracy on every fifth text beats chance."""
    languages = sorted({language for _, language in pairs})
    code = codewords(len(languages))
    if not pairs:
        return LanguageModel([], code, np.zeros((BUCKETS + 1, 1), np.float32), np.ones(1))
    profiles = np.stack([trigram_profile(text) for text, _ in pairs])
    bits = code[[languages.index(language) for _, language in pairs]].astype(np.float32)
    test = np.arange(len(pairs)) % 5 == 0
    if test.all() or len(pairs) < 20:
        test = np.zeros(len(pairs), bool)
    weights = fit_logistic(profiles[~test], bits[~test])
    right = ((profiles[test] @ weights[:-1] + weights[-1] > 0) == (bits[test] > 0)).mean(axis=0) if test.any() else 1.0
    trust = np.maximum(2 * right - 1, 0.01) * np.ones(code.shape[1])
    return LanguageModel(languages, code, weights, trust)


def train_language_model(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Learns from at most ``per_language`` documents of each ``lang`` in ``docs(doc_id, text, lang)``."""
    return fit_languages(labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language))


def identify_language(model: LanguageModel, margin: float = 0.2):
    """A function of a text column that gives (lang, score, runner_up, ambiguous).

    Reads whole texts. ``und`` with score 0 stands for null, empty and letterless texts, and for every text
    when nothing was learned.
    """

    def predict(texts: pa.Array) -> pa.Array:
        rows = []
        for start in range(0, len(texts), 500):
            rows += model.predict(texts.slice(start, 500).to_pylist(), margin)
        return pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()),
                                         ("runner_up", pa.string()), ("ambiguous", pa.bool_())]))

    return F.arrow_udf(predict, RESULT)


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                        "found.runner_up", "found.ambiguous")
