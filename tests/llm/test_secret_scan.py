import hashlib
import re

from salesledger.llm.secret_scan import BASE_RULES, SECRET_RULES, document_secrets_job, find_secrets, mandatory_strings, redact_secrets

# All credentials below are made up for the tests.
KEY = "AKIA" + "ABCD1234EFGH5678"
TEXTS = [
    None, "", "nothing here", "password: hunter22x and Token='abc.def-123'", "secret: token: abcdefgh",
    "é𝒳 api_key = zzzzzz9, APIKEY==abcdef", f"{KEY}AKIA{KEY} {KEY[:-1]} akia{KEY}", "deadbeef" * 3 + "g" + "0f" * 40,
    "token: abc token:abcdef", 'passwd" :  "' + "q" * 50, "password", f"secret={KEY} " * 40,
    "-----BEGIN RSA PRIVATE KEY----- x ghp_" + "a1B2" * 9 + " xoxb-1234567890-ab", "tok en: abcdefgh", "x" * 100_000 + " token=" + "y" * 9,
]


def brute_force(text):
    spans = []
    for rank, rule in enumerate(SECRET_RULES):
        for m in re.compile(rule.pattern, re.ASCII).finditer(text or ""):
            if len(m[rule.group]) >= rule.least:
                spans.append((m.start(), rank, m.end(), rule.kind))
    return sorted(spans)


def test_queries_derived_from_patterns():
    assert mandatory_strings(BASE_RULES[0].pattern) == ["api_key", "apikey", "passwd", "password", "secret", "token"]
    assert mandatory_strings(BASE_RULES[1].pattern) == ["akia"]
    assert mandatory_strings(BASE_RULES[2].pattern) == []
    assert mandatory_strings("ab?c|xyz") == []
    assert mandatory_strings("a{3}[xy]+") == ["aaa"]


def test_spans_match_a_plain_scan(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(3, "x", 0), (None, TEXTS[3], 0)],
                                 "doc_id bigint, text string, secrets int")
    rows = find_secrets(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert [tuple(s) for s in row.secrets] == brute_force(row.text)
    assert find_secrets(docs.limit(0)).count() == 0


def test_redaction_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, f"a secret={KEY}, b", "en"), (2, None, None), (3, "plain é", "fr")],
                                 "doc_id bigint, text string, lang string")
    rows = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert rows == {1: "a [REDACTED], b", 2: None, 3: "plain é"}


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a token=abcdefg", 7, 8, 9, 10), (None, "b", 1, 2, 3, 4)],
                                 "doc_id bigint, text string, secrets int, found_id int, found_kinds int, others int")
    assert [tuple(r)[2:] for r in sorted(find_secrets(docs).drop("secrets").collect(), key=lambda r: r.text)] == [(8, 9, 10), (2, 3, 4)]
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert sorted(map(tuple, redacted.collect()), key=lambda r: r[1]) == [(1, "a [REDACTED]", 7, 8, 9, 10), (None, "b", 1, 2, 3, 4)]


def test_report_counts_and_lists_the_spans(spark, scratch_dir):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for row in document_secrets_job(spark, scratch_dir).collect():
        spans = brute_force(TEXTS[row.doc_id])
        basic = ",".join(f"{kind}:{start}:{end}" for start, rank, end, kind in spans if rank < 3)
        assert row.base_sha256 == hashlib.sha256(basic.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[1] == rank for s in spans) for rank in range(3)]
        assert row.spans == ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
