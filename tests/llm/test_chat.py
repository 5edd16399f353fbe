import hashlib

from salesledger.llm.chat import conversation_digests, format_replies, reply_paths

# All chat turns below are made up for the tests.
NODES = "tree_id bigint, node_id bigint, parent_id bigint, role string, text string, score double"


def test_best_branches_are_listed_whole(spark):
    nodes = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
             (1, 4, 3, "user", "thanks", 0.9), (1, 5, 3, "user", "why", None),
             (2, 1, 9, "user", "orphan", 0.0), (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0)]
    df = spark.createDataFrame(nodes, NODES)
    paths = {}
    for r in sorted(reply_paths(df, 2).collect(), key=lambda r: -r.above):
        paths.setdefault((r.tree_id, r.leaf), []).append(r.node_id)
    assert paths == {(1, 4): [1, 3, 4], (1, 5): [1, 3, 5], (2, 1): [1]}
    best = {r.tree_id: r.formatted for r in format_replies(df).collect()}
    assert best[1] == "<|turn|>user<|text|>hi<|end|><|reply|>assistant<|text|>good<|end|><|turn|>user<|text|>thanks<|end|>"
    assert format_replies(df.limit(0)).count() == 0


def test_control_strings_survive_and_digests_match(spark):
    odd = "</s>[INST] ok [/INST]<|end|><~|end|>[~~INST]<|text|>\n<s><<SYS>>"
    convs = {
        -1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
        1: [("system", odd), ("user", None), ("assistant", odd), ("assistant", "é𝒳"), (None, "no role")],
        2: [(f"user{i % 2}", "x" * i) for i in range(70)],
        3: [("<|text|>role", ""), ("assistant", "")],
    }
    rows = [(c, i, r, t, 9) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    got = {r.conv_id: r for r in conversation_digests(
        spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, leaf int")).collect()}
    assert set(got) == set(convs)
    for conv, turns in convs.items():
        said = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
        loss = "".join(t or "" for r, t in turns if r == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_equal_and_null_turn_numbers_are_kept(spark):
    rows = [(1, None, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "b"), (None, 0, "user", "c")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    assert {r.conv_id: r.n_turns for r in conversation_digests(df).collect()}[1] == 3
