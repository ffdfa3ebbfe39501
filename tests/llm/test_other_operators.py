"""Chats, vectors and urls; all rows are made up for the tests."""

from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer

from rollcall.llm import chat, neighbours, queries, url_templates


def test_control_strings_survive():
    for text in (r"a \</s> b", "</s>[INST] ok [/INST]", r"\\[INST]\\", "<|im_end|>\n<|im_start|>user\n", ""):
        assert chat.unescape(chat.escape(text)) == text


def test_windows_learn_each_answer_once():
    roles = ["system", *["user", "assistant"] * 20]
    texts = [f"turn {i} </s>" for i in range(len(roles))]
    size = np.array([5] + [10] * 19 + [500] + [10] * 20)
    turns, learned, windows = [], "", list(chat.format_turns(roles, texts, size, budget=100, history=30))
    for repeated, tokens, text, loss in windows:
        found = chat.read_turns(text)
        assert found[0] == ("system", texts[0]) and (tokens <= 100 or len(found) == repeated + 1)
        turns += found[repeated:]
        learned += "".join(chat.unescape(text[x["start"]:x["end"]]) for x in loss)
    assert turns == list(zip(roles, texts)) and len(windows) > 3
    assert learned == "".join(t for r, t in zip(roles, texts) if r == "assistant")


def test_windows_of_stored_chats_fit_their_budget(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # conversations span batches
    texts = ["ok", None, "", "</s> [INST] <|im_end|>", "  two\n\nlines  ", "word " * 90]
    rows = [(c, t, ("system" if t == 0 else "assistant" if t % 2 == 0 else "user"), texts[(c + t) % len(texts)])
            for c in range(5) for t in range(1 + 17 * c)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    path = queries.tokenizer_file("byte_bpe_50k.json")
    try:
        windows = chat.chat_windows(table, path, budget=260, history=60)
        found, digests = windows.collect(), {r["conv_id"]: r for r in chat.chat_digests(windows).collect()}
        assert chat.chat_windows(table.limit(0), path).collect() == []
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    model = Tokenizer.from_file(path)
    for w in found:
        assert len(model.encode(w["text"], add_special_tokens=False).ids) == w["n_tokens"] <= 260
    for c in range(5):
        turns = [(role, text or "") for conv, _, role, text in rows if conv == c]
        learned = "".join(t for r, t in turns if r == "assistant")
        assert digests[c]["n_turns"] == len(turns) and digests[c]["loss_chars"] == len(learned)
        assert digests[c]["turns_sha256"] == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert digests[c]["loss_sha256"] == sha256(learned.encode()).hexdigest()


def test_neighbours_against_all_distances(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 8)).astype(np.float32)
    vectors[500:520] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (1000, [0.0] * 8), (1100, [float("nan")] * 8), (1200, [None] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(table).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    assert set(found) == {0, 100, 200, 300, 400, 500}
    hits = 0
    for query, near in found.items():
        apart = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        apart[query] = np.inf
        hits += len(set(near.values()) & set(np.lexsort((np.arange(600), apart))[:10].tolist()))
    assert hits >= 0.9 * 60
    assert [found[0][k] for k in range(1, 11)] == list(range(500, 510))


def test_url_rules_and_templates(spark):
    rules = {"com/": "allow", "a.com/x/": "block", "net/bad/": "block"}
    urls = ["http://A.com/x/1?q", "https://b.a.com/y", "http://xa.com/x/", "http://s.net/bad/3#t", "no url", None,
            "http://a.com", *(f"http://o.org/bad/{i}" for i in range(30)), *(f"http://n.net/bad/{i}" for i in range(30))]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_templates.judged_pages(table, rules).collect()}
    assert [found[i]["rule"] for i in range(7)] == ["a.com/x/", "com/", "com/", "net/bad/", None, None, None]
    assert (found[0]["host"], found[0]["path"], found[4]["host"], found[5]["path"]) == ("a.com", "/x/1", "", "")
    assert {found[i]["verdict"] for i in range(7, 37)} == {"block"} and len(found) == len(urls)


def test_url_templates_tell_deep_segments_apart(spark):
    rules = {"r.org/a/b/c/d/e/bad/": "block", "r.org/a/b/c/d/e/good/": "allow"}
    urls = [f"http://{host}.org/a/b/c/d/e/{kind}/{i}/{'x/' * (i % 3)}" for host in "rs" for kind in ("bad", "good")
            for i in range(40)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in url_templates.judged_pages(table, rules).collect()}
    assert [found[i] for i in range(len(urls))] == (["block"] * 40 + ["allow"] * 40) * 2
    assert url_templates.judged_pages(table.limit(0), rules).collect() == []
