"""Operators on documents against plain versions; all texts are made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcall.llm import decontaminate, jaccard, pieces, quality, repeats, segments, token_files, toxicity
from rollcall.llm.arrays import string_buffers

DOCS = "doc_id long, text string, row string"  # ``row`` clashes with a name used inside
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sa") for b in ("na", "lo", "ti", "gu", "pe", "do", "é")]


def texts():
    """Copies, near copies, shared passages, empty, blank, null and one-word texts."""
    r = random.Random(5)
    base = [" ".join(r.choice(WORDS) for _ in range(r.choice((4, 30, 90)))) for _ in range(25)]
    out = [None, "", " \n", "one", "one", "ONE two", *base, *base[:5]]
    for text in base[5:15] * 3:
        words = text.split(" ")
        words[r.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    out += [base[20][:70] + " " + b for b in base[:4]]
    return [(i * 7 % 101, t, "x") for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(texts(), DOCS)


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_jaccard_groups_equal_all_pairs(spark, documents):
    rows = {d: shingles(t, 3) for d, t, _ in texts()}
    group = {d: d for d in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if rows[a] and 100 * len(rows[a] & rows[b]) >= 90 * len(rows[a] | rows[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard.jaccard_groups(documents, 3, 90).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        d: (len(rows[d]), group[d]) for d in rows}
    kept = jaccard.first_of_each_group(documents, 3, 90)
    assert kept.columns == documents.columns and {r["doc_id"] for r in kept.collect()} == set(group.values())


def test_signatures_spread_thinly_over_many_tasks_are_counted(spark):
    # Made-up text: each task sees the common passage once.
    text = " ".join(f"w{i}" for i in range(60))
    texts = spark.range(40, numPartitions=40).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    known = jaccard._frequencies(texts, 3, jaccard.Bands(90), 4)
    assert len(known.keys) > 20 and set(known.counts.tolist()) == {40}


def test_pairs_of_a_group_become_one_edge_for_each_document(spark):
    pairs = [(u, v) for start in (0, 100) for u in range(start, start + 30) for v in range(start, u)] + [(200, 100), (200, 150)]
    edges = {tuple(r) for r in jaccard.thinned(spark.createDataFrame(pairs, "u long, v long")).collect()}
    assert edges == {(u, u // 100 * 100) for u in range(130) if u % 100 and u % 100 < 30} | {(200, 100), (150, 100)}


def test_repeats_equal_search_of_every_window(spark, documents):
    first, expected = {}, {}
    rows = sorted((d, (t or "").encode()) for d, t, _ in texts())
    for d, text in rows:
        for i in range(len(text) - 49):
            first.setdefault(text[i:i + 50], d)
    for d, text in rows:
        gone = set()
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < d:
                gone.update(range(i, i + 50))
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        expected[d] = (len(text), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest())
    found = repeats.cut_repeats(documents).collect()
    assert {r["row"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == expected
    assert repeats.without_repeats(documents).columns == documents.columns


def test_contained_items(spark, documents):
    items = [(1, texts()[12][1]), (2, "never said by any of these documents"), (3, None), (4, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    item = shingles(items[0][1], 5)
    expected = {d for d, t, _ in texts() if 100 * len(shingles(t, 5) & item) >= 80 * len(item)}
    found = decontaminate.contained_items(documents, table).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(d, 1) for d in expected} and expected


def test_short_items_inside_longer_documents(spark):
    texts = ["well, one Small answer: here and there", "small answer", "answer small as it may be", "answer", None]
    items = spark.createDataFrame([(1, "Small answer"), (2, "here"), (3, "one small answer here")], "item_id long, text string")
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.contained_items(table, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 1), (0, 2), (0, 3), (1, 1)}
    assert {r["doc_id"] for r in decontaminate.without_items(table, items).collect()} == {2, 3, 4}


def test_words_encoded_alone_give_the_tokens_of_whole_texts(monkeypatch):
    r, bits = random.Random(4), ["<|endoftext|>", " <|endoftext|>", " ", "  ", "\n", "a", " word", "é", " 1", "日本", "\t", "."]
    texts = ["".join(r.choice(bits) for _ in range(r.randint(0, 12))) for _ in range(3000)]
    monkeypatch.setattr(segments, "MOST_SEGMENTS", 400)  # words are forgotten and met again
    model = token_files.FastTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i in range(0, len(texts), 100):
        part = texts[i:i + 100]
        ids, first = model.encode(*string_buffers(pa.array(part)))
        assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == [
            model.model.encode(t, add_special_tokens=False).ids for t in part]


def test_new_words_are_encoded_end_to_end():
    model = token_files.FastTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = [" word", "word", " ", " <|endoftext|>", " naïve", "日本", " unheardofword", "\n\n"] * 3
    ids, size = model._encode([w.encode() for w in words])
    each = [model.model.encode(w, add_special_tokens=False).ids for w in words]
    assert size.tolist() == [len(e) for e in each]
    assert ids.tolist() == [i for e in each for i in e]


def test_tokens_read_back(spark, documents, workdir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(documents, path, f"{workdir}/tokens")
    plain, at, expected = Tokenizer.from_file(path), 0, {}
    for d, text, _ in sorted(texts(), key=lambda r: r[0]):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        expected[d] = (at, len(ids), crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        at += len(ids)
    found = token_files.read_tokens(spark, f"{workdir}/tokens").collect()
    assert {r["doc_id"]: (r["start"], r["n_tokens"], crc32(r["ids"])) for r in found} == expected


def test_coder_starts_at_a_checkpoint():
    import numpy as np

    ids = np.random.default_rng(1).zipf(1.3, 100_000) % 900
    coder = token_files.Coder(token_files.scaled_frequencies(np.bincount(ids, minlength=900).astype(float)))
    words, notes = coder.encode(ids)
    assert (coder.decode(words, notes, len(ids)) == ids).all()
    begin = 2 * token_files.CHECKPOINT * token_files.LANES
    assert (coder.decode(words, notes, len(ids), 2) == ids[begin:]).all()


def test_pieces_read_back(spark):
    odd = ["", " ", "  two  spaces ", "a▁b", "<s> <0x41>", "naïve 漢字 🙂\n\tx", "x" * 500, None]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table = spark.createDataFrame([(i, t, [i]) for i, t in enumerate(odd)], "doc_id long, text string, pieces array<int>")
    found = {r["doc_id"]: r["decoded"] for r in pieces.encoded(table, path).collect()}
    assert found == dict(enumerate(odd))


def test_side_by_side_search_finds_best_pieces():
    model = pieces.UnigramPieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for segment in (b" the", b" there", b"  as", "é".encode()):
        best = [-1e9] * len(segment) + [0.0]
        text = {bytes(model.text[model.ends[i]:model.ends[i + 1]]): s for i, s in model.score.items()}
        for i in reversed(range(len(segment))):
            best[i] = max([model.least + best[i + 1]] + [text[segment[i:j]] + best[j] for j in range(
                i + 1, len(segment) + 1) if segment[i:j] in text])
        ids = model.best_of_all([segment])[0].tolist()
        assert ids == model.best(segment)
        assert sum(model.score.get(i, model.least) for i in ids) == pytest.approx(best[0])


@pytest.fixture(scope="module")
def labelled(spark):
    """600 made-up texts: every fifth is toxic, every seventh is shouted junk."""
    r, rows = random.Random(2), []
    for i in range(600):
        words = [r.choice(WORDS) for _ in range(60)]
        if i % 5 == 0:
            words[::15] = [r.choice(("idiot", "moron")) for _ in words[::15]]
        if i % 7 == 0:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), int(i % 5 == 0 and i % 7 > 0), int(i % 7 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_toxicity_on_held_out_rows(spark, labelled):
    model = toxicity.train(labelled, labelled.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    held = toxicity.scored(labelled.where("doc_id % 3 = 0 AND quality = 1"), model).collect()
    assert sum((r["score"] >= 0.5) == r["toxic"] for r in held) >= 0.95 * len(held)
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r["score"] < 0.5 for r in toxicity.scored(empty, model).collect())


def test_one_insult_counts_in_a_long_text(spark, labelled):
    model, r = toxicity.train(labelled, labelled.where("quality = 1").select("doc_id", "toxic")), random.Random(3)
    words = [r.choice(WORDS) for _ in range(20_000)]
    rows = [(0, " ".join(words)), (1, " ".join([*words[:9_000], "idiot", *words[9_000:]]))]
    found = toxicity.scored(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {r["doc_id"]: r["score"] >= 0.5 for r in found} == {0: False, 1: True}


def test_toxicity_does_not_depend_on_broadcast_tables(spark, labelled, monkeypatch):
    def scores():
        model = toxicity.train(labelled, labelled.select("doc_id", "toxic"))
        return {r["doc_id"]: r["score"] for r in toxicity.scored(labelled, model).collect()}

    expected = scores()
    monkeypatch.setattr(toxicity, "small", lambda table: table)
    assert scores() == pytest.approx(expected)


def test_toxic_phrase_of_ordinary_words(spark):
    """Made-up texts that all have the same two words; only in one order are they toxic."""
    r, rows = random.Random(4), []
    for i in range(600):
        words = [r.choice(WORDS[2:]) for _ in range(40)]
        words[20:22] = WORDS[:2] if i % 2 else WORDS[1::-1]
        rows.append((i, " ".join(words), i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id < 400").select("doc_id", "toxic"))
    held = toxicity.scored(table.where("doc_id >= 400"), model).collect()
    assert sum((r["score"] >= 0.5) == r["toxic"] for r in held) >= 0.95 * len(held)


def test_quality_sample_keeps_good_texts(spark, labelled):
    kept = quality.keep_sampled(labelled, labelled.where("quality = 1 AND doc_id % 2 = 0")).collect()
    good = [r for r in kept if r["quality"]]
    assert len(good) >= 0.99 * labelled.where("quality = 1").count() and len(kept) == len(good)


def test_draw_limit_is_exact(spark):
    draws = spark.range(30_000).select((F.col("id") * 0.5).alias("draw"))
    assert quality.draw_limit(draws, 12_345) == (30_000 - 12_345) * 0.5


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert jaccard.jaccard_groups(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert decontaminate.without_items(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert quality.keep_sampled(none, none).count() == 0


def test_segments_in_memory_take_few_bytes():
    memory = segments.SegmentMemory(lambda found: [np.array([int(s)], np.int32) for s in found], np.int32)
    data = np.frombuffer(b"".join(b"%06d" % i for i in range(100_000)), np.uint8)
    starts = np.arange(0, len(data), 6)
    memory(data[:6], starts[:1], starts[:1] + 6)
    tracemalloc.start()
    for _ in range(2):  # the second time all are known
        codes, size = memory(data, starts, starts + 6)
        assert (codes == np.arange(len(starts))).all() and (size == 1).all()
        del codes, size
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 60 * len(starts)
