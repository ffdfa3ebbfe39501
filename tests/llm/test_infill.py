"""Texts with their middle moved, against a plain version; all texts are made up for the test."""

import random
import re
from hashlib import sha256

import numpy as np

from rollcall.llm import infill

UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def texts():
    r = random.Random(3)
    odd = [None, "", " ", "\n\n ", "a", " a", "a ", "é", "<P>", "x <S> y", "<M", "<P >", "\x1c   x", "日本語 テキスト 😀 ", "a" * 9999]
    letters = "ab é日😀<>PSM \n\t\x0b"
    return odd + ["".join(r.choice(letters) for _ in range(r.choice((3, 40, 900)))) for _ in range(400)] + ["w é " * 50_000]


def test_rank_search():
    chars = np.random.default_rng(1).integers(1, 30, 5000)
    found = infill.SkipList(chars)
    for rank in (0, 1, 15, 16, 17, 255, 256, 257, 4096, 4999, 5000):
        assert found.chars_before(rank) == chars[:rank].sum()
    assert infill.SkipList(chars[:0]).chars_before(0) == 0


def plain(doc_id, text):
    text = text or ""
    units = re.findall(UNIT, text)
    h = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), output, text


def test_whole_texts(spark):
    rows = [*enumerate(texts()), (None, "one two three"), (7, " a"), (7, " a")]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, output string")
    cut = infill.fill_in_middle(table)
    found = cut.withColumn("restored", infill.restored("output", "form")).collect()
    assert sorted(map(tuple, found), key=str) == sorted((plain(*row) for row in rows), key=str)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(table.limit(0)).collect() == []
