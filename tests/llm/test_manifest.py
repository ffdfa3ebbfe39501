"""The manifest against a plain hash tree; all rows are made up for the test."""

from hashlib import sha256

import pytest

from rollcall.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, digest string"


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """The root over ``nodes``, and for each of them the siblings up to it as (left, right)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 3
            paths[i].append((nodes[first:place], nodes[place + 1:first + 3]))
            at[i] = place // 3
        nodes = [H(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def made_up_rows():
    rows = [(i * 7 % 97, s, "en", i, f"text\n{i}") for s, n in ((None, 1), ("a", 40), ("é", 3), ("", 10), ("B", 4))
            for i in range(n)]
    rows += [(500, "a", None, None, None), (501, "a", "en", 1, ""), (501, "a", "en", 1, ""), (None, "a", "en", 1, "é" * 9999)]
    return [(*r, None if r[4] is None else r[4].replace("\n", "") if i % 2 else r[4], "other")
            for i, r in enumerate(rows)]


@pytest.mark.parametrize("height", [8, 1, 2])
def test_every_row_against_a_plain_tree(spark, height):
    rows = made_up_rows()
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in sources[s]]) for s in names}
    root, upper = tree([trees[s][0] for s in names])
    expected = []
    for s, above in zip(names, upper):
        for row, path in zip(sources[s], trees[s][1]):
            folded = leaf((*row[:4], row[5]))
            for left, right in path + above:
                folded = H(*left, folded, *right)
            proof = H(*(d for left, right in path + above for d in left + right))
            expected.append((row[0], leaf(row), trees[s][0], root, proof, folded, folded == root))
    found = manifest.checked_rows(spark.createDataFrame(rows, SCHEMA), height=height)
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)
    assert {r[6] for r in expected} == {True, False}


def test_no_rows_and_one(spark):
    assert manifest.checked_rows(spark.createDataFrame([], SCHEMA)).collect() == []
    one = manifest.checked_rows(spark.createDataFrame([(1, "s", "en", 2, "ab", "ab", "")], SCHEMA)).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["verified"] and one["proof_sha256"] == H()
