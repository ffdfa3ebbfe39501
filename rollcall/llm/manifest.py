"""A manifest of a document table: one root hash by which any single row can be checked.

The rows of each source are the leaves of a hash tree, and the sources' roots
those of a last one.  A parent hashes its children's digests one after the
other and keeps a copy of the hash state before each of them.  To check a row
against the root, the state before it is taken up again with the row's new
digest and the siblings to its right; what lies to its left is never hashed
again.

A task climbs several levels at once over a run of consecutive nodes, so a tree
of any size takes a few passes, and no source is ever gathered whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.tables import saved

FANOUT = 3
HEIGHT = 8  # levels that one task climbs

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "key string, place long, members long, name string, digest string"
PATH = "key string, place long, name string, digest string, top string, left array<string>, right array<string>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


class Run:
    """Consecutive nodes of one level and their ancestors up to ``height`` levels above."""

    def __init__(self, digests: list[bytes], height: int) -> None:
        self.levels, self.states = [digests], []
        for _ in range(height):
            parents, states = [], []
            for i in range(0, len(self.levels[-1]), FANOUT):
                state = sha256()
                for child in self.levels[-1][i:i + FANOUT]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.states.append(states)
            self.levels.append(parents)

    def path(self, place: int) -> Iterator[tuple]:
        """On each level up from node ``place``: the state before it, and the siblings to its left and right."""
        for nodes, states in zip(self.levels, self.states):
            first = place - place % FANOUT
            yield states[place], b"".join(nodes[first:place]), b"".join(nodes[place + 1:first + FANOUT])
            place //= FANOUT


def _ordered(nodes: pa.Table, most: int) -> tuple[pa.Table, Run]:
    """The nodes of one run in their order, and the run, at most ``most`` levels high."""
    nodes = nodes.take(pa.array(np.argsort(np.asarray(nodes["place"]))))
    height, members = 0, nodes["members"][0].as_py()
    while members > 1 and height < most:
        height, members = height + 1, -(-members // FANOUT)
    return nodes, Run([d.encode() for d in nodes["digest"].to_pylist()], height)


def _run_root(height: int):
    def run_root(nodes: pa.Table) -> pa.Table:
        first, (_, run), size = nodes.slice(0, 1), _ordered(nodes, height), FANOUT ** height
        return pa.table({"key": first["key"], "place": [first["place"][0].as_py() // size],
                         "members": [-(-first["members"][0].as_py() // size)], "name": pa.array([None], pa.string()),
                         "digest": [run.levels[-1][0].decode()]})
    return run_root


def _run_paths(height: int):
    def run_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
        """Siblings of each node and of all its ancestors; ``above`` has those of the run's root."""
        nodes, run = _ordered(nodes, height)
        sides = [[], []]
        for i in range(len(nodes)):
            levels = list(run.path(i))
            for side, name, at in zip(sides, ("left", "right"), (1, 2)):
                side.append([level[at].decode() for level in levels] + above[name][0].as_py())
        return pa.table({**{c: nodes[c] for c in ("key", "place", "name", "digest")},
                         "top": pa.array([above["top"][0].as_py()] * len(nodes), pa.string()),
                         **{c: pa.array(s, pa.list_(pa.string())) for c, s in zip(("left", "right"), sides)}})
    return run_paths


def _run_checks(height: int):
    def run_checks(rows: pa.Table, above: pa.Table) -> pa.Table:
        """Proof of each row, and the root that follows from the digest it came with."""
        rows, run = _ordered(rows, height)
        sides = zip(*(above[c][0].as_py() for c in ("left", "right")))
        upper = [(sha256(left.encode()), left.encode(), right.encode()) for left, right in sides]
        proofs, roots = [], []
        for i, digest in enumerate(rows["received"].to_pylist()):
            proof, digest = sha256(), digest.encode()
            for state, left, right in (*run.path(i), *upper):
                proof.update(left + right)
                state = state.copy()
                state.update(digest + right)
                digest = state.hexdigest().encode()
            proofs.append(proof.hexdigest())
            roots.append(digest.decode())
        subroot = pa.array([above["top"][0].as_py()] * len(rows), pa.string())
        return pa.table({"doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": subroot,
                         "proof_sha256": proofs, "folded_root": roots})
    return run_checks


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` from 0 on among those with one ``key``, and the number of these as ``members``.

    Rows are dealt by ranges and counted for each range, so that a key with very many rows is spread over tasks.
    """
    kept = saved(rows.repartitionByRange("key", *order).sortWithinPartitions("key", *order)
                 .withColumn("row", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("row", 33)
    counts = kept.groupBy("key", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    by_key = Window.partitionBy("key")
    earlier = F.sum("n").over(by_key.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("key", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(by_key).alias("members"))
    return saved(kept.withColumn("part", part).join(starts, ["key", "part"])
                 .withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift"), "placed")


def _by_run(nodes: DataFrame, height: int):
    return nodes.groupBy("key", F.expr(f"place div {FANOUT ** height}").alias("run"))


def _climbed(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Every level that runs start from, the given one first, and the roots of all keys."""
    most, layers = nodes.agg(F.max("members")).first()[0] or 0, [nodes]
    while True:
        up = _by_run(layers[-1].select("key", "place", "members", "digest"), height).applyInArrow(_run_root(height), NODE)
        up, most = saved(up, "level"), -(-most // FANOUT ** height)
        if most <= 1:
            return layers, up
        layers.append(up)


def _paths(layers: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """Siblings up to the last root for all nodes of the lowest of ``layers``; ``above`` has those of each key's root."""
    for nodes in reversed(layers):
        above = saved(_by_run(nodes, height).cogroup(above.groupBy("key", "place")).applyInArrow(_run_paths(height), PATH), "paths")
    return above


def checked_rows(documents: DataFrame, received: str = "received_text", height: int = HEIGHT) -> DataFrame:
    """Check the text in column ``received`` of each row against a manifest of ``documents``.

    Leaves are hashes of ``doc_id, source, lang, n_chars, text``.  Those of one
    source ascend by ``doc_id``, and sources by their bytes, null first.  Up to
    ``FANOUT`` neighbours have one parent, which hashes their digests.  Returns
    ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for each
    row: its digest, its source's root, the root of all, the hash of its and its
    ancestors' siblings, the root that follows from ``received``, and whether
    that is the root.

    One task climbs ``height`` levels over ``FANOUT ** height`` nodes.  Nulls are hashed as such.  Repeated rows are leaves of their own; rows of a
    source with one ``doc_id`` are ordered by digest.  Other columns are not read, and
    an empty table gives no rows.
    """
    leaves = documents.select(
        "doc_id", F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("key"), row_digest(*COLUMNS).alias("digest"),
        row_digest(*COLUMNS[:-1], F.col(received)).alias("received"))
    rows, subroots = _climbed(_placed(leaves, ["doc_id", "digest", "received"]), height)
    sources = _placed(subroots.select(F.lit("").alias("key"), F.col("key").alias("name"), "digest"), ["name"])
    upper, top = _climbed(sources, height)
    none = F.array().cast("array<string>")
    start = top.select("key", "place", "name", "digest", F.col("digest").alias("top"), none.alias("left"), none.alias("right"))
    above = _paths(upper, start, height).select(
        F.col("name").alias("key"), F.lit(0).cast("long").alias("place"), "name", "digest", F.col("digest").alias("top"),
        "left", "right")
    last = top.first()
    root = F.lit(last["digest"] if last else None).cast("string")
    checked = _by_run(rows[0], height).cogroup(_paths(rows[1:], above, height).groupBy("key", "place")).applyInArrow(
        _run_checks(height), "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")
    return checked.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                          (F.col("folded_root") == root).alias("verified"))
