"""Groups of documents whose word shingles overlap, found by shared partitions.

Two sets with at least the wanted Jaccard similarity differ in a bounded number
``k`` of elements, which depends only on their sizes.  Sets are put into size
bands; in each band the hash domain is cut into ``k`` partitions and ``AGREEING + k / 2``
more, and two similar sets agree on all elements of at least the latter number.
The content of each partition is a signature, which similar sets so share.
No similar pair is missed, and every link is verified on the exact sets.

Passages that very many documents have fill some partitions alone.  A set leaves
out its most frequent signatures, always fewer than a similar set must share.
Frequencies order signatures alike for all sets, so what two similar sets still
share is their rarer ones, and a common passage ties no documents together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.arrays import deal, mix, shingle_sets, slices, string_buffers, unpack
from rollcall.llm.components import components
from rollcall.llm.tables import bucket_count, saved, small

AGREEING = 40
MOST_AGREEING = 65_000     # fits in the two bytes that are stored of it
FREQUENT = 1_000_000      # signatures whose frequency is known to every task
PAIRED_GROUP = 32
BLOCK_DOCUMENTS = 256
COLUMNS_AT_ONCE = 4096


@dataclass(frozen=True)
class Bands:
    """Size bands for a similarity of ``percent``/100: bounds, partitions and allowed differences."""

    percent: int

    def table(self, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest size, number of partitions and most differing elements of each band up to ``largest``."""
        share = Fraction(self.percent, 100)
        tops, low = [0], 1
        while tops[-1] < largest:
            tops.append(int(low / share))
            low = tops[-1] + 1
        tops += [int(low / share)]
        differ = [int((1 - share) / (1 + share) * 2 * t) for t in tops]
        parts = [1 if d == 0 else d + min(AGREEING + d // 2, MOST_AGREEING) for d in differ]
        return np.array(tops), np.array(parts), np.array(differ)


@dataclass(frozen=True)
class Frequencies:
    """How often the most frequent signatures occur; the others count 0.

    ``keys`` have the signature's bucket in their upper half and its own lower half.
    """

    keys: np.ndarray
    counts: np.ndarray
    buckets: int

    def of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        half = np.uint64(32)
        keys = (keys >> half) % np.uint64(self.buckets) << half | keys & np.uint64(0xFFFFFFFF)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.counts[at], 0)

    def left_out(self, keys: np.ndarray, rows: np.ndarray, needs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which signatures their sets leave out, and how many the set of each leaves out."""
        count = self.of(keys)
        often = np.flatnonzero(count)
        often = often[np.lexsort((keys[often], -count[often], rows[often]))]
        place = np.arange(len(often)) - np.searchsorted(rows[often], rows[often])
        out = np.zeros(len(keys), bool)
        out[often[place < needs[often] - 1]] = True
        return out, np.bincount(rows, out, rows.max(initial=-1) + 1).astype(np.int64)[rows]


def signatures(elements: np.ndarray, first: np.ndarray, bands: Bands,
               known: Frequencies | None = None) -> tuple[np.ndarray, ...]:
    """Partition signatures of many sets, the row of each, how many a similar set must share, and how many are left out.

    A set takes part in its own size band and the next larger one.  Partitions
    in which a set has no element give no signature and lower that number,
    unless it has so many of them that a similar set might agree only there.
    """
    size = np.diff(first)
    rows = np.flatnonzero(size)
    if not len(rows):
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    tops, parts, differ = bands.table(int(size.max()))
    own = np.searchsorted(tops, size)
    found = []
    for step in (0, 1):
        band = own + step
        n = np.where(size > 0, parts[band], 0)
        base = np.concatenate([[0], np.cumsum(n)])
        row = np.repeat(np.arange(len(size)), size)
        at = base[row] + (mix(elements + band[row].astype(np.uint64)) % n[row].astype(np.uint64)).astype(np.int64)
        total, count = np.zeros(base[-1], np.uint64), np.zeros(base[-1], np.int32)
        np.add.at(total, at, mix(elements))
        np.add.at(count, at, 1)
        row = np.repeat(np.arange(len(size)), n)
        part = (np.arange(base[-1]) - base[row]).astype(np.uint64)
        empty = np.bincount(row, count == 0, len(size))
        use = (count > 0) | (empty >= n - differ[band])[row]
        label = mix(part * np.uint64(1 << 20) + band[row].astype(np.uint64))
        keys, row = mix(total + label)[use], row[use]
        need = np.maximum(n - differ[band] - empty, 1).astype(np.int64)[row]
        out, dropped = known.left_out(keys, row, need) if known else (np.zeros(len(keys), bool), np.zeros_like(row))
        found.append((keys[~out], row[~out], need[~out], dropped[~out]))
    return tuple(map(np.concatenate, zip(*found)))


def _groups(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows sorted by key and first value; with them each row's group start, place in the group and group size."""
    order = np.lexsort((values[0], keys))
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    size = np.diff(np.append(new, len(keys)))
    start = np.repeat(new, size)
    return keys, *(v[order] for v in values), start, np.arange(len(keys)) - start, np.repeat(size, size)


def shared_signatures(keys: np.ndarray, ids: np.ndarray, needs: np.ndarray, dropped: np.ndarray) -> np.ndarray:
    """Pairs of ids with equal keys as rows (larger, smaller, number of keys, number needed).

    Up to ``PAIRED_GROUP`` ids with one key are paired with each other.  Of more,
    each is tied to the smallest, whatever else the two share.
    """
    keys, ids, needs, dropped, start, at, size = _groups(keys, ids, needs, dropped)
    few, many = size <= PAIRED_GROUP, (size > PAIRED_GROUP) & (at > 0)
    found = [np.stack([ids[many], ids[start[many]], np.ones(many.sum(), np.int64), np.ones(many.sum(), np.int64)], 1)]
    for back in range(1, PAIRED_GROUP):
        x = np.flatnonzero(few & (at >= back))
        # Of what two sets share, no more is missing than one of them left out.
        need = np.maximum(needs[x], needs[x - back]) - np.maximum(dropped[x], dropped[x - back])
        found.append(np.stack([ids[x], ids[x - back], np.ones(len(x), np.int64), np.maximum(need, 1)], 1))
    found = np.concatenate(found)
    found = found[found[:, 0] != found[:, 1]]
    order = np.lexsort((found[:, 1], found[:, 0]))
    found = found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
    at = np.flatnonzero(new)
    if len(at):
        found = np.column_stack([found[at, :2], np.add.reduceat(found[:, 2], at), np.minimum.reduceat(found[:, 3], at)])
    return found


def cell_counts(elements: np.ndarray) -> bytes:
    """How many elements of a set fall into each cell of the hash domain, about one cell for each.

    What two sets' counts differ by in sum is never more than the number of
    elements that only one of them has.
    """
    bits = min(max(len(elements).bit_length(), 6), 13)
    cells = np.bincount((elements >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(cells, 255).astype(np.uint8).tobytes()


def _set_sizes(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = string_buffers(batch.column(1))
            for a, b in slices(offsets):
                sets, first = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size)
                sums = [np.concatenate([[0], np.cumsum(mix(sets + np.uint64(s)), dtype=np.uint64)]) for s in (1, 2)]
                keys = [(x[first[1:]] - x[first[:-1]]).view(np.int64) for x in sums]
                cells = [cell_counts(sets[first[i]:first[i + 1]]) for i in range(b - a)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(np.diff(first)), *map(pa.array, keys), pa.array(cells, pa.binary())],
                    ["doc_id", "n_shingles", "key_a", "key_b", "cells"])
    return run


def _dealt(keys: np.ndarray, buckets: int, *values: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Deal signatures by their upper halves; only the lower halves are packed, with ``values`` beside them.

    Within a bucket these tell signatures apart but for a few in a million, and
    what such a mix-up adds is a pair to compare, never a link.
    """
    bucket, columns = deal(keys >> np.uint64(32), buckets, keys.astype(np.uint32), *values)
    return bucket, columns[1:]


def _counted_signatures(size: int, bands: Bands, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = string_buffers(batch.column(0))
            for a, b in slices(offsets):
                sets, first = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size)
                bucket, columns = _dealt(np.sort(signatures(sets, first, bands)[0]), buckets)
                yield pa.RecordBatch.from_arrays([pa.array(bucket), *columns], ["bucket", "keys"])
    return run


def _frequent_signatures(table: pa.Table) -> pa.Table:
    """Signatures of a bucket that more than ``PAIRED_GROUP`` sets have, with the bucket in their upper half."""
    keys, n = np.unique(unpack(table["keys"], np.uint32), return_counts=True)
    often = n > PAIRED_GROUP
    return pa.table({"key": keys[often].astype(np.int64) + (table["bucket"][0].as_py() << 32), "n": n[often]})


def _frequencies(texts: DataFrame, size: int, bands: Bands, buckets: int) -> Frequencies:
    """Frequencies of at most ``FREQUENT`` signatures.  They decide how fast links are found, not which.

    Every signature is counted over all texts: one that is spread thinly over
    a large table would tie as many unrelated documents together as any other.
    """
    packed = texts.select("text").mapInArrow(_counted_signatures(size, bands, buckets), "bucket int, keys binary")
    counts = packed.groupBy("bucket").applyInArrow(_frequent_signatures, "key long, n long")
    most = counts.orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow()
    keys, n = np.asarray(most["key"]).astype(np.uint64), np.asarray(most["n"]).astype(np.int64)
    order = np.argsort(keys)
    return Frequencies(keys[order], n[order], buckets)


def _signature_rows(size: int, bands: Bands, buckets: int, known: Frequencies):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = string_buffers(batch.column(1))
            for a, b in slices(offsets):
                sets, first = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size)
                keys, row, needs, dropped = signatures(sets, first, bands, known)
                keys, own, needs, dropped, start, at, _ = _groups(keys, ids[a:b][row], needs, dropped)
                # Of a large group the first ones stand for all; the others are tied to its smallest id.
                rest = at > PAIRED_GROUP
                near = np.unique(np.stack([own[rest], own[start[rest]]], 1), axis=0)
                for kind, (bucket, columns) in enumerate((
                        _dealt(keys[~rest], buckets, own[~rest], needs[~rest].astype(np.uint16), dropped[~rest].astype(np.uint16)),
                        deal(near[:, 0].astype(np.uint64), buckets, near[:, 1], *[np.ones(len(near), np.uint16)] * 2))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket), pa.array(np.full(len(bucket), kind, np.int32)), *columns],
                        ["bucket", "kind", "keys", "ids", "needs", "dropped"])
    return run


def _bucket_edges(table: pa.Table) -> pa.Table:
    """Pairs of documents of a bucket that share signatures, and those tied before."""
    kind = np.asarray(table["kind"])
    fresh, known = (table.filter(pa.array(kind == k)) for k in (0, 1))
    pairs = shared_signatures(unpack(fresh["keys"], np.uint32), unpack(fresh["ids"], np.int64),
                              *(unpack(fresh[c], np.uint16).astype(np.int64) for c in ("needs", "dropped")))
    old = np.stack([unpack(known[c], np.int64) for c in ("keys", "ids")], 1)
    pairs = np.concatenate([pairs, np.column_stack([old, np.ones_like(old)])])
    return pa.table({c: pairs[:, i] for i, c in enumerate(("u", "v", "n", "needed"))})


def thinned(pairs: DataFrame) -> DataFrame:
    """Edges ``(u, v)`` that connect the same nodes as ``pairs``, which have ``u > v``.

    All smaller partners of a node are tied to the smallest of them.  Nodes that
    are all paired with each other keep one edge each.
    """
    least = F.min("v").over(Window.partitionBy("u"))
    return pairs.select("u", "v", least.alias("least")).select(
        F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v")).where("u != v").distinct()


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets, as matrix products over shared elements."""
    sets = left + right
    values, code = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(code, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    keep = shared[code]
    row, column = row[keep], column[code[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(left), len(right)), np.float64)
    for start in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        marks = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        marks[row[a:b], column[a:b] - start] = 1
        out += marks[:len(left)] @ marks[len(left):].T
    return out


def _forest(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> pa.Table:
    """An edge from each node to the smallest one it reaches over ``linked``, instead of every link."""
    most = np.iinfo(np.int64).max
    low, high, before = left, right, None
    while before is None or (low != before).any():
        before = low
        high = np.minimum(high, np.where(linked, low[:, None], most).min(0))
        low = np.minimum(low, np.where(linked, high[None, :], most).min(1))
    u, v = np.concatenate([left, right]), np.concatenate([low, high])
    return pa.table({"u": u[u != v], "v": v[u != v]})


def _sides(table: pa.Table) -> list[np.ndarray]:
    """Rows of the two blocks of a pair; a block paired with itself is both."""
    side = np.asarray(table["side"])
    return [np.flatnonzero(side == s) for s in ((0, 1) if (side == 1).any() else (0, 0))]


def _possible_links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Pairs of two blocks that the counts in their cells don't rule out, thinned like links."""
        cells = [np.frombuffer(x.as_buffer(), np.uint8).astype(np.int16) for x in table["payload"]]
        least = min(len(c) for c in cells)
        cells = np.stack([c.reshape(least, -1).sum(1, dtype=np.int16) for c in cells])
        ids, size = np.asarray(table["doc_id"]), np.asarray(table["n_shingles"])
        left, right = _sides(table)
        both = size[left][:, None] + size[right][None, :]
        apart = np.array([np.abs(cells[right] - cells[i]).sum(1, dtype=np.int64) for i in left]).reshape(both.shape)
        return _forest(ids[left], ids[right], apart * (100 + percent) <= (100 - percent) * both)
    return run


def _block_links(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Links between two blocks of one family, thinned to one edge for each document."""
        data, offsets = string_buffers(table["payload"])
        sets, first = shingle_sets(data, offsets, size)
        ids, rows = np.asarray(table["doc_id"]), _sides(table)
        left, right = ([sets[first[i]:first[i + 1]] for i in r] for r in rows)
        if not left or not right:
            return pa.table({"u": pa.array([], pa.int64()), "v": pa.array([], pa.int64())})
        common = _overlaps(left, right)
        union = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :] - common
        return _forest(ids[rows[0]], ids[rows[1]], 100 * common >= percent * union)
    return run


def _in_blocks(members: DataFrame, payload: DataFrame, compare) -> DataFrame:
    """Components that ``compare`` finds within families, looking at two blocks of one family at a time.

    ``members`` has ``doc_id, component, band, n_shingles``, ``payload`` has
    ``doc_id, payload``.  Blocks hold documents of one size band, and only those
    of the same or neighbouring bands are paired.
    """
    blocks = saved(members.groupBy("component", "band").count().select(
        "component", "band", F.ceil(F.col("count") / BLOCK_DOCUMENTS).cast("int").alias("blocks")), "blocks")
    upper = blocks.select("component", (F.col("band") - 1).alias("band"), F.col("blocks").alias("above"))
    lower = blocks.select("component", (F.col("band") + 1).alias("band"), F.col("blocks").alias("below"))
    placed = members
    for table, how in ((blocks, "inner"), (upper, "left"), (lower, "left")):
        placed = placed.join(small(table), ["component", "band"], how)
    placed = placed.withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    pairs = F.expr("""concat(
        transform(sequence(0, blocks - 1), b -> struct(band AS x, least(own, b) AS i, band AS y,
                                                       greatest(own, b) AS j, int(own > b) AS side)),
        if(above IS NULL, array(), transform(sequence(0, above - 1), b ->
            struct(band AS x, own AS i, band + 1 AS y, b AS j, 0 AS side))),
        if(below IS NULL, array(), transform(sequence(0, below - 1), b ->
            struct(band - 1 AS x, b AS i, band AS y, own AS j, 1 AS side))))""")
    placed = placed.select("doc_id", "component", "n_shingles", pairs.alias("pairs"))
    # Few documents are in a family; only their payload moves.
    wanted = payload.join(small(members.select("doc_id")), "doc_id", "left_semi")
    rows = wanted.join(placed, "doc_id").select(
        "doc_id", "component", "n_shingles", "payload", F.explode("pairs").alias("p")).select(
        "doc_id", "component", "n_shingles", "payload", "p.*")
    return components(rows.groupBy("component", "x", "i", "y", "j").applyInArrow(compare, "u long, v long"))


def jaccard_groups(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id)`` for each row of ``documents``.

    Two documents are linked if ``100 * |A & B| >= percent * |A | B|`` for their
    sets of ``shingle``-word runs; A-Z count as a-z.  ``component_id`` is the
    smallest ``doc_id`` reachable over links.  Texts with fewer words have one
    shingle, the whole sequence.  Null, empty and blank texts have an empty set
    and are linked with nothing.  Rows without ``doc_id`` are returned with a
    null component.  Only ``doc_id`` and ``text`` are read.

    Documents with equal sets are one node.  Nodes that share a signature form
    families, which counts of elements in cells then split up where they rule
    links out.  What is left is compared exactly.  Both steps look at a family
    in blocks of about ``BLOCK_DOCUMENTS``; each pair of blocks whose sizes
    allow a link is a group of its own, so no family is ever gathered whole.
    """
    spark, bands = documents.sparkSession, Bands(percent)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = saved(texts.mapInArrow(_set_sizes(shingle), "doc_id long, n_shingles long, key_a long, "
                                   "key_b long, cells binary"), "sets")
    known = sets.where("doc_id IS NOT NULL AND n_shingles > 0")
    nodes = known.groupBy("key_a", "key_b", "n_shingles").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n"), F.first("cells").alias("cells"))
    nodes = saved(nodes, "nodes")

    copies = small(saved(known.join(nodes.where("n > 1"), ["key_a", "key_b", "n_shingles"])
                         .where("doc_id != node").select("doc_id", "node").distinct(), "copies"))
    firsts = texts.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti")
    weight = known.agg(F.sum("n_shingles")).first()[0]
    buckets = bucket_count(spark, 4 * (weight or 0))
    packed = firsts.mapInArrow(_signature_rows(shingle, bands, buckets, _frequencies(firsts, shingle, bands, buckets)),
                               "bucket int, kind int, keys binary, ids binary, needs binary, dropped binary")
    shared = packed.groupBy("bucket").applyInArrow(_bucket_edges, "u long, v long, n long, needed long")
    # Dealt by the larger node, the pairs can be added up and thinned in one place.
    families = components(thinned(shared.repartition("u").groupBy("u", "v").agg(
        F.sum("n").alias("n"), F.min("needed").alias("needed")).where("n >= needed").select("u", "v")))

    tops = bands.table(nodes.agg(F.max("n_shingles")).first()[0] or 1)[0]
    band = F.expr(f"aggregate(array({','.join(map(str, tops))}), 0, (n, t) -> n + int(t < n_shingles))")
    named = nodes.select(F.col("node").alias("doc_id"), "n_shingles", band.alias("band"))

    def members(found: DataFrame) -> DataFrame:
        return saved(found.withColumnRenamed("node", "doc_id").join(named, "doc_id"), "members")

    cells = nodes.select(F.col("node").alias("doc_id"), F.col("cells").alias("payload"))
    possible = members(_in_blocks(members(families), cells, _possible_links(percent)))
    links = _in_blocks(possible, firsts.withColumnRenamed("text", "payload"), _block_links(shingle, percent))

    linked = nodes.join(links, "node", "left").select(
        "key_a", "key_b", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return (sets.drop("cells").join(linked.where("n_shingles > 0"), ["key_a", "key_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def first_of_each_group(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those linked to a document with a smaller ``doc_id``.

    Of repeated rows with one ``doc_id`` all stay, as do rows without ``doc_id``.
    """
    groups = jaccard_groups(documents, shingle, percent)
    later = saved(groups.where("component_id != doc_id").select("doc_id").distinct(), "later")
    return documents.join(small(later), "doc_id", "left_anti").select(documents.columns)
