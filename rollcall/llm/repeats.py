"""Removal of passages that an earlier document already has, by column-wise suffix sorting.

Every window of ``WINDOW`` bytes is sorted together with all equal ones in a
collection of short strings, as in multi-string Burrows-Wheeler construction:
each round puts one more symbol in front of every string, sorts the strings
stably by it, and updates the common prefix of neighbours from the last round.
Neighbours that share ``WINDOW`` symbols hold a repeated window.

To keep equal windows together without moving each window by itself, a window
belongs to its anchor, the ``ANCHOR`` bytes in it with the smallest hash.
Neighbouring windows mostly share their anchor and travel as one string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import deal, kgram_hashes, mix, slices, string_buffers, unpack
from rollcall.llm.tables import bucket_count, saved, small

WINDOW = 50
ANCHOR = 20
REACH = WINDOW - ANCHOR
WIDTH = WINDOW + REACH
PAD = 0xFF  # never occurs in UTF-8
FILTER_BITS = 30
PLACE_BITS = 28
STRINGS_AT_ONCE = 4096
BYTES_AT_ONCE = 1 << 19


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of window starts with one anchor: first and last start, anchor place, anchor hash, row."""
    size = np.diff(offsets)
    if not len(data) or size.max() < WINDOW:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none
    gram = kgram_hashes(data, ANCHOR)
    place = np.uint64((1 << PLACE_BITS) - 1)
    least = (gram & ~place) | np.arange(len(gram), dtype=np.uint64)
    have = 1
    while have < REACH + 1:
        step = min(have, REACH + 1 - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    anchor = (least & place).astype(np.int64)
    inside = np.zeros(len(anchor) + 1, np.int32)
    rows = np.flatnonzero(size >= WINDOW)
    inside[offsets[rows]] += 1
    np.add.at(inside, offsets[rows + 1] - WINDOW + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    start = inside.copy()
    start[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
    end = inside.copy()
    end[:-1] &= ~inside[1:] | (anchor[1:] != anchor[:-1])
    first, last = np.flatnonzero(start), np.flatnonzero(end)
    return first, last, anchor[first], gram[anchor[first]], np.searchsorted(offsets, first, "right") - 1


def repeated_windows(strings: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a padded symbol matrix, the bit mask of windows that a row with a smaller id has too.

    One round per column, from the last to the first.  ``common`` holds how
    many symbols each string shares with the one sorted before it.
    """
    n = len(strings)
    order, common, mask = np.arange(n), np.zeros(n, np.uint8), np.zeros(n, np.int64)
    real = strings != PAD
    low, high = real.argmax(1), WIDTH - real[:, ::-1].argmax(1)
    columns = np.ascontiguousarray(strings.T)
    for at in range(WIDTH - 1, -1, -1):
        symbol = columns[at][order]
        move = np.argsort(symbol, kind="stable")
        levels = [common]  # minima over 1, 2, 4, ... neighbours
        while 2 << len(levels) <= 2 * n:
            half = 1 << (len(levels) - 1)
            top = levels[-1].copy()
            top[half:] = np.minimum(top[half:], levels[-1][:-half])
            levels.append(top)
        levels = np.concatenate(levels)
        symbol = symbol[move]
        same = np.flatnonzero(symbol[1:] == symbol[:-1]) + 1
        before, now = move[same - 1], move[same]
        span = now - before
        level = np.frexp(span)[1].astype(np.int64) - 1
        shared = np.minimum(levels[level * n + now], levels[level * n + before + (1 << level)])
        common = np.zeros(n, np.uint8)
        common[same] = np.minimum(shared, WINDOW - 1) + 1
        order = order[move]
        if at <= REACH:
            whole = (low[order] <= at) & (high[order] >= at + WINDOW)
            group = np.flatnonzero(common < WINDOW)
            own = np.where(whole, ids[order], np.iinfo(np.int64).max)
            least = np.repeat(np.minimum.reduceat(own, group), np.diff(np.append(group, n)))
            mask[order[whole & (least < own)]] |= 1 << at
    return mask


def _slots(grams: np.ndarray, bits: int) -> np.ndarray:
    return mix(grams) >> np.uint64(64 - bits)


def _anchor_slots(bits: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter slots of all anchors; at most twice each, the second time if several rows have it."""
        for batch in batches:
            data, offsets = string_buffers(batch.column(0))
            for a, b in slices(offsets, BYTES_AT_ONCE):
                _, _, _, gram, row = anchored_runs(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                slot = np.unique(_slots(gram, bits) << np.uint64(32) | row.astype(np.uint64)) >> np.uint64(32)
                third = np.zeros(len(slot), bool)
                third[2:] = slot[2:] == slot[:-2]
                slot = slot[~third].astype(np.uint32)
                part = slot // np.uint32(max((1 << bits) // buckets, 1))
                cut = np.searchsorted(part, np.arange(part.max() + 2 if len(part) else 1))
                for i in np.flatnonzero(np.diff(cut)):
                    yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()),
                                                      pa.array([slot[cut[i]:cut[i + 1]].tobytes()])], ["part", "slots"])
    return run


def _shared_slots(table: pa.Table) -> pa.Table:
    """Slots that at least two rows have, as packed bits from the first byte on."""
    slot = np.sort(unpack(table["slots"], np.uint32))
    slot = np.unique(slot[1:][slot[1:] == slot[:-1]])
    start = int(slot[0]) // 8 if len(slot) else 0
    marks = np.zeros((int(slot[-1]) // 8 - start + 1) * 8 if len(slot) else 0, np.uint8)
    marks[slot - np.uint32(start * 8)] = 1
    return pa.table({"start": pa.array([start], pa.int64()), "bits": pa.array([np.packbits(marks).tobytes()])})


def _strings(shared, bits: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Strings around shared anchors (kind 0), and windows already known to be repeated (kind 1)."""
        marks = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            data, offsets = string_buffers(batch.column(2))
            ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for a, b in slices(offsets, BYTES_AT_ONCE):
                part, bound = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                first, last, anchor, gram, row = anchored_runs(part, bound)
                slot = _slots(gram, bits).astype(np.int64)
                keep = np.flatnonzero(marks[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1)
                first, last, anchor, gram, row = (x[keep] for x in (first, last, anchor, gram, row))
                text = np.full((len(anchor), WIDTH), PAD, np.uint8)
                for i in range(0, len(anchor), STRINGS_AT_ONCE):
                    rows = slice(i, i + STRINGS_AT_ONCE)
                    place = np.arange(WIDTH) + (anchor[rows] - REACH)[:, None]
                    inside = (place >= first[rows, None]) & (place < last[rows, None] + WINDOW)
                    text[rows][inside] = part[place[inside]]
                doc, begin = ids[a:b][row], anchor - REACH - bound[row]
                # A string that a smaller id of this slice has too needs no comparison.
                whole = np.ascontiguousarray(text).view(np.uint64)
                digest = np.zeros(len(text), np.uint64)
                for i in range(whole.shape[1]):
                    digest = mix(digest ^ whole[:, i]) + np.uint64(i)
                order = np.lexsort((doc, digest))
                new = np.concatenate([[True], digest[order][1:] != digest[order][:-1]])[:len(order)]
                lead = np.empty(len(order), np.int64)
                lead[order] = order[new][np.cumsum(new) - 1] if len(order) else order
                known = (doc > doc[lead]) & (whole == whole[lead]).all(1)
                windows = ((np.int64(1) << (last - first + 1)) - 1) << (first - anchor + REACH)
                for kind, rows in enumerate((np.flatnonzero(~known), np.flatnonzero(known))):
                    lines = text[rows].view(f"V{WIDTH}").ravel() if kind == 0 else windows[rows]
                    bucket, columns = deal(gram[rows] if kind == 0 else keys[a:b][row[rows]].view(np.uint64), buckets,
                                           doc[rows], keys[a:b][row[rows]], begin[rows], lines)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket), pa.array(np.full(len(bucket), kind, np.int32)), *columns[1:]],
                        ["bucket", "kind", "docs", "keys", "begins", "lines"])
    return run


def _sorted_bucket(buckets: int):
    def run(table: pa.Table) -> pa.Table:
        """Repeated windows of a bucket's strings, dealt out anew by document."""
        kind = np.asarray(table["kind"])
        parts = []
        for k in (0, 1):
            of = table.filter(pa.array(kind == k))
            doc, key, begin = (unpack(of[c], np.int64) for c in ("docs", "keys", "begins"))
            if k == 0:
                text = unpack(of["lines"], np.uint8).reshape(-1, WIDTH)
                mask = repeated_windows(text, doc) if len(text) else np.zeros(0, np.int64)
            else:
                mask = unpack(of["lines"], np.int64)
            parts.append([x[mask != 0] for x in (doc, key, begin, mask)])
        doc, key, begin, mask = (np.concatenate(x) for x in zip(*parts))
        bucket, columns = deal(mix(doc.view(np.uint64)), buckets, doc, key, begin, mask)
        return pa.table([pa.array(bucket), *columns[1:]], ["bucket", "docs", "keys", "begins", "masks"])
    return run


def _document_spans(table: pa.Table) -> pa.Table:
    """Removed spans of each document: maximal runs of covered bytes as (start, end) pairs."""
    doc, key, begin, mask = (unpack(table[c], np.int64) for c in ("docs", "keys", "begins", "masks"))
    hit = (mask[:, None] >> np.arange(REACH + 1)) & 1 == 1
    start = (begin[:, None] + np.arange(REACH + 1))[hit]
    doc, key = np.repeat(doc, hit.sum(1)), np.repeat(key, hit.sum(1))
    order = np.lexsort((start, key, doc))
    doc, key, start = doc[order], key[order], start[order]
    row = np.ones(len(doc), bool)
    row[1:] = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])
    new = row.copy()
    new[1:] |= start[1:] > start[:-1] + WINDOW
    at = np.flatnonzero(new)
    end = start[np.append(at[1:], len(start)) - 1] + WINDOW if len(at) else start
    rows = np.flatnonzero(row[at])
    spans = np.stack([start[at], end], 1)
    cuts = np.append(rows, len(at))
    return pa.table({"doc_id": doc[at][rows], "key": key[at][rows],
                     "spans": pa.array([spans[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())})


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``(doc_id, key, spans)`` of documents with passages that a smaller ``doc_id`` has, in UTF-8 bytes.

    ``documents`` has ``doc_id``, ``key`` (a hash of the text) and ``text``.
    Anchors are first counted in a filter of at most ``2 ** FILTER_BITS`` bits;
    only strings around anchors that may occur in two documents are sorted.
    """
    spark = documents.sparkSession
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = bucket_count(spark, total)
    bits = min(FILTER_BITS, max(16, int(total).bit_length() - 1))
    slots = (documents.select("text").mapInArrow(_anchor_slots(bits, buckets), "part int, slots binary")
             .groupBy("part").applyInArrow(_shared_slots, "start long, bits binary"))
    marks = np.zeros((1 << bits) // 8 + 1, np.uint8)
    for r in slots.toLocalIterator():
        marks[r["start"]:r["start"] + len(r["bits"])] |= np.frombuffer(r["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(marks.tobytes())
    strings = documents.select("doc_id", "key", "text").mapInArrow(
        _strings(shared, bits, buckets), "bucket int, kind int, docs binary, keys binary, begins binary, lines binary")
    found = strings.groupBy("bucket").applyInArrow(
        _sorted_bucket(buckets), "bucket int, docs binary, keys binary, begins binary, masks binary")
    return found.groupBy("bucket").applyInArrow(_document_spans, "doc_id long, key long, spans binary")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text, with its counts and digest."""
    for whole in batches:
        _, bounds = string_buffers(whole.column(1))
        for a, b in slices(bounds, BYTES_AT_ONCE):
            batch = whole.slice(a, b - a)
            data, offsets = string_buffers(batch.column(1))
            out = []
            for i, (spans, copy) in enumerate(zip(batch.column(2), batch.column(3))):
                text = data[offsets[i]:offsets[i + 1]]
                if copy.as_py() and len(text) >= WINDOW:
                    pairs = np.array([[0, len(text)]])
                else:
                    pairs = np.frombuffer(spans.as_py() or b"", np.int64).reshape(-1, 2)
                ends = [0, *pairs.ravel().tolist(), len(text)]
                kept = b"".join(text[x:y].tobytes() for x, y in zip(ends[::2], ends[1::2]))
                out.append((len(text), len(text) - len(kept), len(pairs), hashlib.sha256(kept).hexdigest(),
                            kept.decode("utf-8", "ignore")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(
                    zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())))],
                ["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def cut_repeats(documents: DataFrame) -> DataFrame:
    """Each row as struct ``row`` with ``n_bytes, n_removed, n_spans, kept_sha256, kept``.

    A byte goes if a 50-byte string that covers it also starts in a document
    with a smaller ``doc_id``.  ``kept`` is the rest as text, without characters
    cut in half.  A null text counts as empty.  Rows without ``doc_id`` neither
    lose nor cause anything; rows that share an id never affect each other.

    Copies of whole texts are settled by their hashes; only the first of each
    group of copies is sorted.
    """
    keys = ["key", "check", "length"]
    named = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text",
                             F.xxhash64("text").alias("key"), F.hash("text").alias("check"),
                             F.octet_length("text").alias("length"))
    same = named.where("doc_id IS NOT NULL AND length > 0").groupBy(keys).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    same = small(saved(same, "copies"))
    marked = named.join(same.drop("last"), keys, "left").withColumn(
        "copy", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)))
    spans = saved(repeated_spans(marked.where("NOT copy AND doc_id IS NOT NULL").select("doc_id", "key", "text")),
                  "spans")
    ready = marked.join(small(spans), ["doc_id", "key"], "left").select("row", "text", "spans", "copy")
    kind = ready.schema["row"].dataType.simpleString()
    return ready.mapInArrow(_cut, f"row {kind}, n_bytes long, n_removed long, n_spans long, "
                                  "kept_sha256 string, kept string")


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``; rows of which nothing is left go.

    A column ``n_chars`` is brought up to date if there is one.
    """
    left = cut_repeats(documents).where("n_removed < n_bytes OR n_bytes = 0")
    new = {"text": F.when(F.col("row.text").isNotNull(), F.col("kept")).alias("text"),
           "n_chars": F.length("kept").cast("long").alias("n_chars")}
    return left.select(*[new.get(c, F.col("row").getField(c).alias(c)) for c in documents.columns])
