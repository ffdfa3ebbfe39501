"""Token ids of a corpus in compressed blocks, written and read in parallel.

Ids are coded with a static range asymmetric numeral system.  One frequency
table, counted over the whole corpus, serves all blocks.  A block holds whole
documents.  Its ids are dealt to ``LANES`` coders that run side by side and
write into one stream of 32-bit words.  Every ``CHECKPOINT`` steps the block
notes the coders' states, so that reading can start there as well.

A stored corpus is a folder with two Parquet tables, ``frequencies`` (id,
frequency) and ``blocks``:

====================  =====================================================
part, block           order of the blocks
doc_ids, n_tokens     documents of the block and how many ids each has
words, checkpoints    coded stream; per checkpoint its word offset and states
crc32                 checksum of the block's ids, 32 bits little-endian
====================  =====================================================
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcall.llm.arrays import slices, string_buffers
from rollcall.llm.segments import SegmentMemory, spread
from rollcall.llm.tables import saved

LANES = 2048
CHECKPOINT = 64
SCALE = 20
BLOCK_TOKENS = 1 << 19
JOINED_SEGMENTS = 4096  # new words that the tokenizer gets as one text
LOW = 1 << 31
BLOCKS = ("part int, block int, doc_ids array<bigint>, n_tokens array<bigint>, words binary, "
          "checkpoints binary, crc32 bigint")


class Coder:
    """Encodes and decodes arrays of ids with one frequency table that sums to ``2 ** SCALE``."""

    def __init__(self, frequency: np.ndarray) -> None:
        self.frequency = frequency.astype(np.uint64)
        self.start = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word stream and checkpoints; the last step is filled up with the table's first id."""
        steps = -(-len(ids) // LANES)
        table = np.full(steps * LANES, self.symbol[0], np.int64)
        table[:len(ids)] = ids
        frequency, start = (x[table.reshape(steps, LANES)] for x in (self.frequency, self.start))
        limit, others = frequency << np.uint64(63 - SCALE), np.uint64(1 << SCALE) - frequency
        state, words, notes = np.full(LANES, LOW, np.uint64), [], []
        for t in range(steps - 1, -1, -1):
            full = np.flatnonzero(state >= limit[t])
            high = state[full]
            words.append(high.astype(np.uint32))
            state[full] = high >> np.uint64(32)
            # The quotient times 2 ** SCALE plus the remainder, with one division.
            state = state + state // frequency[t] * others[t] + start[t]
            if t % CHECKPOINT == 0:
                notes.append((t, state.copy()))
        size = np.concatenate([[0], np.cumsum([len(w) for w in reversed(words)])]).astype(np.uint64)
        marks = [np.append(size[t], x) for t, x in reversed(notes)]
        return np.concatenate([*reversed(words), np.zeros(0, np.uint32)]), np.array(marks, np.uint64)

    def decode(self, words: np.ndarray, checkpoints: np.ndarray, count: int, first: int = 0) -> np.ndarray:
        """Ids from checkpoint ``first`` on, up to ``count`` ids of the block."""
        steps, begin = -(-count // LANES), first * CHECKPOINT
        out = np.zeros((max(steps - begin, 0), LANES), np.uint32)
        if len(out):
            at, state = int(checkpoints[first][0]), checkpoints[first][1:].copy()
        for t in range(len(out)):
            slot = state & np.uint64((1 << SCALE) - 1)
            out[t] = symbol = self.symbol[slot.astype(np.int64)]
            state = self.frequency[symbol] * (state >> np.uint64(SCALE)) + slot - self.start[symbol]
            low = np.flatnonzero(state < LOW)
            state[low] = state[low] << np.uint64(32) | words[at:at + len(low)]
            at += len(low)
        return out.ravel()[:max(count - begin * LANES, 0)]


def scaled_frequencies(count: np.ndarray) -> np.ndarray:
    """Counts brought to the sum ``2 ** SCALE``, with at least 1 for every id."""
    spare = (1 << SCALE) - len(count)
    if spare < 0:
        raise ValueError(f"at most {1 << SCALE} different ids can be coded")
    share = np.floor(count * (spare / max(count.sum(), 1))).astype(np.int64) + 1
    share[np.argmax(share)] += (1 << SCALE) - share.sum()
    return share


class TokenMemory(SegmentMemory):
    """Takes the codes of new segments end to end."""

    def _add(self, hashes: np.ndarray, segments: list[bytes]) -> None:
        self._store(hashes, *self.encode(segments))


class FastTokenizer:
    """A byte-level tokenizer file, applied to each distinct word once.

    A space before a letter, digit or sign always starts a new word of the
    tokenizer's split pattern, so texts may be cut there.  Special tokens written
    in a text get their own ids, as the tokenizer does by default; the text
    around one is encoded together with it.
    """

    def __init__(self, path: str) -> None:
        self.model = Tokenizer.from_file(path)
        names = self.model.get_vocab(with_added_tokens=True)
        self.bytes = np.zeros(max(names.values()) + 1, np.int64)
        self.bytes[list(names.values())] = [len(n) for n in names]
        added = sorted((t.content for t in self.model.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, added)).encode()) if added else None
        self.memory = TokenMemory(self._encode, np.uint32)

    def _encode(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all segments end to end, and how many each has.  No segment is empty."""
        text = b"".join(segments)
        data, length = np.frombuffer(text + b" ", np.uint8), np.fromiter(map(len, segments), np.int64, len(segments))
        start = np.cumsum(length) - length
        together = (data[start] == 32) & (data[start + 1] > 32) & (length > 1)
        if self.special and self.special.search(text):
            together &= [not self.special.search(s) for s in segments]
        joined, alone = np.flatnonzero(together), np.flatnonzero(~together)
        codes, size = [], np.zeros(len(segments), np.int64)
        for k in range(0, len(joined), JOINED_SEGMENTS):
            part = joined[k:k + JOINED_SEGMENTS]
            text = b"".join([segments[i] for i in part.tolist()]).decode()
            ids = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            size[part] = np.diff(np.searchsorted(np.cumsum(self.bytes[ids]), np.cumsum(length[part])) + 1, prepend=0)
            codes.append(ids)
        found = self.model.encode_batch_fast([segments[i].decode() for i in alone.tolist()], add_special_tokens=False)
        codes += [np.array(e.ids, np.uint32) for e in found]
        size[alone] = [len(e.ids) for e in found]
        order = np.concatenate([joined, alone])
        first = np.zeros(len(segments), np.int64)
        first[order] = np.cumsum(size[order]) - size[order]
        return spread(np.concatenate(codes), first, size), size

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start."""
        cut = np.zeros(len(data) + 1, bool)
        after = data[1:]
        cut[:-2] = (data[:-1] == 32) & ((after > 32) & (after < 127) | (after >= 0xC3) & (after < 0xE0))
        for m in self.special.finditer(data.tobytes()) if self.special else ():
            cut[max(m.start() - 1, 0):m.end()] = False
        cut[offsets] = True
        starts = np.flatnonzero(cut[:-1])
        ids, size = self.memory(data, starts, np.append(starts[1:], len(data)))
        return ids, np.concatenate([[0], np.cumsum(size)])[np.searchsorted(starts, offsets)]


@lru_cache(1)
def _tokenizer(name: str) -> FastTokenizer:
    return FastTokenizer(SparkFiles.get(name))


def _added(count: np.ndarray, more: np.ndarray) -> np.ndarray:
    size = max(len(count), len(more))
    return np.pad(count, (0, size - len(count))) + np.pad(more, (0, size - len(more)))


def _token_rows(name: str, end_id: int):
    """Rows of ids, and at each task's end one with the number of times that it met each id."""
    names = ["part", "slice", "doc_ids", "n_tokens", "ids", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, at, count = TaskContext.get().partitionId(), 0, np.zeros(0, np.int64)
        for batch in batches:
            data, offsets = string_buffers(batch.column(1))
            for a, b in slices(offsets):
                ids, first = _tokenizer(name).encode(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                ids = np.insert(ids, first[1:], end_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([at], pa.int32()), pa.array([batch.column(0)[a:b].to_pylist()]),
                     pa.array([(np.diff(first) + 1).tolist()]), pa.array([ids.astype(np.uint32).tobytes()]),
                     pa.array([None], pa.binary())], names)
                count = _added(count, np.bincount(ids))
                at += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), *[pa.array([None], kind) for kind in (
                pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())], pa.array([count.tobytes()])], names)
    return run


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count = np.zeros(0, np.int64)
    for batch in batches:
        for x in batch.column(0):
            count = _added(count, np.frombuffer(x.as_buffer(), np.int64))
    used = np.flatnonzero(count)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used])], ["id", "n"])


def write_tokens(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0) -> None:
    """Tokenize every whole ``text``, append ``end_id`` to each, and store all in ascending ``doc_id`` order.

    Null texts count as empty.  Rows without ``doc_id`` come first, and rows
    that repeat one follow each other.  ``folder`` must not hold a corpus yet.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id"))
    rows = saved(ordered.mapInArrow(_token_rows(tokenizer_path.rsplit("/", 1)[-1], end_id),
                                    "part int, slice int, doc_ids array<bigint>, n_tokens array<bigint>, ids binary, counts binary"),
                 "ids")
    counts = rows.select("counts").where("counts IS NOT NULL").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n")).toPandas()
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else end_id + 1)
    total[counts["id"].to_numpy(np.int64)] = counts["n"].to_numpy(float)
    frequency = scaled_frequencies(total)
    spark.createDataFrame(pa.table({"id": np.arange(len(frequency)), "frequency": frequency})).write.parquet(
        posixpath.join(folder, "frequencies"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequency)
        for batch in batches:
            for part, at, docs, sizes, raw in zip(*batch.columns):
                ids, size = np.frombuffer(raw.as_buffer(), np.uint32), np.array(sizes.as_py(), np.int64)
                bounds = np.concatenate([[0], np.cumsum(size)])
                for i, (a, b) in enumerate(slices(bounds, BLOCK_TOKENS)):
                    own = ids[bounds[a]:bounds[b]]
                    words, notes = coder.encode(own)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part.as_py()], pa.int32()), pa.array([(at.as_py() << 12) + i], pa.int32()),
                         pa.array([docs.as_py()[a:b]], pa.list_(pa.int64())), pa.array([size[a:b].tolist()]),
                         pa.array([words.tobytes()]), pa.array([notes.tobytes()]), pa.array([crc32(own.tobytes())])],
                        ["part", "block", "doc_ids", "n_tokens", "words", "checkpoints", "crc32"])

    rows.where("ids IS NOT NULL").drop("counts").mapInArrow(blocks, BLOCKS).write.parquet(posixpath.join(folder, "blocks"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of a stored corpus; ``ids`` are 32-bit little-endian values.

    ``start`` counts the ids of all documents before.  A block whose ids don't
    match its checksum raises an error.
    """
    table = spark.read.parquet(posixpath.join(folder, "frequencies")).toPandas().sort_values("id")
    frequency = table["frequency"].to_numpy(np.int64)
    stored = spark.read.schema(BLOCKS).parquet(posixpath.join(folder, "blocks"))
    sizes = stored.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).toPandas().sort_values("part")
    before = spark.createDataFrame(pa.table({"part": pa.array(parts["part"], pa.int32()), "before": pa.array(
        parts["n"].cumsum() - parts["n"], pa.int64())}))
    from pyspark.sql import Window

    inside = F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")
    starts = sizes.withColumn("inside", inside).join(F.broadcast(before), "part").select(
        "part", "block", (F.col("inside") + F.col("before")).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequency)
        for batch in batches:
            for docs, sizes, words, notes, check, start in zip(*batch.columns):
                size = np.array(sizes.as_py(), np.int64)
                marks = np.frombuffer(notes.as_buffer(), np.uint64).reshape(-1, LANES + 1)
                ids = coder.decode(np.frombuffer(words.as_buffer(), np.uint32), marks, int(size.sum()))
                if crc32(ids.tobytes()) != check.as_py():
                    raise ValueError("a block of token ids is damaged")
                bounds = np.concatenate([[0], np.cumsum(size)])
                raw = [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(bounds[:-1] + start.as_py()), pa.array(size), pa.array(raw, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (stored.join(F.broadcast(starts), ["part", "block"])
            .select("doc_ids", "n_tokens", "words", "checkpoints", "crc32", "start")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))
