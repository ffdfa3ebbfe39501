"""Fill-in-the-middle training texts: a document's middle moved behind its prefix and suffix.

Cuts are drawn in units, words with the space before them, and texts are cut
in code points.  An indexable skip list over a document's units translates one
into the other: the links of its express lanes carry how many units and how
many code points they pass, and a search goes down the lanes adding these up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import slices, string_buffers, word_bounds

STEP = 16  # links of a lane that one link of the next lane passes
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class SkipList:
    """Units of one text, found by rank."""

    def __init__(self, chars: np.ndarray) -> None:
        """``chars`` has the code points of each unit."""
        self.lanes = [(np.ones(len(chars), np.int64), chars)]
        while len(self.lanes[-1][0]) > STEP:
            starts = np.arange(0, len(self.lanes[-1][0]), STEP)
            self.lanes.append(tuple(np.add.reduceat(width, starts) for width in self.lanes[-1]))

    def chars_before(self, rank: int) -> int:
        """Code points of the first ``rank`` units."""
        link = passed = chars = 0
        for units, widths in reversed(self.lanes):
            while link < len(units) and passed + units[link] <= rank:
                passed += int(units[link])
                chars += int(widths[link])
                link += 1
            link *= STEP
        return chars


def unit_chars(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each unit of UTF-8 texts laid end to end, and the first unit of each text.

    A unit is a run of non-spaces with the spaces before it; spaces at the end of a text are one more.
    """
    starts, ends, first = word_bounds(data, offsets)
    last = np.where(np.diff(first) > 0, np.append(ends, 0)[np.maximum(first[1:] - 1, 0)], offsets[:-1])
    ends = np.sort(np.concatenate([ends, offsets[1:][last < offsets[1:]]]))
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[ends]
    return np.diff(points, prepend=0), np.searchsorted(ends, offsets, "right")


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four evenly spread numbers below 2**32 that follow from the id."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearranged(text: str, units: np.ndarray, draw: list[int], percent: int, suffix_first: int) -> tuple:
    """Form, code points of prefix and middle, and the text in that form."""
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draw[2] % 100 >= percent:
        return "plain", None, None, text
    ranks = sorted(d % (len(units) + 1) for d in draw[:2])
    found = SkipList(units)
    a, b = (found.chars_before(rank) for rank in ranks)
    head, middle, tail = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    if draw[3] % 100 < suffix_first:
        return "spm", a, b - a, tail + head + middle
    return "psm", a, b - a, head + tail + middle


def fill_in_middle(documents: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Each document's ``text`` as ``output``, about ``percent`` in a hundred with the middle last.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output`` with ``n`` units.
    Both cuts are drawn evenly from all places between units, by id and ``seed``.
    Of the texts cut, ``suffix_first`` in a hundred begin with the suffix (form
    ``spm``), the others with the prefix (``psm``).  Empty texts and those with a
    marker in them stay as they are (``plain``) and have no widths.  A null text is
    empty, rows without id are drawn alike, and repeated rows have equal results.
    Only ``doc_id`` and ``text`` are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = string_buffers(batch.column(1))
            for a, b in slices(offsets):
                units, first = unit_chars(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                ids, texts = (batch.column(c)[a:b].to_pylist() for c in (0, 1))
                rows = [rearranged(text or "", units[first[i]:first[i + 1]], draws(name, seed), percent, suffix_first)
                        for i, (name, text) in enumerate(zip(ids, texts))]
                form, head, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(np.diff(first)), pa.array(form), pa.array(head, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output)],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, RESULT)


def restored(output: str | Column, form: str | Column) -> Column:
    """The text as it was before it was brought into ``form``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
