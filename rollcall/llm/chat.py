"""Chats as training texts in windows of a token budget, with a mask of what to learn.

Prefix sums over the tokens of a conversation's turns give the longest run of
whole turns that fits.  Every window starts with the system turn and a limited
repeat of what came just before; repeated turns are context and never learned
again, so each assistant turn is a target exactly once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import string_buffers
from rollcall.llm.token_files import FastTokenizer

START, END = "<|im_start|>", "<|im_end|>"
CONTROL = [START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_CONTROL = re.compile(r"(\\*)(" + "|".join(map(re.escape, CONTROL)) + ")")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)\n" + re.escape(END) + "\n", re.DOTALL)
WINDOWS = ("conv_id bigint, window int, repeated int, n_tokens bigint, text string, "
           "loss array<struct<start: int, end: int>>")


def escape(text: str) -> str:
    """Put a backslash before each control string; backslashes already there are doubled."""
    return _CONTROL.sub(lambda m: m[1] * 2 + "\\" + m[2], text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def spans(tokens: np.ndarray, system: int, budget: int, history: int) -> Iterator[tuple[int, int, int]]:
    """Windows over turns as (first repeated turn, first new turn, end).

    ``system`` leading turns are repeated everywhere and count against the
    budget.  A turn that alone exceeds what is left has a window of its own.
    """
    total = np.concatenate([[0], np.cumsum(tokens)])
    room, new = budget - total[system], 0
    while new < len(tokens):
        back = new
        if new:
            back = max(system, int(np.searchsorted(total, total[new] - min(history, room // 2))))
        back = min(back, new)
        first = total[back] if new else 0
        end = int(np.searchsorted(total, first + (room if new else budget), "right")) - 1
        if end <= new:
            back, end = new, new + 1
        yield back, new, end
        new = end


def formatted(role: str, text: str) -> tuple[str, str]:
    """A turn's opening marker with its role, and all that follows."""
    return f"{START}{quote(role, safe=' ')}\n", f"{escape(text)}\n{END}\n"


def format_turns(roles: list[str], texts: list[str], tokens: np.ndarray, budget: int,
                 history: int) -> Iterator[tuple[int, int, str, list[dict[str, int]]]]:
    """Each window's number of repeated turns, tokens, text and learned ranges of characters.

    ``tokens`` has the tokens of each formatted turn, markers included.
    """
    system = int(bool(roles) and roles[0] == "system")
    for back, new, end in spans(tokens, system, budget, history):
        turns = [*range(system if new else 0), *range(back, end)]
        out, at, loss = [], 0, []
        for i in turns:
            head, body = formatted(roles[i], texts[i])
            if i >= new and roles[i] == "assistant":
                loss.append({"start": at + len(head), "end": at + len(head) + len(body) - len(f"\n{END}\n")})
            out.append(head + body)
            at += len(out[-1])
        yield len(turns) - (end - new), int(tokens[turns].sum()), "".join(out), loss


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted window."""
    return [(unquote(role), unescape(body)) for role, body in _TURN.findall(text)]


@lru_cache(1)
def _tokenizer(name: str) -> FastTokenizer:
    return FastTokenizer(SparkFiles.get(name))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold whole conversations, from batches sorted by the first column."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_pylist()
        cut = next((i for i in range(len(ids) - 1, 0, -1) if ids[i] != ids[i - 1]), 0)
        if rest and (cut or rest[-1].column(0)[-1].as_py() != ids[0]):
            first = next((i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)) if (
                rest[-1].column(0)[-1].as_py() == ids[0]) else 0
            yield pa.Table.from_batches([*rest, batch.slice(0, first)])
            rest, batch, cut = [], batch.slice(first), max(cut - first, 0)
        if cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def chat_windows(conversations: DataFrame, tokenizer_path: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Formatted windows of all ``conversations (conv_id, turn, role, text)``, in order for each one.

    A window has at most ``budget`` tokens with all markers, unless one turn
    with the system turn alone needs more; at most ``history`` of them repeat earlier turns.
    ``repeated`` leading turns of a window were in an earlier one; ``loss`` has
    the character ranges of ``text`` to learn from.  Null roles and texts count
    as empty.  Rows that repeat a turn are turns of their own, ordered by turn,
    role and text; rows without ``conv_id`` form one conversation.  A
    conversation is formatted by one task, since its turns follow each other.
    """
    conversations.sparkSession.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_conversation(batches):
            ids = table["conv_id"].to_pylist()
            roles, texts = table["role"].to_pylist(), table["text"].to_pylist()
            turns = pa.array(["".join(formatted(r, t)) for r, t in zip(roles, texts)], pa.large_string())
            tokens = np.diff(_tokenizer(name).encode(*string_buffers(turns))[1])
            cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
            rows = [(ids[a], w, *window) for a, b in zip(cuts[:-1], cuts[1:])
                    for w, window in enumerate(format_turns(roles[a:b], texts[a:b], tokens[a:b], budget, history))]
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.string(),
                     pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                             ["conv_id", "window", "repeated", "n_tokens", "text", "loss"])

    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                                 F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, WINDOWS))


def chat_digests(windows: DataFrame) -> DataFrame:
    """One row for each conversation of ``chat_windows``, read back from its formatted texts.

    ``turns_sha256`` covers role and text of each turn, each followed by a line
    feed; ``loss_sha256`` and ``loss_chars`` cover all learned text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_conversation(batches):
            out: list[list] = []
            for conv, repeated, text, loss in zip(*(table[c].to_pylist() for c in ("conv_id", "repeated", "text", "loss"))):
                if not out or out[-1][0] != conv:
                    out.append([conv, 0, sha256(), 0, sha256(), 0])
                row, learned = out[-1], "".join(unescape(text[x["start"]:x["end"]]) for x in loss)
                turns = read_turns(text)[repeated:]
                row[1] += len(turns)
                row[2].update("".join(f"{r}\n{t}\n" for r, t in turns).encode())
                row[3] += len(learned)
                row[4].update(learned.encode())
                row[5] += len(text)
            columns = zip(*((c, n, a.hexdigest(), k, b.hexdigest(), f) for c, n, a, k, b, f in out))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                              "formatted_chars"])

    return windows.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")
