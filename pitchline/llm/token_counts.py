"""Counting word pieces in linear time, without building them.

A word is split greedily into the longest pieces of a vocabulary. The vocabulary's trie becomes an
automaton: where a word leaves the trie, the failure link says which state continues it, and a
table says how many pieces are complete by then. Each byte is one lookup, whatever the pieces are,
and all words of a batch take their steps together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.words import give_back_memory, portions, tidy, words

#: Stands before the first piece of each word in vocabularies of this kind.
WORD_START = "▁"
# Words of more bytes take their steps alone.
_LONG = 256


class Automaton(NamedTuple):
    """For each state's row and byte: the next state, and the pieces completed on the way there.
    States at the end of a branch all go on alike and share a row. ``rest`` holds the pieces that
    are left when a word ends in a state."""

    row: np.ndarray
    step: np.ndarray
    done: np.ndarray
    rest: np.ndarray
    start: int
    start_done: int


def build_automaton(pieces: Iterable[str]) -> Automaton:
    """The automaton of a vocabulary. Every single byte counts as a piece too, so a character
    that the vocabulary lacks costs as many pieces as it has bytes."""
    children: list[dict[int, int]] = [{b: b + 1 for b in range(256)}, *[{} for _ in range(256)]]
    whole = [False, *[True] * 256]
    for piece in pieces:
        state = 0
        for byte in piece.encode():
            state = children[state].setdefault(byte, len(children))
            if state == len(children):
                children.append({})
                whole.append(False)
        whole[state] = True
    count = len(children)
    inner = np.array([state == 0 or bool(following) for state, following in enumerate(children)])
    row = np.where(inner, np.cumsum(inner), 0).astype(np.int32)
    step, done = np.zeros((inner.sum() + 1, 256), np.min_scalar_type(count)), np.zeros((inner.sum() + 1, 256), np.uint8)
    failure, popped, rest = [0] * count, [0] * count, np.zeros(count, np.int32)
    level = [0]
    while level:
        following = []
        for state in level:
            own = row[state]
            if state:
                back = failure[state]
                step[own] = step[row[back]]
                done[own] = done[row[back]] + popped[state]
                rest[state] = popped[state] + rest[back]
            for byte, child in children[state].items():
                if whole[child]:
                    failure[child], popped[child] = 0, 1
                else:
                    failure[child] = int(step[own, byte])
                    popped[child] = int(done[own, byte])
                following.append(child)
            # Only now: the links of the children use what happens without them.
            for byte, child in children[state].items():
                step[own, byte], done[own, byte] = child, 0
        level = following
    state = total = 0
    for byte in WORD_START.encode():
        total += int(done[row[state], byte])
        state = int(step[row[state], byte])
    return Automaton(row, step, done, rest, state, total)


def count_pieces(automaton: Automaton, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Pieces of each word, given as a byte range of ``data``."""
    total = np.full(len(start), automaton.start_done, np.int64)
    state = np.full(len(start), automaton.start, np.int64)
    for i in np.flatnonzero(end - start > _LONG):
        at, sum_ = automaton.start, 0
        for byte in data[start[i] : end[i]].tolist():
            sum_ += int(automaton.done[automaton.row[at], byte])
            at = int(automaton.step[automaton.row[at], byte])
        state[i] = at
        total[i] += sum_
    order = np.argsort(start - end, kind="stable")
    order = order[(end - start)[order] <= _LONG]
    length = (end - start)[order]
    for place in range(int(length[0]) if len(length) else 0):
        # Words are in order of length, so those that still have a byte here come first.
        live = order[: np.searchsorted(-length, -place, "left")]
        byte = data[start[live] + place]
        row = automaton.row[state[live]]
        total[live] += automaton.done[row, byte]
        state[live] = automaton.step[row, byte]
    return total + automaton.rest[state]


def _count(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, lambda b: b.column("text")):
            found = words(batch.column("text"), lower=False)
            _, first, word = np.unique(found.key, return_index=True, return_inverse=True)
            pieces = count_pieces(shared.value, found.data, found.start[first], found.end[first])
            tokens = np.bincount(found.row, weights=pieces[word], minlength=batch.num_rows).astype(np.int64)
            n_words = np.bincount(found.row, minlength=batch.num_rows)
            kept = [batch.column(name) for name in batch.schema.names if name != "text"]
            names = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(n_words), pa.array(tokens)], names=[*names, "n_words", "n_tokens"])

    return run


def read_pieces(model_file: str) -> list[str]:
    """The ordinary pieces of a SentencePiece vocabulary file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)]


def token_counts(docs: DataFrame, pieces: Iterable[str], id_columns: tuple[str, ...] = ("doc_id",), text_column: str = "text") -> DataFrame:
    """``id_columns`` of every document with ``n_words`` and ``n_tokens``.

    Words are separated by ASCII white space; each is preceded by the word-start mark and split
    into the longest pieces from left to right. Null and blank texts have no words and no tokens.
    Repeated ids stay separate rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(build_automaton(pieces))
    give_back_memory()
    rows = docs.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(id_columns)], F.col(f"`{text_column}`").cast("string").alias("text"))
    schema = rows.drop("text").withColumns({"n_words": F.lit(None).cast("long"), "n_tokens": F.lit(None).cast("long")}).schema
    return rows.mapInArrow(tidy(_count(shared)), schema).toDF(*id_columns, "n_words", "n_tokens")
