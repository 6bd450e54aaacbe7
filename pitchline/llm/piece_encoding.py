"""Texts as the pieces of a SentencePiece BPE vocabulary, and back.

BPE joins neighbouring parts of a text, best-ranked piece first. The same result is found by a
search from the end of the text: Aho-Corasick matching gives the longest piece that ends at every
place, and a piece is taken if it and the one after it stay apart when both are merged anew as one
text. If no piece fits, the search gives back the last one and marks the place as failed, so no
place is tried twice and the time is linear in the text. A text whose neighbouring pieces all stay
apart is exactly what BPE makes of it.

Merging never joins two characters that no piece has side by side. Texts are cut between them, equal
stretches are encoded once, and all stretches of a batch take their steps together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from pitchline.llm.words import hash_spans, mix, portions, ragged, utf8

#: Stands for a space in pieces.
SPACE = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_NONE = -1
# Pairs of pieces whose outcome is remembered, as a power of two.
_REMEMBERED = 20


class Matcher:
    """An Aho-Corasick automaton that tells the longest piece ending at every byte."""

    def __init__(self, pieces: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        longest = [_NONE]
        for text, piece in pieces.items():
            state = 0
            for byte in text:
                state = children[state].setdefault(byte, len(children))
                if state == len(children):
                    children.append({})
                    longest.append(_NONE)
            longest[state] = piece
        failure, row = [0] * len(children), [0] * len(children)
        step = np.zeros((sum(map(bool, children)), 256), np.min_scalar_type(len(children)))
        rows, level = 0, [0]
        while level:
            following = []
            for state in level:
                if longest[state] == _NONE:
                    longest[state] = longest[failure[state]]
                # What follows the end of a branch is what follows its failure link.
                row[state] = row[failure[state]]
                if not children[state]:
                    continue
                step[rows] = step[row[state]]
                row[state] = rows
                for byte, child in children[state].items():
                    failure[child] = int(step[rows, byte])
                    step[rows, byte] = child
                    following.append(child)
                rows += 1
            level = following
        self.row, self.step, self.longest = np.array(row, np.int32), step, np.array(longest, np.int32)

    def find(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each place in ``data`` the longest piece that ends there, within the given ranges."""
        found = np.full(len(data) + 1, _NONE, np.int32)
        order = np.argsort(start - end, kind="stable")
        size, place = (end - start)[order], start[order].copy()
        state = np.zeros(len(order), np.int32)
        live = len(order)
        for done in range(int(size[0]) if live else 0):
            # Ranges are in order of length, so those that still have a byte come first.
            live = int(np.searchsorted(-size[:live], -done, "left"))
            state = self.step[self.row[state[:live]], data[place[:live]]]
            place = place[:live] + 1
            found[place] = self.longest[state]
        return found


class Encoder:
    """Encodes texts with one vocabulary, given as the bytes of its model file.

    The model has to be a BPE one that leaves texts as they are but for a space put in front, and
    that writes unknown characters as bytes; any other raises a ValueError.
    """

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        form, trained = proto.normalizer_spec, proto.trainer_spec
        plain = form.add_dummy_prefix and form.escape_whitespaces and not (form.remove_extra_whitespaces or form.precompiled_charsmap)
        known = {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        if trained.model_type != trained.BPE or not plain or not trained.byte_fallback or trained.treat_whitespace_as_suffix or {p.type for p in proto.pieces} - known:
            raise ValueError("only BPE models with byte fallback and without normalisation are supported")
        ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        if any(c not in ids for text in ids for c in text):
            raise ValueError("the vocabulary lacks single characters of its pieces")
        self.library = SentencePieceProcessor(model_proto=model)
        self.rank = {p.piece: -p.score for p in proto.pieces if p.type == _NORMAL}
        self.text = [p.piece if p.type == _NORMAL else "" for p in proto.pieces]
        # A byte that is no piece of its own stands for itself: a part of an unknown character.
        single = {bytes([int(p.piece[1:-1], 16)]): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        pieces = single | {text.encode(): i for text, i in ids.items()}
        self.matcher = Matcher(pieces)
        self.size = np.ones(len(self.text), np.int64)
        self.size[list(ids.values())] = [len(text.encode()) for text in ids]
        self.shorter = np.full(len(self.text), _NONE, np.int32)
        for text, i in ids.items():
            self.shorter[i] = next((ids[text[n:]] for n in range(1, len(text)) if text[n:] in ids), _NONE)
        # Pairs of bytes where one character of a piece meets the next, or that lie inside one.
        self.meet = np.zeros((256, 256), bool)
        for a, b in {pair for text in ids for pair in pairwise(text)}:
            self.meet[a.encode()[-1], b.encode()[0]] = True
        self.meet[:, 0x80:0xC0] = True
        self.pairs = np.full(1 << _REMEMBERED, _NONE, np.int64)
        self.apart = np.zeros(1 << _REMEMBERED, bool)
        # What ids stand for; others than these are left to the library.
        spelled = [p.piece.replace(SPACE, " ").encode() if p.type == _NORMAL else b"" for p in proto.pieces]
        for byte, i in single.items():
            spelled[i] = byte
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_size = np.array([len(s) for s in spelled], np.int64)
        self.spelled_start = np.cumsum(self.spelled_size) - self.spelled_size
        self.normal = np.array([p.type == _NORMAL for p in proto.pieces])

    def merge(self, text: str) -> list[str]:
        """BPE as it is defined: join the best-ranked pair, the leftmost of equals, until none is left."""
        parts = list(text)
        ranks = [self.rank.get(a + b, np.inf) for a, b in pairwise(parts)]
        while ranks and (best := min(ranks)) < np.inf:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            for j in (i - 1, i):
                if 0 <= j < len(ranks):
                    ranks[j] = self.rank.get(parts[j] + parts[j + 1], np.inf)
        return parts

    def fit(self, piece: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether each piece stays apart from the one after it, or stays whole before none."""
        pair = piece.astype(np.int64) * len(self.text) + np.where(after == _NONE, 0, after)
        slot = (mix(pair.view(np.uint64)) >> np.uint64(64 - _REMEMBERED)).astype(np.int64)
        known = self.pairs[slot] == pair
        result = self.apart[slot]
        if not known.all():
            new, first, which = np.unique(pair[~known], return_index=True, return_inverse=True)
            texts = [[t for t in (self.text[p // len(self.text)], self.text[p % len(self.text)]) if t] for p in new.tolist()]
            outcome = np.array([self.merge("".join(t)) == t for t in texts])
            result[~known] = outcome[which]
            slot = slot[~known][first]
            self.pairs[slot], self.apart[slot] = new, outcome
            # Of pairs that share a place only the last one stays.
            self.apart[slot] = outcome[np.searchsorted(new, self.pairs[slot])]
        return result

    def search(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each place in ``data`` the piece that begins there, or none; ranges do not overlap."""
        longest = self.matcher.find(data, start, end)
        taken = np.full(len(data) + 1, _NONE, np.int32)
        failed = np.zeros(len(data) + 1, bool)
        place, piece = end.copy(), longest[end]
        while len(place):
            begin = place - self.size[piece]
            after = np.where(place < end, taken[place], _NONE)
            good = ~failed[begin]
            good[good] = self.fit(piece[good], after[good])
            taken[begin[good]] = piece[good]
            place = np.where(good, begin, place)
            piece = np.where(good, longest[begin], self.shorter[piece])
            stuck = np.flatnonzero(~good & (piece == _NONE))
            if len(stuck):
                at = place[stuck]
                failed[at] = True
                piece[stuck] = taken[at]
                taken[at] = _NONE
                place[stuck] += self.size[piece[stuck]]
            open_ = place > start
            if not open_.all():
                start, end, place, piece = start[open_], end[open_], place[open_], piece[open_]
        return taken[:-1]

    def encode(self, column: pa.Array) -> pa.ListArray:
        """The ids of every text; null and empty texts have none."""
        data, offsets = utf8(column)
        full = np.diff(offsets) > 0
        text = np.insert(data, offsets[:-1][full], 0x20).tobytes()
        offsets = offsets + np.r_[0, np.cumsum(full)]
        # Spaces become marks, which are longer.
        data = np.frombuffer(text.replace(b" ", SPACE.encode()), np.uint8)
        spaces = np.r_[0, np.cumsum(np.frombuffer(text, np.uint8) == 0x20)]
        offsets = offsets + (len(SPACE.encode()) - 1) * spaces[offsets]
        opens = np.ones(len(data), bool)
        opens[1:] = ~self.meet[data[:-1], data[1:]]
        opens[offsets[:-1][full]] = True
        start = np.flatnonzero(opens)
        end = np.r_[start[1:], len(data)][: len(start)]
        _, first, which = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        taken = self.search(data, start[first], end[first])
        used = np.flatnonzero(taken != _NONE)
        low, high = np.searchsorted(used, start[first]), np.searchsorted(used, end[first])
        size = (high - low)[which]
        ids = taken[used][ragged(low[which], size)]
        total = np.r_[0, np.cumsum(size)]
        return pa.ListArray.from_arrays(pa.array(total[np.searchsorted(start, offsets)], pa.int32()), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of every list of ids, as the library has it; null for null."""
        bounds = ids.offsets.to_numpy().astype(np.int64)
        flat = ids.values.to_numpy(zero_copy_only=False)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        full = np.diff(bounds) > 0
        if not ids.null_count and (self.spelled_size[flat] > 0).all() and self.normal[flat[bounds[:-1][full]]].all():
            size = self.spelled_size[flat]
            data = self.spelled[ragged(self.spelled_start[flat], size)]
            offsets = np.r_[0, np.cumsum(size)][bounds]
            # The space that was put in front goes again.
            front = offsets[:-1][full]
            front = front[data[front] == 0x20]
            data = np.delete(data, front)
            offsets = offsets - np.searchsorted(front, offsets)
            text = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(offsets), pa.py_buffer(data))
            try:
                text.validate(full=True)
                return text.cast(pa.string())
            except pa.ArrowInvalid:
                pass
        return pa.array([None if one is None else self.library.decode(one) for one in ids.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> Encoder:
    return Encoder(model)


def piece_count(model: bytes) -> int:
    """The number of pieces, without the tables that encoding needs."""
    return SentencePieceProcessor(model_proto=model).get_piece_size()


def _encode(shared, decoded: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        for batch in portions(batches, lambda b: b.column("text")):
            ids = encoder.encode(batch.column("text"))
            found = {"doc": batch.column("doc"), "ids": ids} | ({"decoded": encoder.decode(ids)} if decoded else {})
            yield pa.RecordBatch.from_pydict(found)

    return run


def encode_documents(docs: DataFrame, model: bytes, text_column: str = "text", decoded: bool = False) -> DataFrame:
    """Each row of ``docs``, without its text, as the struct ``doc``, with the piece ``ids`` of the text.

    ``model`` holds the bytes of a SentencePiece model file; the ids are those that the library
    gives without begin and end marks. With ``decoded``, the text that the ids stand for is added;
    it is the original one but for the mark ``▁``, which becomes a space. Null and empty texts have
    no ids. Repeated rows stay separate, and columns of any name are kept inside ``doc``; a table
    of texts alone keeps them there.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [docs[f"`{c}`"] for c in docs.columns if c != text_column] or [docs[f"`{text_column}`"]]
    whole = docs.select(F.struct(*others).alias("doc"), docs[f"`{text_column}`"].cast("string").alias("text"))
    extra = {"ids": F.lit(None).cast("array<int>")} | ({"decoded": F.lit(None).cast("string")} if decoded else {})
    return whole.mapInArrow(_encode(shared, decoded), whole.drop("text").withColumns(extra).schema)


def _decode(shared, ids_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        for batch in batches:
            ids = batch.column("row").field(ids_column)
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "decoded": encoder.decode(ids)})

    return run


def decode_documents(encoded: DataFrame, model: bytes, ids_column: str = "ids") -> DataFrame:
    """Each row of ``encoded`` as the struct ``row``, with the text that its ``ids_column`` stands
    for as ``decoded``. Null ids give a null text, and no ids an empty one."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    whole = encoded.select(F.struct(*[encoded[f"`{c}`"] for c in encoded.columns]).alias("row"))
    return whole.mapInArrow(_decode(shared, ids_column), whole.withColumn("decoded", F.lit(None).cast("string")).schema)
