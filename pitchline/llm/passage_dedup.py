"""Removing passages that repeat across documents, by hashing pieces of lines.

Every line is normalised to its words and cut into pieces of about eight words. The cuts depend on
the words around them alone, so a passage falls into the same pieces wherever it stands, also in
the middle of a line. A short passage can hold few whole pieces, so windows of as many words as a
removed stretch needs are hashed too, at places so dense that no passage slips between them.
Digests of all pieces and windows are grouped over the whole corpus; the occurrence in the smallest
document id stays, and stretches made of later occurrences are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.storage import stored
from pitchline.llm.words import ALPHANUMERIC, Words, ngrams, portions, tidy, utf8, words

# A piece ends where the hash of two neighbouring words is 0 modulo this.
_MEAN_WORDS = 8
# Shorter pieces say little; they go when the pieces around them go.
_LEAST_WORDS = 4
# Of so many neighbouring windows at least one is hashed, the same one wherever they stand.
_NEIGHBOURS = 16
# Windows are numbered from here by their first word, pieces from 0 by their order.
_WINDOWS = 1 << 30
_SPANS = "array<struct<start:int,end:int>>"


def _pieces(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a batch, and the first word of each piece with the piece's hash."""
    found = words(column, ALPHANUMERIC)
    count = len(found.key)
    if not count:
        return found, np.empty(0, np.int64), np.empty(0, np.uint64)
    data, _ = utf8(column)
    lines = np.searchsorted(np.flatnonzero(data == 0x0A), found.start)
    opens = np.r_[True, (np.diff(lines) != 0) | (np.diff(found.row) != 0)]
    pair, first = ngrams(found.key, found.row, 2)
    cuts = first[pair % np.uint64(_MEAN_WORDS) == 0] + 2
    opens[cuts[cuts < count]] = True
    starts = np.flatnonzero(opens)
    # A hash that depends on the order of the words in the piece.
    place = np.arange(count) - np.repeat(starts, np.diff(np.r_[starts, count]))
    return found, starts, np.add.reduceat(found.key * (2 * place.astype(np.uint64) + np.uint64(1)), starts)


def _sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of _NEIGHBOURS values."""
    width = 1
    while width < _NEIGHBOURS:
        step = min(width, _NEIGHBOURS - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def _windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first words of the windows to hash, with their hashes: the smallest hash of each run of
    neighbours, and the first and last window of each text."""
    digest, first = ngrams(found.key, found.row, size)
    if not len(first):
        return first, digest
    most, edge = np.uint64(2**64 - 1), _NEIGHBOURS - 1
    # Room between texts keeps their windows apart.
    place = first + edge * (found.row[first] + 1)
    spread = np.full(place[-1] + 1 + edge, most)
    spread[place] = digest
    least = _sliding(spread, np.minimum)
    chosen = _sliding(least, np.maximum)[place - edge] == digest
    return first[chosen], digest[chosen]


def _digests(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, lambda b: b.column("text")):
            found, starts, digest = _pieces(batch.column("text"))
            if not len(starts):
                continue
            row = found.row[starts]
            number = np.arange(len(starts)) - np.searchsorted(row, row)
            long = np.diff(np.r_[starts, len(found.key)]) >= _LEAST_WORDS
            first, window = _windows(found, least)
            at = first - np.searchsorted(found.row, found.row[first]) + _WINDOWS
            rows = pa.array(np.r_[row[long], found.row[first]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("row_key").take(rows), pa.array(np.r_[number[long], at], pa.int32()), pa.array(np.r_[digest[long], window].view(np.int64))],
                names=["id", "row_key", "piece", "digest"],
            )

    return run


def _stretches(found: np.ndarray, sizes: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Ranges of words to remove: those of repeated windows and of repeated pieces with the short
    pieces between them, if ``least`` words or more lie together."""
    repeated = np.zeros(len(sizes), bool)
    repeated[found[found < _WINDOWS]] = True
    kept = np.flatnonzero(repeated)
    for a, b in zip(kept[:-1], kept[1:], strict=True):
        if b - a > 1 and (sizes[a + 1 : b] < _LEAST_WORDS).all():
            repeated[a:b] = True
    joined = np.repeat(repeated, sizes)
    for at in found[found >= _WINDOWS] - _WINDOWS:
        joined[at : at + least] = True
    edges = np.flatnonzero(np.diff(np.r_[False, joined, False].astype(np.int8)))
    return [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= least]


def _remove(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, lambda b: b.column("__text")):
            texts, removed = [], []
            found, starts, _ = _pieces(batch.column("__text"))
            ends = np.r_[starts[1:], len(found.key)]
            bounds = np.searchsorted(found.row[starts], np.arange(batch.num_rows + 1))
            _, origin = utf8(batch.column("__text"))
            for i, (text, pieces) in enumerate(zip(batch.column("__text").to_pylist(), batch.column("__pieces").to_pylist(), strict=True)):
                spans = []
                if text is not None and pieces:
                    own = slice(bounds[i], bounds[i + 1])
                    word = starts[own][0]
                    raw, kept, at, chars = text.encode(), [], 0, 0
                    for a, b in _stretches(np.array(pieces), ends[own] - starts[own], least):
                        begin, end = int(found.start[word + a] - origin[i]), int(found.end[word + b - 1] - origin[i])
                        kept.append(raw[at:begin])
                        chars += len(kept[-1].decode())
                        length = len(raw[begin:end].decode())
                        spans.append({"start": chars, "end": chars + length})
                        chars, at = chars + length, end
                    text = b"".join([*kept, raw[at:]]).decode()
                texts.append(text)
                removed.append(spans)
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns["__text"] = pa.array(texts, pa.string())
            columns["__removed"] = pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            del columns["__pieces"]
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return run


def find_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 20) -> DataFrame:
    """Cut later occurrences of repeated passages out of every document.

    Returns one row per input row: ``doc`` (the row as it was), ``text`` (what stays) and
    ``removed`` (the character ranges cut from the original text, in order). Words are letters,
    digits and characters outside ASCII, compared with A-Z in lower case; punctuation does not
    matter. Pieces are ranked by document id (null first), then by place in the text, so a repeat
    inside one document goes too. A stretch of repeated pieces is removed when it holds
    ``min_words`` words or more; shorter repeats are ordinary language and stay. Every repeated
    passage of ``min_words`` + 15 words or more is found. Up to 15 words at either end of it stay if
    they belong to a piece and to windows with other words. Rows that agree
    in id and text count as one document and are treated alike; null and blank texts stay as they
    are.
    """
    key = F.xxhash64(F.col(f"`{id_column}`"), F.col(f"`{text_column}`"))
    source = docs.select(F.col(f"`{id_column}`").alias("id"), key.alias("row_key"), F.col(f"`{text_column}`").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    pieces = source.mapInArrow(tidy(_digests(min_words)), f"id {id_type}, row_key long, piece int, digest long")
    place = F.struct("id", "row_key", "piece")
    first = pieces.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    # Kept apart from the join, so that the join can split the rows of a very common passage.
    first = stored(first, "repeated_passages").hint("merge")
    # In text that repeats itself, a window can overlap the occurrence that stays.
    overlaps = (F.col("piece") >= _WINDOWS) & (F.col("row_key") == F.col("first.row_key")) & (F.col("piece") - F.col("first.piece") < min_words)
    later = pieces.join(first, "digest").where((place != F.col("first")) & ~overlaps)
    later = later.groupBy("row_key").agg(F.collect_set("piece").alias("__pieces")).withColumnRenamed("row_key", "__key")
    whole = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), key.alias("__key"))
    marked = whole.join(later, "__key", "left").select("doc", F.col("doc")[text_column].alias("__text"), "__pieces")
    schema = marked.drop("__pieces").withColumn("__removed", F.lit(None).cast(_SPANS)).schema
    return marked.mapInArrow(tidy(_remove(min_words)), schema).select("doc", F.col("__text").alias("text"), F.col("__removed").alias("removed"))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 20) -> DataFrame:
    """``docs`` in the same columns, with later occurrences of repeated passages cut from the text."""
    found = find_repeated_passages(docs, id_column, text_column, min_words)
    return found.select(*[F.col("text").alias(c) if c == text_column else F.col("doc")[c].alias(c) for c in docs.columns])
