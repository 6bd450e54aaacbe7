"""Phrases whose words occur together far more often than chance would have it.

The words of a piece of text are a walk through a graph: its nodes are runs of ``longest - 1``
words, and each run of ``longest`` words is an edge between two of them that overlap. Only edges are
counted, where they begin. A shorter run occurs as often as edges leave it, plus the times that a
piece ends after it, so the counts of all shorter runs follow from those of the edges.

A run that contains a rare word or a rare pair is rare itself. A walk is therefore cut at such
places as if a piece ended there: the counts of frequent runs stay exact, and most edges never leave
their task. Frequent words and pairs are marked in bitmaps of fixed size; where a rare one shares a
bit with them, a cut is missed, which changes no count.

A node with a single edge through which all its flow goes lies inside a path without branches. Such
paths are compacted: what lies inside is no phrase of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.llm.storage import stored
from pitchline.llm.words import hash_spans, lower_case, mix, portions, ragged, spans, utf8

#: Bits of the map of frequent runs, as a power of two: 8 MB whatever the size of the corpus.
_MAP = 26
_CHUNK = 32_768
_BYTES = np.arange(256)
_PIECE_END = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))
_WORD = ~(_PIECE_END | (_BYTES == 0x20) | (_BYTES == 0x09))
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Walks:
    """The words of a batch: row, piece, byte range in ``data``, and a hash that also tells the
    language."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = utf8(batch.column("text"))
        self.data = lower_case(data)
        self.start, self.end = spans(self.data, offsets, _WORD)
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        ends = np.r_[0, np.cumsum(_PIECE_END[self.data])]
        self.piece = self.row + ends[self.start]
        langs = batch.column("lang").dictionary_encode()
        names, first = utf8(langs.dictionary)
        tongue = hash_spans(names, first[:-1], first[1:])
        self.key = mix(hash_spans(self.data, self.start, self.end) + tongue[langs.indices.to_numpy()[self.row]])

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word: a hash of the run of ``size`` words that begins there, and whether the
        piece is long enough for it."""
        count = max(len(self.key) - size + 1, 0)
        key, whole = np.zeros(len(self.key), np.uint64), np.zeros(len(self.key), bool)
        for i in range(size):
            key[:count] = key[:count] * _STEP + self.key[i : i + count]
        whole[:count] = self.piece[:count] == self.piece[size - 1 : size - 1 + count]
        return mix(key), whole


def _marked(bitmap: np.ndarray, key: np.ndarray) -> np.ndarray:
    slot = (key >> np.uint64(64 - _MAP)).astype(np.int64)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _frequent(walks: Walks, bitmaps: list[np.ndarray], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... words: their hashes, and whether they may be frequent by their parts."""
    before = None
    for size in range(1, longest + 1):
        key, good = walks.runs(size)
        if before is not None:
            good[:-1] &= before[:-1] & before[1:]
        if size <= len(bitmaps):
            good &= _marked(bitmaps[size - 1], key)
        before = good
        yield key, good


def _count_runs(shared, size: int):
    """How often each run of ``size`` words occurs, known by half of its hash, and how many words
    each language has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, lambda b: b.column("text")):
            walks = Walks(batch)
            *_, (key, good) = _frequent(walks, [s.value for s in shared], size)
            key, n = np.unique((key[good] >> np.uint64(32)).astype(np.uint32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(key), pa.string()), pa.array(key.view(np.int32)), pa.array(n)], names=["lang", "run", "n"])
            if size == 1:
                langs = batch.column("lang").dictionary_encode()
                n = np.bincount(langs.indices.to_numpy()[walks.row], minlength=len(langs.dictionary))
                yield pa.RecordBatch.from_arrays([langs.dictionary, pa.nulls(len(n), pa.int32()), pa.array(n)], names=["lang", "run", "n"])

    return run


def _edges(shared, longest: int):
    """Each word's run of up to ``longest`` words, as far as it may be frequent, with its count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmaps = [s.value for s in shared]
        for batch in portions(batches, lambda b: b.column("text")):
            walks = Walks(batch)
            size = np.zeros(len(walks.key), np.int64)
            key = np.zeros(len(walks.key), np.uint64)
            for words, (run_key, good) in enumerate(_frequent(walks, bitmaps, longest), 1):
                size[good], key[good] = words, run_key[good]
            begin = np.flatnonzero(size)
            _, first, n = np.unique(key[begin], return_index=True, return_counts=True)
            begin = begin[first]
            size = size[begin]
            # The words of each run, with one space after each but the last.
            word = ragged(begin, size)
            length = walks.end[word] - walks.start[word] + 1
            after = np.cumsum(length)
            place = ragged(walks.start[word], length)
            text = walks.data[np.minimum(place, len(walks.data) - 1)] if len(place) else np.empty(0, np.uint8)
            text[after - 1] = 0x20
            bounds = np.r_[0, after[np.cumsum(size) - 1]] if len(size) else np.zeros(1, np.int64)
            text = np.delete(text, bounds[1:] - 1)
            bounds = bounds - np.arange(len(bounds))
            phrase = pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text)).cast(pa.string())
            lang = batch.column("lang").take(pa.array(walks.row[begin]))
            yield pa.RecordBatch.from_arrays([lang, phrase, pa.array(size.astype(np.int32)), pa.array(n)], names=["lang", "phrase", "size", "n"])

    return run


def _first_words(phrase: str, count) -> F.Column:
    """The first ``count`` words of a phrase, or the last ones if it is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), count)


def _bitmap(runs: DataFrame) -> np.ndarray:
    """A bit for each hash in ``runs``; its size does not depend on their number."""
    slot = F.shiftrightunsigned("run", 32 - _MAP) + 1
    parts = runs.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bitmap = np.zeros((1 << _MAP) // 8, np.uint8)
    for part, bits in parts.collect():
        bitmap[(part - 1) * _CHUNK // 8 : part * _CHUNK // 8] = np.frombuffer(bits, np.uint8)
    return bitmap


def count_phrases(docs: DataFrame, least: int, longest: int, text_column: str = "text", lang_column: str = "lang") -> tuple[DataFrame, DataFrame]:
    """The words of each language (``lang``, ``total``), and its runs of up to ``longest`` words that
    occur ``least`` times or more (``lang``, ``phrase``, ``size``, ``n``)."""
    lang = F.coalesce(F.col(f"`{lang_column}`").cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.col(f"`{text_column}`").cast("string").alias("text")).where("text is not null")
    context = docs.sparkSession.sparkContext
    shared, total = [], None
    for size in range(1, min(longest, 3)):
        runs = texts.mapInArrow(_count_runs(list(shared), size), "lang string, run int, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
        runs = stored(runs.where(F.col("lang").isNotNull() | (F.col("n") >= least)), "phrase_runs")
        if total is None:
            total = runs.where("lang is not null and n > 0").select("lang", F.col("n").alias("total"))
        shared.append(context.broadcast(_bitmap(runs.where("lang is null"))))

    edges = texts.mapInArrow(_edges(shared, longest), "lang string, phrase string, size int, n long")
    edges = stored(edges.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")), "phrase_edges")
    levels = []
    for size in range(longest, 0, -1):
        level = edges.where(F.col("size") == size).select("lang", "phrase", "n")
        if levels:
            flow = levels[-1].select("lang", _first_words("phrase", F.lit(size)).alias("phrase"), "n")
            level = stored(level.unionByName(flow).groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "phrase_level")
        levels.append(level)
    frequent = [level.where(F.col("n") >= least).select("lang", "phrase", F.lit(longest - i).alias("size"), "n") for i, level in enumerate(levels)]
    return total, stored(reduce(DataFrame.unionByName, frequent), "phrases")


def score(a: F.Column, n: F.Column, l: F.Column, r: F.Column) -> F.Column:
    """``floor(1000 * a * n / (l * r))`` of longs, exact beyond 64 bits."""
    a, n, l, r = (c.cast("decimal(19,0)") for c in (a, n, l, r))
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, l * r)


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of every language, with ``least`` occurrences
    or more.

    Texts are compared with A-Z in lower case and cut into pieces at ``. , ; : ! ?`` and line
    breaks; words are separated by spaces and tabs, and no phrase reaches over the end of a piece.
    A phrase of ``a`` occurrences that is cut into two parts, which occur ``l`` and ``r`` times
    among the language's ``n`` words, scores ``floor(1000 * a * n / (l * r))``. The cut with the
    lowest score counts, the first of equals. A phrase that only occurs inside a longer one is
    left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ranked by score, then by occurrences, then by
    the phrase's bytes. Null and blank texts have no words; a null language counts as ``und``.
    Repeated rows each count, and other columns are ignored.
    """
    total, counts = count_phrases(docs, least, longest, text_column, lang_column)
    words = F.col("size")
    # All flow of a run goes through one edge: the run lies inside that edge.
    longer = counts.where(words > 2)
    inner = longer.select("lang", _first_words("phrase", words - 1).alias("phrase"), "n").unionByName(
        longer.select("lang", _first_words("phrase", 1 - words).alias("phrase"), "n")
    )
    phrases = counts.where(words > 1).join(inner.distinct(), ["lang", "phrase", "n"], "left_anti")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), words - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", _first_words("phrase", F.col("k")).alias("left"), _first_words("phrase", F.col("k") - words).alias("right")
    )
    part = counts.select("lang", "phrase", "n")
    cuts = cuts.join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"])
    cuts = cuts.join(total.withColumnRenamed("total", "n"), "lang")
    cuts = cuts.withColumn("score", score(*map(F.col, "anlr")))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
