"""A quality classifier: perplexity under a Kneser-Ney model of trusted text.

Texts are sequences of word pieces, with a mark at either end. The model predicts each piece from
the ``ORDER`` - 1 before it (interpolated modified Kneser-Ney). N-gram counts of all trusted
documents are summed, and then joined with their contexts' totals and with the next lower order,
every table sharded by its n-gram. A document is rejected when its perplexity lies far outside that
of the trusted documents in its language.

The logarithm of a text's probability is a sum over its n-grams of every order. A known n-gram adds
one term: what it changes against the next lower order, as a prediction and as the context of the
piece that follows. An unknown one adds nothing. So texts are scored by joining their n-grams with
the terms. The most frequent terms are sent to every executor, so that only the other n-grams are
shuffled. They go there as files, which all workers of an executor map into memory together. The
longest n-grams, by far the most, are listed by their contexts there, so that each needs only its last
piece and its term.

An n-gram is held in a long, ``BITS`` for each piece, the last one lowest.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.functions.joins import bounded_broadcast
from pitchline.llm.piece_encoding import Encoder, piece_count, piece_encoder
from pitchline.llm.storage import stored
from pitchline.llm.words import give_back_memory, portions, tidy

ORDER = 3
BITS = 20
START, END, FIRST_PIECE = 1, 2, 3
#: Largest number of terms that every executor gets; each takes 6 bytes, or up to 20 for a shorter n-gram.
BROADCAST_TERMS = 1 << 23
#: Size of the filter that tells which n-grams can have a term that is not broadcast; a prime.
FILTER_BITS = 134_217_689
#: Pieces whose n-grams a task sums before it sends them on.
COUNTED_PIECES = 1 << 21


class Spelled(NamedTuple):
    """The pieces and end marks of a batch: their texts, their places there, and the longest n-gram
    that ends at each. Start marks have place 0."""

    row: np.ndarray
    place: np.ndarray
    grams: np.ndarray


def _spell(encoder: Encoder, column: pa.Array) -> Spelled:
    ids = encoder.encode(column)
    bounds = ids.offsets.to_numpy().astype(np.int64)
    size = np.diff(bounds) + 2
    ends = np.cumsum(size)
    row = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(row)) - np.repeat(ends - size, size)
    pieces = np.full(len(row), START, np.uint64)
    pieces[ends - 1] = END
    inner = place > 0
    inner[ends - 1] = False
    pieces[inner] = ids.values.to_numpy(zero_copy_only=False)[bounds[0] : bounds[-1]] + FIRST_PIECE
    grams = pieces.copy()
    for back in range(1, ORDER):
        reach = np.flatnonzero(place >= back)
        grams[reach] |= pieces[reach - back] << np.uint64(BITS * back)
    return Spelled(row, place, grams)


def _last(gram: str, order: int) -> Column:
    """The last ``order`` pieces of an n-gram."""
    return F.col(gram).bitwiseAND(F.lit((1 << BITS * order) - 1))


def _count(shared):
    """The n-grams of a partition with their counts, summed over ``COUNTED_PIECES`` at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        waiting: list[np.ndarray] = []
        for batch in portions(batches, lambda b: b.column("text")):
            spelled = _spell(encoder, batch.column("text"))
            waiting.append(spelled.grams[spelled.place > 0])
            if sum(map(len, waiting)) >= COUNTED_PIECES:
                yield _summed(waiting)
                waiting = []
        if waiting:
            yield _summed(waiting)
        piece_encoder.cache_clear()

    return run


def _summed(parts: list[np.ndarray]) -> pa.RecordBatch:
    grams, counts = np.unique(np.concatenate(parts), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], names=["gram", "n"])


def discounts(times: list[int]) -> list[float]:
    """What to take from counts of 1, 2, and 3 or more, given how many n-grams occur 1 to 4 times."""
    n1, n2, n3, n4 = (max(x, 1) for x in times)
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.1), k - 0.1) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]


class Model(NamedTuple):
    """The terms of all known n-grams (``gram``, ``term``, and ``n``, how frequent it is), and
    ``unknown``, the log probability of a piece of which nothing is known."""

    terms: DataFrame
    unknown: float
    vocabulary: bytes


def installed_vocabulary() -> bytes:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def train(trusted: DataFrame, text_column: str = "text", vocabulary: bytes | None = None) -> Model | None:
    """The model of all texts in ``trusted``; None if they hold no word.

    ``vocabulary`` holds the bytes of a SentencePiece BPE model file, by default the installed one.
    Every n-gram is kept, however rare, since the discounts and the lower orders depend on the rare
    ones.
    """
    texts = trusted.select(F.col(text_column).cast("string").alias("text")).where(_has_word("text"))
    if texts.isEmpty():
        return None
    vocabulary = vocabulary or installed_vocabulary()
    shared = trusted.sparkSession.sparkContext.broadcast(vocabulary)
    counts = texts.mapInArrow(tidy(_count(shared)), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = stored(counts, "perplexity_counts")

    def of_order(order: int) -> DataFrame:
        return counts.where(F.col("gram").between(1 << BITS * (order - 1), (1 << BITS * order) - 1))

    level = of_order(ORDER)
    levels, taken = {}, {}
    for order in range(ORDER, 0, -1):
        levels[order] = level = stored(level, "perplexity_level") if order < ORDER else level
        taken[order] = discounts(list(level.agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).first()))
        # Lower orders count the different pieces before an n-gram; at a text's start there is none.
        shorter = level.groupBy(_last("gram", order - 1).alias("gram")).agg(F.count("*").alias("n"))
        level = shorter.unionByName(of_order(order - 1)).groupBy("gram").agg(F.sum("n").alias("n")) if order > 1 else None

    pieces = piece_count(vocabulary) + 1
    below, parts, unknown = None, [], 0.0
    for order in range(1, ORDER + 1):
        d1, d2, d3 = taken[order]
        taken_off = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        level = levels[order].select("gram", "n", F.shiftright("gram", BITS).alias("context"), taken_off.alias("off"))
        context = level.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("weight"))
        context = stored(context, "perplexity_contexts")
        level = level.join(context, "context")
        if below is None:
            unknown = float(np.log(context.first()["weight"] / pieces))
            level = level.withColumn("lower", F.lit(1 / pieces))
        else:
            lower = below.select(F.col("gram").alias("suffix"), F.col("p").alias("lower"))
            level = level.withColumn("suffix", _last("gram", order - 1)).join(lower, "suffix")
            parts.append(context.select(F.col("context").alias("gram"), F.log("weight").alias("term"), F.col("total").alias("n")))
        backed = F.col("weight") * F.col("lower")
        p = (F.col("n") - F.col("off")) / F.col("total") + backed
        below = level.select("gram", "n", p.alias("p"), F.log(p / backed).alias("term"))
        if order < ORDER:
            below = stored(below, "perplexity_model")
            parts.append(below.select("gram", "term", "n"))
    terms = parts[0]
    for part in parts[1:]:
        terms = terms.unionByName(part)
    # The longest n-grams are no contexts, so each has a single term.
    terms = terms.groupBy("gram").agg(F.sum("term").alias("term"), F.max("n").alias("n")).unionByName(below.select("gram", "term", "n"))
    return Model(stored(terms, "perplexity_terms"), unknown, vocabulary)


def _has_word(column: str) -> Column:
    return F.coalesce(F.col(column).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("string").cast("binary")))


def _send(context: SparkContext, parts: list[np.ndarray]) -> str:
    """Give every executor a file with one array, made of ``parts``; returns the file's name.

    It is written where Spark keeps the driver's own copy of such files, which would be a second one."""
    handle, path = tempfile.mkstemp(".npy", dir=os.path.realpath(SparkFiles.getRootDirectory()))
    os.close(handle)
    whole = np.lib.format.open_memmap(path, "w+", parts[0].dtype, (sum(map(len, parts)),))
    at = 0
    for part in parts:
        whole[at : at + len(part)] = part
        at += len(part)
    whole.flush()
    context.addFile(path)
    return os.path.basename(path)


def _tables(terms: pa.Table, pieces: int) -> list[list[np.ndarray]]:
    """Arrays, in parts, that hold ``terms``, sorted by ``gram``, of a vocabulary of so many ``pieces``.

    They are the shorter n-grams and their terms, and then, for the longest ones, where those of each
    shorter n-gram begin, their last pieces, and their terms. A context is at least as frequent as any
    n-gram it begins, so it is always there.
    """
    grams = terms["gram"].to_numpy().view(np.uint64)
    short = int(np.searchsorted(grams, np.uint64(1 << BITS * (ORDER - 1))))
    # The zero stands for no n-gram; it keeps the tables from being empty.
    shorter, longest = np.r_[np.zeros(1, np.uint64), grams[:short]], grams[short:]
    starts = np.append(np.searchsorted(longest, shorter << np.uint64(BITS)), len(longest))
    last = (longest & np.uint64((1 << BITS) - 1)).astype(np.min_scalar_type(pieces + FIRST_PIECE))
    first, rest = ([part.to_numpy() for part in t["term"].chunks] for t in (terms.slice(0, short), terms.slice(short)))
    return [[shorter], [np.zeros(1, np.float32), *first], [starts], [last, np.zeros(1, last.dtype)], [np.zeros(0, np.float32), *rest, np.zeros(1, np.float32)]]


def _find(values: np.ndarray, start: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each of ``wanted`` in its own ascending range of ``values``, and whether it is there."""
    low, high = start, end
    for _ in range(int((end - start).max(initial=0)).bit_length()):
        middle = (low + high) >> 1
        above = (values[middle] < wanted) & (low < high)
        low, high = np.where(above, middle + 1, low), np.where(above, high, middle)
    return low, (low < end) & (values[low] == wanted)


def _look_up(shared, files: list[str], others: str | None = None):
    """Each text's log probability by the terms in ``files`` alone, which hold the tables of
    :func:`_tables`, or all n-grams in the first two. N-grams that may have one of the other terms, by the
    filter in the file ``others``, follow in rows of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unknown, vocabulary = shared.value
        grams, terms, *longest = (np.load(SparkFiles.get(name), mmap_mode="r") for name in files)
        rare = np.load(SparkFiles.get(others), mmap_mode="r") if others else None
        encoder = piece_encoder(vocabulary)
        for batch in portions(batches, lambda b: b.column("text")):
            spelled = _spell(encoder, batch.column("text"))
            size = np.bincount(spelled.row, minlength=batch.num_rows) - 1
            total = size * unknown
            missed = []
            # Where the n-gram that ends at each piece stands in ``grams``, of the last order looked up.
            ending = np.zeros(len(spelled.row), np.int64)
            for order in range(1, ORDER + 1):
                at = np.flatnonzero(spelled.place >= order - 1)
                wanted = spelled.grams[at] & np.uint64((1 << BITS * order) - 1)
                if order == ORDER and longest:
                    starts, last, values = longest
                    context = ending[at - 1]
                    place, known = _find(last, starts[context], starts[context + 1], (wanted & np.uint64((1 << BITS) - 1)).astype(last.dtype))
                else:
                    by_gram = np.argsort(wanted)
                    at, wanted, values = at[by_gram], wanted[by_gram], terms
                    place = np.minimum(np.searchsorted(grams, wanted), len(grams) - 1)
                    known = grams[place] == wanted
                    ending[at] = np.where(known, place, 0)
                total += np.bincount(spelled.row[at[known]], weights=values[place[known]], minlength=batch.num_rows)
                if rare is not None:
                    at, wanted = at[~known], wanted[~known]
                    slot = wanted % np.uint64(FILTER_BITS)
                    possible = (rare[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                    missed.append((spelled.row[at[possible]], wanted[possible].view(np.int64)))
            # Negative numbers are no n-grams, and spread the rows of a join.
            rows = np.concatenate([np.arange(batch.num_rows), *[row for row, _ in missed]])
            looked = np.concatenate([-1 - np.arange(batch.num_rows), *[gram for _, gram in missed]])
            rest = np.zeros(len(rows) - batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(rows)), pa.array(looked), pa.array(np.r_[total, rest]), pa.array(np.r_[size, rest].astype(np.int64))],
                names=["key", "gram", "log_p", "size"],
            )
        # The worker stays for other steps, which need no encoder.
        piece_encoder.cache_clear()

    return run


def _filter(rare: DataFrame) -> np.ndarray:
    """One bit for each remainder that an n-gram of ``rare`` leaves; the size is always the same."""
    slot = F.col("gram") % FILTER_BITS
    bits = rare.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(gram % {FILTER_BITS} % 64 AS int))")).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64 + 1, np.uint64)
    out[bits.column("word").to_numpy()] = bits.column("bits").to_numpy().view(np.uint64)
    return out


def score(texts: DataFrame, model: Model, broadcast_terms: int = BROADCAST_TERMS) -> DataFrame:
    """The ``perplexity`` per piece of each different text in the column ``text``, with the text's
    MD5 as ``key``. Texts without a word are left out."""
    # Classes of frequency, each twice as frequent as the one before.
    scale = F.floor(F.log2("n")).cast("int")
    classes = sorted(model.terms.groupBy(scale.alias("scale")).count().collect(), reverse=True)
    room = np.cumsum([c["count"] for c in classes]) <= broadcast_terms
    lowest = min([c["scale"] for c, fits in zip(classes, room) if fits], default=64)
    frequent = model.terms.where(scale >= lowest).select("gram", F.col("term").cast("float")).orderBy("gram").toArrow()
    rare = model.terms.where(scale < lowest).select("gram", "term")
    more = not room.all()
    context = texts.sparkSession.sparkContext
    files = [_send(context, parts) for parts in _tables(frequent, piece_count(model.vocabulary))]
    del frequent
    others = _send(context, [_filter(rare)]) if more else None
    give_back_memory()
    keyed = texts.select(_text_key(F.col("text")).alias("key"), F.col("text").cast("string").alias("text")).where(_has_word("text"))
    found = keyed.mapInArrow(tidy(_look_up(context.broadcast((model.unknown, model.vocabulary)), files, others)), "key binary, gram long, log_p double, size long")
    if more:
        found = found.join(rare, "gram", "left")
        found = found.withColumn("log_p", F.col("log_p") + F.coalesce("term", F.lit(0.0)))
    # Copies of a text add to both sums alike.
    return found.groupBy("key").agg(F.exp(-F.sum("log_p") / F.sum("size")).alias("perplexity"))


def classify(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    quantile: float = 0.99,
    tolerance: float = 0.5,
    short_tolerance: float = 6.0,
    vocabulary: bytes | None = None,
) -> DataFrame:
    """Judge each document by its perplexity under a model of the trusted ones.

    The model learns from seven eighths of the trusted texts, copies of a text together. The others
    tell how texts score that it has not seen; if there are none, all trusted texts do.

    ``trusted_ids`` has one column of document ids. Returns one row per input row: ``doc`` (the
    row as it was), ``perplexity``, ``threshold`` and ``kept``. The threshold starts from the
    ``quantile`` of these documents' perplexities in the document's language; its logarithm
    is raised by ``tolerance``, and by ``short_tolerance`` over the root of the text's length in
    bytes, because short texts vary more. A language without such documents, or a null one,
    takes the quantile of all of them. Null texts and texts without a word have no
    perplexity and are rejected. Without any trusted text there is no model, and all that have
    text are kept. ``vocabulary`` is that of :func:`train`.
    """
    ids = trusted_ids.toDF("id").where("id is not null").distinct()
    texts = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].alias("text"), docs[f"`{lang_column}`"].cast("string").alias("lang"))
    trusted = texts.join(bounded_broadcast(ids), "id", "left_semi").select("text", "lang")
    trusted = trusted.withColumn("unseen", F.pmod(F.xxhash64("text"), F.lit(8)) == 0)
    whole = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    model = train(trusted.where("not unseen"), vocabulary=vocabulary) or train(trusted, vocabulary=vocabulary)
    if model is None:
        has_text = F.coalesce(F.col("doc")[text_column].rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
        return whole.select("doc", F.lit(None).cast("double").alias("perplexity"), F.lit(None).cast("double").alias("threshold"), has_text.alias("kept"))

    scores = bounded_broadcast(stored(score(texts, model), "perplexity_scores"))
    judges = trusted.select("lang", "unseen", _text_key(F.col("text")).alias("key")).join(scores, "key")
    unseen = judges.where("unseen")
    usual = (judges if unseen.isEmpty() else unseen).cube("lang").agg(
        F.percentile_approx("perplexity", quantile, 10_000).alias("usual"), F.grouping("lang").alias("all")
    )
    usual = stored(usual, "perplexity_quantiles")
    overall = usual.where("all = 1").first()["usual"]
    by_lang = usual.where("all = 0 and lang is not null").select(F.col("lang").alias("__lang"), "usual")
    scored = whole.withColumn("key", _text_key(F.col("doc")[text_column])).join(scores, "key", "left")
    scored = scored.join(F.broadcast(by_lang), F.col("doc")[lang_column].cast("string") == F.col("__lang"), "left")
    room = F.lit(tolerance) + F.lit(short_tolerance) / F.sqrt(F.greatest(F.octet_length(F.col("doc")[text_column]), F.lit(1)))
    scored = scored.select("doc", "perplexity", (F.coalesce("usual", F.lit(overall)) * F.exp(room)).alias("threshold"))
    return scored.withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled as good and not toxic, by every label they have."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.groupBy("doc_id").agg(F.bool_and(F.coalesce(good, F.lit(False))).alias("good")).where("good").select("doc_id")
