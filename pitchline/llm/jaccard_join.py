"""Near-duplicate documents by an exact Jaccard join on word n-grams, partitioned vertically.

The global order of n-grams is cut into fragments. For each fragment, one task sees that part of
every document and counts how many of its n-grams occur in other documents; the counts of all
fragments are summed per document. A document that shares less than the threshold with all
others together cannot link to any one of them and is done. The rest are put in global order,
rarest n-grams first: two documents that link must share one of the first few (the prefix), which
gives small buckets of possible partners. Inside a bucket, the overlap of every pair is again
counted fragment by fragment and summed.

Copies never become pairs: documents with equal n-gram sets are one text from the start, and a
bucket returns the links that hold its components together, not all links. A bucket of many
different texts is cut into blocks, and each pair of blocks is a task of its own, so no task
grows with the bucket; the comparisons in a bucket of b different near copies do grow with b².
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.components import connected_components, roots
from pitchline.llm.storage import stored
from pitchline.llm.words import give_back_memory, mix, ngrams, portions, tidy, words

# N-grams that one task holds at a time; the number of fragments follows from it.
FRAGMENT_NGRAMS = 3_000_000
# Bytes of an n-gram hash that travel; the fragment number stands for the rest.
_WIDTH = 6


def _distinct(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a text of fewer words is one n-gram."""
    found = words(column)
    key, first = ngrams(found.key, found.row, n)
    bounds = np.searchsorted(found.row[first], np.arange(len(column) + 1))
    at = np.searchsorted(found.row, np.arange(len(column) + 1))
    for i in range(len(column)):
        if bounds[i] < bounds[i + 1]:
            yield np.unique(key[bounds[i] : bounds[i + 1]])
        elif at[i] < at[i + 1]:
            short = found.key[at[i] : at[i + 1]]
            yield ngrams(short, np.zeros(len(short)), len(short))[0]
        else:
            yield np.empty(0, np.uint64)


def _set_key(grams: np.ndarray) -> int:
    """One 64-bit number for a set of n-grams; equal sets have equal numbers."""
    return int(mix(np.array([grams.sum(dtype=np.uint64) + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def _measure(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, lambda b: b.column(1)):
            sets = [(len(g), _set_key(g)) for g in _distinct(batch.column(1), n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in sets], pa.int64()), pa.array([k for _, k in sets], pa.int64())],
                names=["id", "n_grams", "set_key"],
            )

    return run


def _pack(grams: np.ndarray) -> bytes:
    return grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_WIDTH].tobytes()


def _unpack(parts: list[bytes]) -> np.ndarray:
    narrow = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, _WIDTH)
    wide = np.zeros((len(narrow), 8), np.uint8)
    wide[:, :_WIDTH] = narrow
    return wide.view("<u8").ravel()


def _values(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _cut(n: int, fragments: int):
    """Each batch's n-grams by fragment, packed: the texts' keys and sizes, then their n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in portions(batches, lambda b: b.column(0)):
            keys, sets = [], []
            for grams in _distinct(batch.column(0), n):
                key = _set_key(grams)
                if len(grams) and key not in seen:
                    seen.add(key)
                    keys.append(key)
                    sets.append(grams)
            if not keys:
                continue
            owner = np.repeat(np.arange(len(keys)), [len(g) for g in sets])
            grams = np.concatenate(sets)
            part = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            owner, grams, part = owner[order], grams[order], part[order]
            sizes = np.array([len(g) for g in sets], np.int32)
            names = np.array(keys, np.int64)
            bounds = np.searchsorted(part, np.arange(fragments + 1))
            rows = []
            for f in np.flatnonzero(np.diff(bounds)):
                piece = slice(bounds[f], bounds[f + 1])
                who, lengths = np.unique(owner[piece], return_counts=True)
                rows.append((int(f), names[who].tobytes(), sizes[who].tobytes(), lengths.astype(np.int32).tobytes(), _pack(grams[piece])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32(), *[pa.binary()] * 4], strict=True)],
                names=["fragment", "texts", "sizes", "lengths", "grams"],
            )

    return run


def _tidy(function: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``function``, after which its worker keeps no more memory than it needs."""

    def run(table: pa.Table) -> pa.Table:
        found = function(table)
        give_back_memory()
        return found

    return run


def _count_shared(groups: int):
    """Of one fragment, keep the n-grams that two or more texts have, and say how many have them."""

    def run(table: pa.Table) -> pa.Table:
        texts, sizes, lengths = _values(table["texts"], np.int64), _values(table["sizes"], np.int32), _values(table["lengths"], np.int32)
        grams = _unpack(table["grams"].to_pylist())
        _, firsts = np.unique(texts, return_index=True)
        once = np.zeros(len(texts), bool)
        once[firsts] = True
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
        if not once.all():
            real = once[owner]
            grams, owner = grams[real], owner[real]
        order = np.argsort(grams, kind="stable")
        ordered = grams[order]
        starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.empty(0, np.int64)
        runs = np.diff(np.r_[starts, len(ordered)])
        del ordered
        frequency = np.empty(len(grams), np.int32)
        frequency[order] = np.repeat(runs.astype(np.int32), runs)
        del order
        shared = frequency > 1
        grams, owner, frequency = grams[shared], owner[shared], frequency[shared]
        group = (mix(texts.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group[owner], kind="stable")
        grams, owner, frequency = grams[order], owner[order], frequency[order]
        bounds = np.searchsorted(group[owner], np.arange(groups + 1))
        fragment = table["fragment"][0].as_py() if len(table) else 0
        rows = []
        for g in np.flatnonzero(np.diff(bounds)):
            piece = slice(bounds[g], bounds[g + 1])
            who, first, count = np.unique(owner[piece], return_index=True, return_counts=True)
            who, count = who[np.argsort(first)], count[np.argsort(first)]
            rows.append((int(g), fragment, texts[who].tobytes(), sizes[who].tobytes(), count.astype(np.int32).tobytes(), _pack(grams[piece]), frequency[piece].tobytes()))
        return pa.table([pa.array([r[i] for r in rows], pa.int32() if i < 2 else pa.binary()) for i in range(7)], names=["part", "fragment", "texts", "sizes", "lengths", "grams", "frequencies"])

    return run


def _least(percent: int, size):
    """The smallest overlap with which a set of ``size`` can reach the threshold."""
    return -(-percent * size // 100)


def _sum_shared(percent: int):
    """Sum the shared n-grams of each text over the fragments; texts with too few are done."""

    def run(table: pa.Table) -> pa.Table:
        texts, sizes, lengths = _values(table["texts"], np.int64), _values(table["sizes"], np.int32), _values(table["lengths"], np.int32)
        frequencies = _values(table["frequencies"], np.int32)
        # The fragment's number takes the place of the two bytes that did not travel.
        grams = _unpack(table["grams"].to_pylist())
        fragments = np.repeat(table["fragment"].to_numpy().astype(np.uint64), [len(x) // _WIDTH for x in table["grams"].to_pylist()])
        grams = grams ^ mix(fragments + np.uint64(1))
        names, index = np.unique(texts, return_inverse=True)
        total = np.bincount(index, weights=lengths, minlength=len(names)).astype(np.int64)
        size = np.zeros(len(names), np.int64)
        size[index] = sizes
        live = total >= _least(percent, size)
        owner = np.repeat(index, lengths)
        keep = live[owner]
        owner, grams, frequencies = owner[keep], grams[keep], frequencies[keep]
        order = np.lexsort((grams, frequencies, owner))
        grams = grams[order].view(np.int64)
        kept = np.flatnonzero(live)
        ends = np.cumsum(total[kept])
        starts = ends - total[kept]
        prefix = total[kept] - _least(percent, size[kept]) + 1
        return pa.table(
            {
                "text": pa.array(names[kept], pa.int64()),
                "size": pa.array(size[kept], pa.int32()),
                "grams": pa.array([grams[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                "prefix": pa.array([grams[a : a + p] for a, p in zip(starts, prefix, strict=True)], pa.list_(pa.int64())),
            }
        )

    return run


# N-grams of a block's vocabulary counted at a time.
_SLICE = 4096


def _links(percent: int):
    """The links that join the texts of two blocks of a bucket, as (text, smallest text joined)."""

    def run(table: pa.Table) -> pa.Table:
        texts, sizes = table["text"].to_numpy(), table["size"].to_numpy().astype(np.int64)
        packed = table["grams"].to_pylist()
        grams = np.frombuffer(b"".join(packed), np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(x) // 8 for x in packed])
        order = np.argsort(grams, kind="stable")
        owner = owner[order]
        place = np.cumsum(np.r_[False, np.diff(grams[order]) != 0]) if len(grams) else grams
        overlap = np.zeros((len(texts), len(texts)), np.float64)
        for low in range(0, int(place[-1]) + 1 if len(place) else 0, _SLICE):
            here = slice(*np.searchsorted(place, [low, low + _SLICE]))
            holds = np.zeros((len(texts), _SLICE), np.float32)
            holds[owner[here], place[here] - low] = 1
            overlap += holds @ holds.T
        a, b = np.nonzero(100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap))
        order = np.argsort(texts)
        rank = np.empty(len(texts), np.int64)
        rank[order] = np.arange(len(texts))
        low = texts[order][roots(rank[a], rank[b], len(texts))]
        far = low != texts[order]
        return pa.table({"a": texts[order][far], "b": low[far]})

    return run


def near_duplicate_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5, percent: int = 80, block: int = 256, fragment: int | None = None
) -> DataFrame:
    """The near-duplicate group of every document.

    Words are separated by ASCII white space and compared with A-Z in lower case. A document's set
    holds its distinct runs of ``n`` words; a text of fewer words is a single run. Two documents
    link when ``100 * intersection >= percent * union`` of their sets. Returns one row per input
    row: ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``, the smallest id that
    links lead to, its own included. A null, empty or blank text has no set and links with
    nothing, so it keeps its own id. Rows that repeat an id each count as a document. A null id is
    allowed and never names a component that has another id. Other columns are ignored.

    ``block`` is the number of texts in a block of a large bucket. ``fragment`` is the number of
    n-grams that one task holds, FRAGMENT_NGRAMS by default; smaller fragments take less memory and
    more disk, as each names its texts anew. Neither changes the result. Texts are told apart by 64-bit
    hashes of their sets.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    sets = stored(source.mapInArrow(tidy(_measure(n)), f"id {id_type}, n_grams long, set_key long"), "near_duplicate_sets")
    fragments = int((sets.agg(F.sum("n_grams")).first()[0] or 0) // (fragment or FRAGMENT_NGRAMS)) + 1

    packed = "texts binary, sizes binary, lengths binary, grams binary"
    cut = source.select("text").mapInArrow(tidy(_cut(n, fragments)), f"fragment int, {packed}")
    shared = cut.groupBy("fragment").applyInArrow(_tidy(_count_shared(fragments)), f"part int, fragment int, {packed}, frequencies binary")
    texts = stored(
        shared.groupBy("part").applyInArrow(_tidy(_sum_shared(percent)), "text long, size int, grams binary, prefix array<long>"),
        "near_duplicate_texts",
    )

    prefix = texts.select("text", F.explode("prefix").alias("gram"))
    first = prefix.groupBy("gram").agg(F.min("text").alias("first"))
    partners = prefix.join(first, "gram").where("text != first").select("text", "first").distinct()
    near = connected_components(partners).select(F.col("node").alias("text"), F.col("root").alias("bucket"))
    members = near.unionByName(near.select(F.col("bucket").alias("text"), "bucket").distinct())
    blocks = near.groupBy("bucket").agg(F.ceil((F.count("*") + 1) / F.lit(block)).cast("int").alias("blocks"))
    placed = members.join(blocks, "bucket").withColumn("own", F.pmod(F.xxhash64("text"), F.col("blocks")).cast("int"))
    cells = (
        placed.join(texts.select("text", "size", "grams"), "text")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "text", "size", "grams")
    )
    links = cells.groupBy("bucket", "low", "high").applyInArrow(_tidy(_links(percent)), "a long, b long")
    joined = connected_components(links)

    named = sets.where("n_grams > 0").groupBy("set_key").agg(F.min("id").alias("least"))
    named = named.join(joined.select(F.col("node").alias("set_key"), "root"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    component = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = named.join(component, "root").select("set_key", "component_id")
    with_set = sets.where("n_grams > 0").join(named, "set_key").select("id", "n_grams", "component_id")
    without = sets.where("n_grams = 0").select("id", "n_grams", F.col("id").alias("component_id"))
    return with_set.unionByName(without).select(F.col("id").alias("doc_id"), F.col("n_grams").alias("n_shingles"), "component_id")
