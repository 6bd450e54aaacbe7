"""Finding and removing benchmark passages in training documents.

The benchmark's word windows form a hash set that is broadcast; every window of every document is
looked up in it, and each hit is compared word by word before it counts. A benchmark too large for
one broadcast is taken in blocks, and each block scans the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.words import ALPHANUMERIC, ngrams, portions, tidy, words

# Bytes of benchmark text whose windows are broadcast at once.
BLOCK_BYTES = 32 << 20
_HITS = "array<struct<first:int,last:int,item:string>>"
_HITS_ARROW = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("item", pa.string())]))
_FILTER_BITS = 22


def benchmark_windows(items: list[tuple[str, str]], n: int) -> dict[int, dict[int, list[tuple[bytes, str]]]]:
    """For each window length, the windows by hash: their words joined by spaces, and the item.

    An item of fewer than ``n`` words is one window; an item without words has none.
    """
    windows: dict[int, dict[int, list[tuple[bytes, str]]]] = defaultdict(lambda: defaultdict(list))
    found = words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    bounds = np.searchsorted(found.row, np.arange(len(items) + 1))
    for i, (item, _) in enumerate(items):
        own = slice(bounds[i], bounds[i + 1])
        length = min(n, own.stop - own.start)
        if not length:
            continue
        spelled = [found.data[a:b].tobytes() for a, b in zip(found.start[own], found.end[own], strict=True)]
        for key, j in zip(*(x.tolist() for x in ngrams(found.key[own], found.row[own], length)), strict=True):
            entry = (b" ".join(spelled[j : j + length]), item)
            if entry not in windows[length][key]:
                windows[length][key].append(entry)
    return {length: dict(by_key) for length, by_key in windows.items()}


def _scan(shared, text_column: str):
    """Append to each document the word ranges that occur in an item, and count its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = []
        for length, by_key in shared.value.items():
            keys = np.sort(np.fromiter(by_key, np.uint64, len(by_key)))
            sieve = np.zeros(1 << _FILTER_BITS, bool)
            sieve[keys >> np.uint64(64 - _FILTER_BITS)] = True
            tables.append((length, by_key, keys, sieve))
        for batch in portions(batches, lambda b: b.column("doc").field(text_column)):
            found = words(batch.column("doc").field(text_column), ALPHANUMERIC)
            hits: list[list[dict]] = [x or [] for x in batch.column("__hits").to_pylist()]
            last: dict[tuple[int, str], dict] = {}
            begins = np.searchsorted(found.row, np.arange(batch.num_rows + 1))
            for length, by_key, keys, sieve in tables:
                key, first = ngrams(found.key, found.row, length)
                maybe = np.flatnonzero(sieve[key >> np.uint64(64 - _FILTER_BITS)])
                at = np.minimum(np.searchsorted(keys, key[maybe]), len(keys) - 1)
                for k in maybe[keys[at] == key[maybe]]:
                    j = first[k]
                    span = slice(j, j + length)
                    spelled = b" ".join(found.data[a:b].tobytes() for a, b in zip(found.start[span], found.end[span], strict=True))
                    row = int(found.row[j])
                    begin = int(j - begins[row])
                    for window, item in by_key[int(key[k])]:
                        if window != spelled:
                            continue
                        open_hit = last.get((row, item))
                        if open_hit and begin <= open_hit["last"] and begin >= open_hit["first"]:
                            open_hit["last"] = max(open_hit["last"], begin + length)
                        else:
                            last[row, item] = hit = {"first": begin, "last": begin + length, "item": item}
                            hits[row].append(hit)
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns["__hits"] = pa.array(hits, _HITS_ARROW)
            columns["__n_words"] = pa.array(np.diff(begins), pa.int64())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return run


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of about BLOCK_BYTES; one block holds any usual benchmark."""
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).cast("string").alias("text"))
    items = items.where("item is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]


def find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", n: int = 10, item_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """``docs`` as a struct ``doc`` per row, with what each document shares with the benchmark.

    Words are runs of ASCII letters and digits and of characters outside ASCII, with A-Z compared
    in lower case. A window is ``n`` consecutive words of an item, or the whole item if it has
    fewer. Returns ``doc`` (the row as it was), ``n_words``, ``n_hit`` (words inside any occurrence
    of a window), ``item_ids`` (the items with occurring windows, distinct, sorted as strings) and
    ``hits`` (per item, the word ranges ``first`` to before ``last``). Null and blank texts have no
    words. Items without id or text are ignored, and so are repeated items.
    """
    found = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    found = found.select("doc", F.lit(None).cast(_HITS).alias("__hits"), F.lit(0).cast("long").alias("__n_words"))
    for items in _blocks(benchmark, item_column, item_text_column):
        shared = docs.sparkSession.sparkContext.broadcast(benchmark_windows(items, n))
        found = found.mapInArrow(tidy(_scan(shared, text_column)), found.schema)
    hits = F.coalesce("__hits", F.array().cast(_HITS))
    # Overlapping ranges count once: each adds what lies beyond the furthest end so far.
    covered = F.aggregate(
        F.array_sort(hits),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, x: F.struct(
            (acc["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(x["first"], acc["end"]))).alias("n"),
            F.greatest(acc["end"], x["last"]).alias("end"),
        ),
        lambda acc: acc["n"].cast("long"),
    )
    return found.select(
        "doc", F.col("__n_words").alias("n_words"), covered.alias("n_hit"), F.array_sort(F.array_distinct(F.transform(hits, lambda x: x["item"]))).alias("item_ids"), hits.alias("hits")
    )


def _cut_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, hits in zip(batch.column("__text").to_pylist(), batch.column("__hits").to_pylist(), strict=True):
            if text is not None and hits:
                found = words(pa.array([text], pa.string()), ALPHANUMERIC)
                raw, kept, at = text.encode(), [], 0
                for hit in sorted(hits, key=lambda h: h["first"]):
                    begin, end = int(found.start[hit["first"]]), int(found.end[hit["last"] - 1])
                    kept.append(raw[at : max(at, begin)])
                    at = max(at, end)
                text = b"".join([*kept, raw[at:]]).decode()
            texts.append(text)
        columns = {name: batch.column(name) for name in batch.schema.names}
        columns["__text"] = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", n: int = 10, drop_share: float = 0.5, item_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """``docs`` without the benchmark's passages, in the same columns.

    Words inside a hit are cut from the text, with what stands between them. A document of which
    more than ``drop_share`` of the words are hit goes as a whole. All others stay unchanged.
    """
    found = find_benchmark_hits(docs, benchmark, text_column, n, item_column, item_text_column)
    found = found.where(F.col("n_hit") <= F.lit(drop_share) * F.col("n_words"))
    found = found.select("doc", F.col("doc")[text_column].alias("__text"), F.col("hits").alias("__hits"))
    cut = found.mapInArrow(tidy(_cut_hits), found.schema)
    return cut.select(*[F.col("__text").alias(c) if c == text_column else F.col("doc")[c].alias(c) for c in docs.columns])


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words hit, and the items found, as a count and a digest."""
    found = find_benchmark_hits(docs.select("doc_id", "text"), benchmark)
    return found.select(
        F.col("doc.doc_id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
