"""Packing documents into training sequences of a fixed number of tokens.

Best fit, longest document first: each goes to the open sequence with the least room that still
holds it and has no document of the same source or duplicate cluster. Sequences are kept in order
of room, and each carries bitmaps of its sources and clusters, so the search moves from the
tightest fit upwards until it finds a compatible one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.words import tidy

# Documents packed together; a task takes one such group after the other.
GROUP_DOCUMENTS = 8192


class _Bins:
    """Open sequences by the room they have left."""

    def __init__(self) -> None:
        self.sources: list[int] = []
        self.clusters: list[int] = []
        self._by_room: dict[int, list[int]] = defaultdict(list)
        self._rooms = 0

    def take(self, length: int, source: int, cluster: int) -> tuple[int, int] | None:
        """Remove and return the tightest compatible sequence and its room."""
        above = self._rooms >> length
        room = length
        while above:
            step = (above & -above).bit_length() - 1
            room, above = room + step, above >> step
            bins = self._by_room[room]
            for i, b in enumerate(bins):
                if not (self.sources[b] & source or self.clusters[b] & cluster):
                    del bins[i]
                    if not bins:
                        self._rooms ^= 1 << room
                    return b, room
            room, above = room + 1, above >> 1
        return None

    def add(self) -> int:
        self.sources.append(0)
        self.clusters.append(0)
        return len(self.sources) - 1

    def put(self, b: int, room: int, source: int, cluster: int) -> None:
        self.sources[b] |= source
        self.clusters[b] |= cluster
        if room:
            self._by_room[room].append(b)
            self._rooms |= 1 << room


def pack(documents: list[tuple], capacity: int) -> list[tuple]:
    """Pack ``(source, cluster, length)`` triples into sequences of ``capacity`` tokens.

    Returns ``(document, piece, start, length, sequence, offset)`` with positions in ``documents``.
    A longer document is cut: all pieces but the last fill a sequence of their own. One without
    tokens is in no sequence. Null sources and clusters are compatible with everything.
    """
    source_bits: dict = {None: 0}
    members: dict = defaultdict(int)
    for source, cluster, _ in documents:
        source_bits.setdefault(source, 1 << len(source_bits))
        members[cluster] += 1
    # A cluster with one member here cannot conflict.
    cluster_bits: dict = {}
    for cluster, count in members.items():
        if cluster is not None and count > 1:
            cluster_bits[cluster] = 1 << len(cluster_bits)
    bins, out, tails = _Bins(), [], []
    for i, (_, _, length) in enumerate(documents):
        whole, tail = divmod(length, capacity)
        for piece in range(whole):
            out.append((i, piece, piece * capacity, capacity, bins.add(), 0))
        if tail:
            tails.append((-tail, i, whole))
        elif not length:
            out.append((i, 0, 0, 0, None, None))
    for negative, i, piece in sorted(tails):
        source, cluster = source_bits[documents[i][0]], cluster_bits.get(documents[i][1], 0)
        found = bins.take(-negative, source, cluster)
        b, room = found or (bins.add(), capacity)
        bins.put(b, room + negative, source, cluster)
        out.append((i, piece, piece * capacity, -negative, b, capacity - room))
    return out


def _pack_groups(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            nonlocal first
            found = pack([r[1:] for r in rows], capacity)
            sequence = [None if b is None else first + b for *_, b, _ in found]
            first += 1 + max((b for *_, b, _ in found if b is not None), default=-1)
            columns = list(zip(*found, strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array([rows[i][0] for i in columns[0]], id_type), *[pa.array(c, pa.int64()) for c in columns[1:4]], pa.array(sequence, pa.int64()), pa.array(columns[5], pa.int64())],
                names=["id", "piece", "start", "n_tokens", "sequence", "offset"],
            )

        waiting: list[tuple] = []
        for batch in batches:
            id_type = batch.schema.field("id").type
            waiting += zip(*(batch.column(c).to_pylist() for c in ("id", "source", "cluster", "length")), strict=True)
            while len(waiting) >= GROUP_DOCUMENTS:
                yield packed(waiting[:GROUP_DOCUMENTS])
                del waiting[:GROUP_DOCUMENTS]
        if waiting:
            yield packed(waiting)

    return run


def pack_sequences(
    lengths: DataFrame, capacity: int = 4096, id_column: str = "doc_id", length_column: str = "n_tokens", source_column: str = "source", cluster_column: str = "cluster"
) -> DataFrame:
    """Assign every document, given by its number of tokens, to training sequences.

    Returns one row per piece: ``doc_id``, ``piece`` (0 unless the document is longer than
    ``capacity``), ``start`` and ``n_tokens`` (its range of the document's tokens), ``sequence``
    and ``offset`` (where it begins in the sequence). No sequence holds two documents of one
    source or of one cluster; null ones are compatible with all. A document without tokens, or
    with a null length, gets a row with a null sequence. Rows that repeat an id are packed each.
    Documents are dealt into groups by hash and each group is packed by itself, so a frequent
    source or a large cluster is spread over all tasks.
    """
    rows = lengths.select(
        F.col(f"`{id_column}`").alias("id"),
        F.col(f"`{source_column}`").cast("string").alias("source"),
        F.col(f"`{cluster_column}`").cast("string").alias("cluster"),
        F.greatest(F.coalesce(F.col(f"`{length_column}`").cast("long"), F.lit(0)), F.lit(0)).alias("length"),
    )
    # Sorting makes a repeated task pack the same groups again.
    dealt = rows.withColumn("deal", F.xxhash64(*rows.columns)).repartition("deal").sortWithinPartitions("deal", *rows.columns)
    id_type = rows.schema["id"].dataType.simpleString()
    packed = dealt.mapInArrow(tidy(_pack_groups(capacity)), f"id {id_type}, piece long, start long, n_tokens long, sequence long, offset long")
    return packed.withColumnRenamed("id", "doc_id")
