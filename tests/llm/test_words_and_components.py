import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchline.llm.components import connected_components, roots
from pitchline.llm.words import ALPHANUMERIC, SPACED, ngrams, portions, words

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAzZ09 \n\t\v.,é漢😀\x00-", max_size=40)), max_size=8)


def _spell(found):
    return [(int(r), found.data[a:b].tobytes().decode()) for r, a, b in zip(found.row, found.start, found.end, strict=True)]


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_words_match_their_patterns(texts):
    lower = str.maketrans("AZ", "az")
    for table, pattern in ((SPACED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        expected = [(i, w) for i, t in enumerate(texts) for w in re.findall(pattern, (t or "").translate(lower))]
        found = words(pa.array(texts, pa.string()), table)
        assert _spell(found) == expected
        by_word = {w: k for (_, w), k in zip(expected, found.key.tolist(), strict=True)}
        assert len(set(by_word.values())) == len(by_word)
        assert [by_word[w] for _, w in expected] == found.key.tolist()


def test_long_words_and_blocks_hash_alike():
    long = "x" * 2_500_000
    found = words(pa.array([f"{long} a b", f"c {long}"]))
    assert found.key[0] == found.key[4] and len(set(found.key.tolist())) == 4


def test_ngrams_stay_within_a_text():
    found = words(pa.array(["a b c", "b c", "c"]))
    keys, first = ngrams(found.key, found.row, 2)
    assert first.tolist() == [0, 1, 3] and keys[1] == keys[2] != keys[0]


def test_portions_keep_all_rows():
    batch = pa.RecordBatch.from_arrays([pa.array(["a" * 5_000_000, None, "b" * 9_000_000, "", "c"])], names=["t"])
    parts = list(portions(iter([batch]), lambda b: b.column(0)))
    assert len(parts) > 1
    assert [x for p in parts for x in p.column(0).to_pylist()] == batch.column(0).to_pylist()


def _plain_roots(edges, n):
    parent = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(parent[a], parent[b])
            if parent[a] != low or parent[b] != low:
                parent[a] = parent[b] = low
                changed = True
    return parent


@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), max_size=25))
def test_roots(edges):
    a, b = (np.array([e[i] for e in edges], np.int64) for i in (0, 1))
    assert roots(a, b, 15).tolist() == _plain_roots(edges, 15)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 160)]
    edges = chain + star + [(200, 200), (7, 3), (None, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7))
    expected = {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)}
    assert {r["node"]: r["root"] for r in found.collect()} == expected


def test_edges_are_found_once(spark):
    rows = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    edges = spark.range(100).selectExpr("id", "id + 1 AS other").mapInArrow(count, "id long, other long")
    assert connected_components(edges).count() == 100
    assert rows.value == 100


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
