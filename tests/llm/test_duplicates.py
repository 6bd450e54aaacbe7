"""Near duplicates, repeated passages and benchmark leaks against plain Python. Texts are made up."""

import random
import re

from pitchline.llm import decontamination, jaccard_join
from pitchline.llm.jaccard_join import near_duplicate_components
from pitchline.llm.passage_dedup import find_repeated_passages, remove_repeated_passages

SCHEMA = "doc_id long, text string, id string, __text string"


def _text(draw, n):
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(n))


def _near_copies(draw):
    """Chains and groups of edited copies, exact copies, and texts of all small lengths."""
    texts = [None, "", "  \n", "One", "one", "one two", "A b c d", "a b c d", "a b c d e"]
    for size in (30, 60, 200):
        base = _text(draw, size).split()
        for _ in range(25):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(size)] = f"x{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
        step = list(base)
        for _ in range(6):
            step = step[3:] + [f"y{draw.randrange(10**6)}" for _ in range(3)]
            texts.append(" ".join(step))
    return texts + texts[12:20] + [_text(draw, 80) for _ in range(20)]


def _components(texts, n, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i : i + n]) for i in range(len(found) - n + 1)} or ({tuple(found)} if found else set()))
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and least[i] != least[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    least[i] = least[j] = min(least[i], least[j])
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, least, strict=True))}


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    texts = _near_copies(random.Random(5))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    # Small limits make several fragments, and several blocks in one bucket.
    monkeypatch.setattr(jaccard_join, "FRAGMENT_NGRAMS", 2000)
    found = near_duplicate_components(docs, n=4, percent=85, block=10)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == _components(texts, 4, 85)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicate_components(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = spark.createDataFrame([(2, None, "", ""), (2, None, "", ""), (None, " ", "", "")], SCHEMA)
    assert sorted(map(tuple, near_duplicate_components(blank).collect()), key=str) == [(2, 0, 2), (2, 0, 2), (None, 0, None)]


def test_passage_inside_lines_stays_once(spark):
    draw = random.Random(2)
    passage = _text(draw, 70)
    texts = [f"{_text(draw, 30)} {passage} {_text(draw, 30)}\n{_text(draw, 9)}" for _ in range(12)] + [None, "", _text(draw, 50), "short line\nshort line"]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in find_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4)).select("doc.doc_id", "text", "removed").collect()}
    core = " ".join(passage.split()[25:45])
    assert [i for i, r in found.items() if core in (r["text"] or "")] == [0]
    for i, text in enumerate(texts):
        left, at = "", 0
        for span in found[i]["removed"]:
            assert text[span["start"] : span["end"]] in passage
            left, at = left + text[at : span["start"]], span["end"]
        assert found[i]["text"] == (None if text is None else left + text[at:])
    assert all(found[i]["text"] == texts[i] for i in (0, 12, 13, 14, 15))


def test_short_passages_inside_lines_stay_once(spark):
    draw = random.Random(7)
    passages = [_text(draw, draw.randrange(51, 61)) for _ in range(400)]
    # Words around the passages occur once only.
    texts = [" ".join([*(f"a{n}x{i}" for i in range(30)), p, *(f"b{n}x{i}" for i in range(30))]) for n, p in enumerate(passages * 3)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    left = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs).collect()}
    assert all(left[i] == texts[i] for i in range(400))
    for i in range(400, 1200):
        words = passages[i % 400].split()
        assert " ".join(words[15:-15]) not in left[i] and len(left[i].split()) <= 60 + 30
        assert left[i].split()[:30] == texts[i].split()[:30] and left[i].split()[-30:] == texts[i].split()[-30:]


def test_first_words_of_repeating_text_stay(spark):
    docs = spark.createDataFrame([(1, "one two three " * 40, "x", "y")], SCHEMA)
    left = remove_repeated_passages(docs).first()["text"].split()
    assert left[:20] == ("one two three " * 7).split()[:20] and len(left) < 40


def test_repeated_passages_keep_columns(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(docs).schema == docs.schema and remove_repeated_passages(docs).count() == 0


ITEMS = [("b", "The quick, brown fox jumps over the lazy dog and runs far away."), ("a", "Only three words"), ("c", "..."), (None, "no id here"), ("d", None)]


def test_benchmark_hits_and_removal(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    texts = {
        1: "é start. the QUICK brown fox jumps over the lazy dog and stops here, with more text after it to stay",
        2: "ONLY three... words",
        3: "the quick brown fox jumps over the lazy dog",
        4: None,
        5: "before only three words between only three words after it all there is much more clean text",
    }
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], SCHEMA)
    found = decontamination.find_benchmark_hits(docs, benchmark).select("doc.doc_id", "n_words", "n_hit", "item_ids")
    assert {r[0]: (r[1], r[2], r[3]) for r in found.collect()} == {
        1: (21, 10, ["b"]), 2: (3, 3, ["a"]), 3: (9, 0, []), 4: (0, 0, []), 5: (17, 6, ["a"]),
    }
    clean = decontamination.remove_benchmark_passages(docs, benchmark)
    assert clean.schema == docs.schema
    left = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert left == {
        1: "é start.  stops here, with more text after it to stay", 3: texts[3], 4: None,
        5: "before  between  after it all there is much more clean text",
    }


def test_benchmark_in_blocks_gives_the_same(spark, monkeypatch):
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    docs = spark.createDataFrame([(1, f"{ITEMS[0][1]} and only three words", "", "")], SCHEMA)
    whole = decontamination.contamination_report(docs, benchmark).collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 20)
    assert decontamination.contamination_report(docs, benchmark).collect() == whole
    assert whole[0]["n_items"] == 2 and whole[0]["contaminated"]
