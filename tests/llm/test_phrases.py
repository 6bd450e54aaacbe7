"""Phrase mining against a plain count of every phrase."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pitchline.llm import phrases


def plain_collocations(docs, least, longest, top):
    counts, total = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    inner = {
        (lang, words[i : i + size])
        for (lang, words), n in frequent.items()
        for size in range(2, len(words))
        for i in range(len(words) - size + 1)
        if n >= counts[lang, words[i : i + size]]
    }
    found = []
    for (lang, words), a in frequent.items():
        if (lang, words) not in inner:
            cuts = [(1000 * a * total[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.append((lang, " ".join(words), a, counts[lang, words[:k]], counts[lang, words[k:]], total[lang], score))
    found.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    out = []
    for row in found:
        ranks[row[0]] += 1
        if ranks[row[0]] <= top:
            out.append((row[0], ranks[row[0]], *row[1:]))
    return out


def invented_texts():
    """Texts made up for the test: few words, so that phrases repeat and overlap."""
    rng = random.Random(4)
    words = ["a", "a", "A", "of", "the", "é", "日本", "x\x00y", "▁", "New", "york"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ; "]
    texts = ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 80))) for _ in range(120)]
    langs = [rng.choice(["en", "en", "fr", None, "und", ""]) for _ in texts]
    fixed = [(None, "en"), ("", "en"), (" \t\n", None), ("one two three four five six", "de")] * 12 + [("rare words only", "it")]
    return list(zip(texts, langs, strict=True)) + fixed


def test_collocations_equal_a_plain_count(spark):
    docs = invented_texts()
    table = spark.createDataFrame([(i, t, lang, i) for i, (t, lang) in enumerate(docs)], "doc_id long, text string, lang string, n long").repartition(3)
    for least, longest, top in [(10, 5, 2000), (5, 3, 7), (1, 5, 50), (12, 2, 2000)]:
        got = [tuple(r) for r in phrases.collocations(table, least, longest, top).orderBy("lang", "rank").collect()]
        assert got == plain_collocations(docs, least, longest, top)


def test_products_beyond_64_bits_stay_exact(spark):
    counts = spark.createDataFrame([(3_000_000_000_000, 7_000_000_000_000, 4_000_000_001, 4_000_000_007)], "a long, n long, l long, r long")
    got = counts.select(phrases.score(F.col("a"), F.col("n"), F.col("l"), F.col("r"))).first()[0]
    assert got == 1000 * 3_000_000_000_000 * 7_000_000_000_000 // (4_000_000_001 * 4_000_000_007)


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
