"""Sharding, rules, token counts, packing, licences, archives and the classifier on small rows
made up for these tests."""

import collections
import hashlib
import pickle
import random
import re
import time
import types
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchline.llm import licenses, packing, perplexity, sharding, token_counts, web_archive
from pitchline.llm.piece_encoding import piece_encoder
from pitchline.llm.quality_rules import apply_quality_rules
from pitchline.llm.storage import stored

ENCODER = piece_encoder(perplexity.installed_vocabulary())
COMMON = "the of and to in that is was for on with as at by from this which or had not are but be have one were all we when there".split()
DOCS = "doc_id long, text string, lang string, source string, shard string"


def test_shards_are_even_and_gapless(spark):
    rows = [(i, f"t{i}", "en", "s", "x") for i in range(500)] + [(7, "copy", None, None, "x")] * 400 + [(None, None, "en", "s", "x")] * 33
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = sharding.assign_shards(docs, ["doc_id", "text"], 7).collect()
    assert collections.Counter((r["doc_id"], r["text"]) for r in found) == collections.Counter((r[0], r[1]) for r in rows)
    slots = collections.defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert {len(s) for s in slots.values()} <= {133, 134} and len(slots) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(docs.limit(0), ["doc_id"], 3).count() == 0


def test_few_rows_move_to_a_new_shard(spark):
    ids = spark.range(20_000)
    before = {r["id"]: r["shard"] for r in sharding.assign_shards(ids, ["id"], 10, slack=0.25).collect()}
    after = {r["id"]: r["shard"] for r in sharding.assign_shards(ids, ["id"], 11, slack=0.25).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.2 * len(before)


def test_quality_rules(spark):
    draw = random.Random(1)
    clean = [" ".join(draw.choice(["river", "stone", "market", "a", "of", "window"]) + str(draw.randrange(99)) for _ in range(120)) for _ in range(300)]
    odd = [" ".join(w + "###" for w in clean[0].split()), "word " * 100, "too short", None, "same line here\n" * 40]
    rows = [(i, t, "en" if i % 2 else None, "s", "x") for i, t in enumerate(clean + odd)]
    found = {r["doc_id"]: r for r in apply_quality_rules(spark.createDataFrame(rows, DOCS), min_documents=100).collect()}
    assert all(found[i]["kept"] for i in range(300)) and not any(found[300 + i]["kept"] for i in range(5))
    assert (found[300]["n_symbols"], found[300]["base_failed"]) == (360, False)
    assert tuple(found[304])[1:7] == (120, 480, 0, 39, 120, True) and tuple(found[303])[1:6] == (0,) * 5


def _greedy(word, pieces):
    text, at, count = (token_counts.WORD_START + word).encode(), 0, 0
    while at < len(text):
        at += next(n for n in range(len(text) - at, 0, -1) if n == 1 or text[at : at + n] in pieces)
        count += 1
    return count


def test_token_counts_match_greedy_pieces(spark):
    draw = random.Random(3)
    pieces = ["▁", "▁a", "ab", "abab", "ababc", "bca", "é", "▁éa", "cab", "aaaa", "aaaaaaab"]
    texts = [" ".join("".join(draw.choice("abcé漢") for _ in range(draw.randrange(1, 14))) for _ in range(30)) for _ in range(40)]
    texts += [None, "", " \n", "a" * 700 + "b", "a" * 255 + " " + "ab" * 128]
    docs = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], DOCS)
    known = {p.encode() for p in pieces}
    found = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in token_counts.token_counts(docs, pieces).collect()}
    assert found == {i: (len((t or "").split()), sum(_greedy(w, known) for w in (t or "").split())) for i, t in enumerate(texts)}


def test_packing_keeps_everything_apart_and_tight(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice(["hot", "hot", "b", "c", "d", None]), draw.choice([None, draw.randrange(60)]), draw.choice([0, None, 5, 40, 99, 100, 101, 350])) for i in range(900)]
    lengths = spark.createDataFrame(rows, "doc_id long, source string, cluster long, n_tokens long")
    found = packing.pack_sequences(lengths, capacity=100).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in found:
        by_doc[r["doc_id"]].append((r["start"], r["n_tokens"]))
        if r["sequence"] is not None:
            by_sequence[r["sequence"]].append(r)
    for i, _, _, length in rows:
        parts = sorted(by_doc[i])
        assert sum(n for _, n in parts) == (length or 0) and [s for s, _ in parts] == [100 * k for k in range(len(parts))]
    for parts in by_sequence.values():
        ranges = sorted((r["offset"], r["offset"] + r["n_tokens"]) for r in parts)
        assert ranges[0][0] == 0 and ranges[-1][1] <= 100 and all(a[1] == b[0] for a, b in zip(ranges, ranges[1:], strict=False))
        for column in (1, 2):
            values = [rows[r["doc_id"]][column] for r in parts if rows[r["doc_id"]][column] is not None]
            assert len(values) == len(set(values))


def test_packing_takes_the_tightest_compatible_sequence():
    found = packing.pack([("a", None, 70), ("b", None, 60), ("a", None, 30), ("c", 1, 20), ("d", 1, 10)], 100)
    assert {document: sequence for document, *_, sequence, _ in found} == {0: 0, 1: 1, 2: 1, 3: 0, 4: 1}


def test_licences(spark):
    header = "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except\nin compliance with the License.\n"
    texts = {
        1: "Some text.\nReleased under the MIT License.\nMore.", 2: "A licence is mentioned here.", 3: None, 4: header,
        5: "Licensed under CC BY-NC 4.0. This project is licensed under the MIT License.",
    }
    found = licenses.find_licences(spark.createDataFrame([(i, t, "", "", "") for i, t in texts.items()], DOCS)).collect()
    assert {r["doc_id"]: r["licences"] for r in found} == {1: ["MIT"], 2: [], 3: [], 4: ["Apache-2.0"], 5: ["CC-BY-NC-4.0", "MIT"]}


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""
BSD = """Copyright (c) 2020, A. Holder
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""


def test_licences_in_lines_and_across_them(spark):
    texts = {
        APACHE: ["apache-2-grant", "apache-compliance", "as-is-basis"],
        "".join(f" * {line}\n" for line in APACHE.splitlines()): ["apache-2-grant", "apache-compliance", "as-is-basis"],
        BSD: ["reserved", "bsd-grant", "bsd-source", "bsd-binary"],
        "No end mark here\nLicensed under the Apache License, Version 2.0.\nMore": ["apache-2-ref"],
        "A title\nThis work is licensed under the GNU General Public License, version 2\nReleased under\nthe MIT License.": ["gpl-2-ref", "mit-ref"],
        "It was never released under the MIT License. Nor is it released under the MIT License today.": [],
    }
    found = licenses.find_licences(spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], DOCS)).collect()
    assert {r["doc_id"]: r["sentences"] for r in found} == dict(enumerate(texts.values()))
    assert [r["licences"] for r in sorted(found)][:3] == [["Apache-2.0"], ["Apache-2.0"], ["BSD-2-Clause", "all-rights-reserved"]]


GPL = """This program is free software{mark} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{either} either version {version} of the License, or
(at your option) any later version.
"""
USEFUL = """
This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
ENDORSE = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
ASF = """The ASF licenses this file
to you under the Apache License, Version 2.0 (the
"License"); you may not use this file except in compliance
with the License.
"""


UNLICENSE = "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, use, compile, sell, or distribute it."
ZLIB = """This software is provided 'as-is', without any express or implied
warranty.  In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:
"""
ECLIPSE = """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/
"""


def test_texts_that_state_no_licence(spark):
    texts = [
        "This code is not licensed under the MIT License.", "It isn't released under the GPL v3.", "It was never\nreleased under the MIT License.",
        "Published under MIT supervision.", "Under the MIT License you may copy code.", "", None,
    ]
    found = licenses.find_licences(spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], DOCS)).collect()
    assert {r["doc_id"]: r["licences"] for r in found} == {i: [] for i in range(len(texts))}


def test_licences_of_the_caller(spark):
    docs = spark.createDataFrame([(1, "You may use Frob under licence from Acme Tools Ltd, for a year.", "", "", "")], DOCS)
    sentences = licenses.SENTENCES | {"acme": ["you may use <work> under licence from <holder>"]}
    assert licenses.find_licences(docs, sentences=sentences, rules=[("Acme", ["acme"]), *licenses.RULES]).first()["licences"] == ["Acme"]


def test_licences_in_their_original_wording(spark):
    work = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    cases = [(f"// SPDX-License-Identifier: {x}\ncode()", x) for x in ("Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0", "CC0-1.0")]
    cases += [(work.format(x), f"CC-BY{y}-4.0") for x, y in (("", ""), ("-ShareAlike", "-SA"), ("-NonCommercial", "-NC"), ("-NonCommercial-NoDerivatives", "-NC-ND"))]
    for version, mark, either in ((2, ";", ";"), (3, ":", ",")):
        text = GPL.format(version=version, mark=mark, either=either)
        cases += [(text, f"GPL-{version}.0-or-later"), (text + USEFUL, f"GPL-{version}.0-or-later")]
    cases += [(MIT, "MIT"), (ISC, "ISC"), (BSD.split("reserved.")[1], "BSD-2-Clause"), (BSD.split("reserved.")[1] + ENDORSE, "BSD-3-Clause"), (APACHE, "Apache-2.0"), (ASF, "Apache-2.0")]
    cases += [("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed", "MPL-2.0")]
    cases += [("Copyright 2020 A. Holder. All rights reserved.", "all-rights-reserved")]
    cases += [(f"# SPDX-License-Identifier: {x}", x) for x in ("LGPL-2.1-only", "LGPL-3.0-only", "AGPL-3.0-only", "EPL-1.0", "GPL-2.0-or-later", "Unlicense", "Zlib")]
    for kind, version in (("Lesser", "2.1"), ("Lesser", "3"), ("Affero", "3")):
        text = GPL.format(version=version, mark=";", either=";").replace("General", f"{kind} General").replace("This program", "This library")
        name = f"{'L' if kind == 'Lesser' else 'A'}GPL-{version if '.' in version else version + '.0'}-or-later"
        cases += [(text, name), (text + USEFUL.replace("This program", "Frobnicate 2"), name)]
    cases += [(BSD.split("reserved.")[1] + ENDORSE.replace("the copyright holder", "the University"), "BSD-3-Clause")]
    cases += [("This code is licensed under the MIT License.", "MIT"), ("All of our tools are released under the MIT license (see LICENSE).", "MIT")]
    cases += [("The sources are available under the terms of the GNU GPL v3 or later.", "GPL-3.0-or-later"), (UNLICENSE, "Unlicense"), (ZLIB, "Zlib"), (ECLIPSE, "EPL-2.0")]
    found = licenses.find_licences(spark.createDataFrame([(i, t, "", "", "") for i, (t, _) in enumerate(cases)], DOCS)).collect()
    assert {r["doc_id"]: r["licences"] for r in found} == {i: [x] for i, (_, x) in enumerate(cases)}
    assert {x for _, x in cases} == {x for x, _ in licenses.RULES}
    assert "gpl-useful" in next(r["sentences"] for r in found if cases[r["doc_id"]][0].endswith(USEFUL))


def test_every_licence_sentence_has_a_sign():
    signs = re.compile(licenses.SIGNS)
    assert all(signs.search(form) for forms in licenses.SENTENCES.values() for form in forms)
    assert {n for _, names in licenses.RULES for n in names} == set(licenses.SENTENCES)


@pytest.mark.parametrize("wide", [False, True])
def test_package_directories(monkeypatch, wide):
    if wide:
        # Every size and offset then takes the 64-bit form.
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 1)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    records = [(f"http://x/{i}", web_archive.page_record(i, f"http://x/{i}", "é" * i)) for i in range(5)]
    package, ranges = web_archive.build_package(records), []

    def read(offset, length):
        ranges.append(length)
        return package[offset : offset + length]

    found = list(web_archive.read_package(read, len(package)))
    assert [(h["WARC-Page-ID"], p.decode()) for h, p in found] == [(str(i), "é" * i) for i in range(5)]
    with pytest.raises(ValueError):
        web_archive.stored_members(lambda o, n: b"x" * n, 100)


def test_archives_return_every_page(spark, scratch):
    pages = [(3, "u3", "same"), (1, "u 1", "same"), (1, "u 1", "same"), (4, None, None), (5, "u5", ""), (6, "u6", "other"), (None, "n", "same")]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    packages = web_archive.write_archives(frame, f"{scratch}/packages")
    found = web_archive.read_archives(packages).select("page_id", "url", "payload", "payload_bytes", "record_type", "refers_to").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("1", "u 1", b"same", 4, "response", None), ("1", "u 1", None, 4, "revisit", "1"), ("3", "u3", None, 4, "revisit", "1"),
        (None, "n", None, 4, "revisit", "1"), ("4", None, b"", 0, "response", None), ("5", "u5", None, 0, "revisit", "4"), ("6", "u6", b"other", 5, "response", None),
    ], key=str)
    assert web_archive.read_archives(web_archive.write_archives(frame.limit(0), f"{scratch}/none")).count() == 0


def _sentence(draw, n):
    return " ".join("".join(draw.choice(["ta", "ri", "mo", "le", "sun"]) for _ in range(draw.randrange(1, 4))) for _ in range(n))


def _plain_model(texts):
    """Interpolated modified Kneser-Ney over lists of pieces: the probability of a piece after others."""
    top = collections.Counter(tuple(t[max(0, i - 2) : i + 1]) for t in texts for i in range(1, len(t)))
    size = ENCODER.library.get_piece_size() + 1
    levels, level = {}, {g: n for g, n in top.items() if len(g) == 3}
    for order in (3, 2, 1):
        levels[order] = level
        taken = perplexity.discounts([sum(n == i for n in level.values()) for i in range(1, 5)])
        levels[order] = {g: (n, taken[min(n, 3) - 1]) for g, n in level.items()}
        level = collections.Counter(g[1:] for g in level) + collections.Counter({g: n for g, n in top.items() if len(g) == order - 1})
    contexts = {order: collections.defaultdict(lambda: [0, 0.0]) for order in levels}
    for order, level in levels.items():
        for gram, (n, off) in level.items():
            contexts[order][gram[:-1]][0] += n
            contexts[order][gram[:-1]][1] += off

    def probability(piece, context):
        lower = probability(piece, context[1:]) if context else 1 / size
        total, off = contexts[len(context) + 1].get(context, (0, 0))
        n, less = levels[len(context) + 1].get((*context, piece), (0, 0))
        return (n - less + off * lower) / total if total else lower

    return probability


def _marked(text):
    return [perplexity.START, *(i + perplexity.FIRST_PIECE for i in ENCODER.library.encode(text)), perplexity.END]


def test_model_is_a_distribution_and_tells_texts_apart(spark):
    draw = random.Random(6)
    rows = [(i, _sentence(draw, 60), "en", "s", "x") for i in range(120)]
    rows += [(200, _sentence(draw, 60), "xx", "s", "x"), (201, "q9#z@ !!kk %%W " * 30, "en", "s", "x"), (202, None, "en", "s", "x"), (203, "", None, "s", "x"), (204, _sentence(draw, 3), None, "s", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    plain = _plain_model([_marked(r[1]) for r in rows[:100]])
    for context in ("ta ri", "rimo", "zzz"):
        total = sum(plain(piece, tuple(_marked(context)[-3:-1])) for piece in range(perplexity.END, perplexity.FIRST_PIECE + ENCODER.library.get_piece_size()))
        assert abs(total - 1) < 1e-6
    model = perplexity.train(docs.where("doc_id < 100"))
    expected = {}
    for text in {r[1] for r in rows if r[1]}:
        marked = _marked(text)
        logs = [np.log(plain(marked[i], tuple(marked[max(0, i - 2) : i]))) for i in range(1, len(marked))]
        expected[hashlib.md5(text.encode()).digest()] = np.exp(-np.mean(logs))
    for broadcast_terms in (perplexity.BROADCAST_TERMS, 300, 0):
        scores = {bytes(r["key"]): r["perplexity"] for r in perplexity.score(docs.union(docs), model, broadcast_terms).collect()}
        assert scores == pytest.approx(expected, rel=1e-5)
    trusted = spark.createDataFrame([(i,) for i in range(0, 100)] + [(None,), (3,)], "id long")
    found = {r["doc_id"]: r["kept"] for r in perplexity.classify(docs, trusted).select("doc.doc_id", "kept").collect()}
    assert found == {i: i not in (201, 202, 203) for i, *_ in rows}


def test_workers_hold_neither_terms_nor_encoder_of_their_own(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"made up text {i} of words {i % 7}") for i in range(60)], "doc_id long, text string")
    model = perplexity.train(docs)
    sent = []
    send = type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sent.append(len(pickle.dumps(value))) or send(self, value))
    for broadcast_terms in (perplexity.BROADCAST_TERMS, 50):
        assert perplexity.score(docs, model, broadcast_terms).count() == 60
    assert max(sent) < len(model.vocabulary) + 100

    def kept(batches):
        shared = types.SimpleNamespace(value=(model_unknown, vocabulary))
        for _ in perplexity._look_up(shared, files)(batches):
            pass
        yield pa.RecordBatch.from_pydict({"kept": [piece_encoder.cache_info().currsize]})

    model_unknown, vocabulary = model.unknown, model.vocabulary
    files = [perplexity._send(spark.sparkContext, [np.zeros(2, kind)]) for kind in (np.uint64, np.float32)]
    keyed = docs.select(F.unhex(F.md5("text")).alias("key"), "text").coalesce(1)
    assert [r["kept"] for r in keyed.mapInArrow(kept, "kept long").collect()] == [0]


def test_driver_holds_no_encoder(spark):
    docs = spark.createDataFrame([(f"made up text {i} of words {i % 7}",) for i in range(60)], "text string")
    piece_encoder.cache_clear()
    assert perplexity.score(docs, perplexity.train(docs)).count() == 60
    assert piece_encoder.cache_info().currsize == 0


def test_executors_get_short_tables_of_terms(spark, monkeypatch):
    draw = random.Random(9)
    docs = spark.createDataFrame([(" ".join(draw.choices(COMMON, k=200)),) for _ in range(400)], "text string")
    model = perplexity.train(docs)
    sent = []
    send = perplexity._send
    monkeypatch.setattr(perplexity, "_send", lambda context, parts: sent.append(sum(p.nbytes for p in parts)) or send(context, parts))
    assert perplexity.score(docs, model).count() == 400
    assert model.terms.count() > 20_000 and sum(sent) < 8 * model.terms.count()


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", files.mkString(" ")))

    before = shuffled()
    table = stored(spark.range(10_000).groupBy((F.col("id") % 5_000).alias("key")).count(), "shuffled")
    for _ in range(50):
        left = shuffled() - before
        if not left:
            break
        time.sleep(0.1)
    assert not left and table.count() == 5_000


def test_model_keeps_rare_ngrams_of_large_texts(spark):
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", np.uint8)
    drawn = np.random.default_rng(8).choice(letters, (400_000, 10))
    texts = [(b" ".join(map(bytes, part)).decode(),) for part in np.array_split(drawn, 20)]
    model = perplexity.train(spark.createDataFrame(texts, "text string"))
    pieces = [np.array(_marked(text), np.int64) for (text,) in texts]
    grams = np.unique(np.concatenate([p[:-2] << 2 * perplexity.BITS | p[1:-1] << perplexity.BITS | p[2:] for p in pieces]))
    found = model.terms.where(F.col("gram") >= 1 << 2 * perplexity.BITS).select("gram").toArrow().column(0).to_numpy()
    assert len(grams) > 2_000_000 and np.array_equal(np.sort(found), grams)


def test_classifier_notices_shuffled_words(spark):
    draw = random.Random(7)
    follow = {w: draw.sample(COMMON, 2) for w in COMMON}

    def text():
        said = [draw.choice(COMMON)]
        while len(said) < 300:
            said.append(draw.choice(follow[said[-1]]))
        return said

    ordered = [text() for _ in range(240)]
    shuffled = [draw.sample(t, len(t)) for t in ordered[200:]]
    docs = spark.createDataFrame([(i, " ".join(t), "en", "s", "x") for i, t in enumerate(ordered + shuffled)], DOCS)
    judged = perplexity.classify(docs, spark.range(200))
    assert {r[0] for r in judged.where("kept").select("doc.doc_id").collect()} == set(range(240))


def test_classifier_without_trusted_text(spark):
    docs = spark.createDataFrame([(1, "some text", "en", "s", "x"), (2, None, "en", "s", "x")], DOCS)
    found = perplexity.classify(docs, spark.createDataFrame([], "id long")).select("doc.doc_id", "kept").collect()
    assert sorted(map(tuple, found)) == [(1, True), (2, False)]


def test_sequences_of_very_long_texts_have_numbers_of_their_own(monkeypatch):
    monkeypatch.setattr(packing, "GROUP_DOCUMENTS", 1)
    monkeypatch.setattr(packing, "TaskContext", types.SimpleNamespace(get=lambda: types.SimpleNamespace(partitionId=lambda: 3)))
    length = 2**20 + 10
    batch = pa.RecordBatch.from_pydict({"id": [1, 2], "source": ["a", "a"], "cluster": ["x", "x"], "length": [length, 5]})
    first, second = (set(b.column("sequence").to_pylist()) for b in packing._pack_groups(1)(iter([batch])))
    assert len(first) == length and len(second) == 5 and not first & second


def test_archives_are_read_by_many_tasks(spark, scratch):
    pages = spark.range(40).selectExpr("id AS page_id", "'u' AS url", "concat('page ', id) AS html").repartition(4)
    packages = web_archive.write_archives(pages, f"{scratch}/packages")
    read = web_archive.read_archives(packages)
    assert read.count() == 40
    assert packages.count() == 4 and read.select(F.spark_partition_id()).distinct().count() > 1


def test_classifier_with_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "plain words of a text", "en", i, "x") for i in range(4)], "doc_id long, text string, lang string, __id long, id string")
    judged = perplexity.classify(docs, spark.createDataFrame([(1,), (2,)], "doc_id long"))
    assert judged.where("kept").select("doc.*").columns == docs.columns and judged.count() == 4
