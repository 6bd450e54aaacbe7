"""Recognising licence statements by their sentences.

Texts are normalised and searched for known licence sentences; what remains of a document is the
sequence of their identifiers. Ordered rules turn sequences into licences. A
sequence that a rule has used up is gone for the later, more general rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _later(names: list[str]) -> list[str]:
    """How texts say 'this version or a newer one' of the licences that they call ``names``."""
    return [f"{name} {end}" for name in names for end in ("or later", "or newer", "or any later version", "or at your option any later version", "or later version")]


def _gnu(kind: str, short: str, *versions: str) -> list[str]:
    """How texts name a version of a GNU licence."""
    return [f"<under> {name} {mark}{v}" for name in (f"gnu {kind}general public license", f"gnu {short}", short) for mark in ("version ", "v", "v ", "") for v in versions]


_GPL_2, _GPL_3 = _gnu("", "gpl", "2", "2 0"), _gnu("", "gpl", "3", "3 0")
_LGPL_2, _LGPL_3, _AGPL_3 = _gnu("lesser ", "lgpl", "2 1"), _gnu("lesser ", "lgpl", "3", "3 0"), _gnu("affero ", "agpl", "3", "3 0")
_GNU_GRANT = (
    "<work> is free software you can redistribute it and or modify it under the terms of the gnu {}general public license"
    " as published by the free software foundation either version {} of the license or at your option any later version"
)

#: Known sentences by identifier, normalised: lower case, and one space for everything that is
#: not a letter or digit. Versions and the like are part of the sentence. ``<work>`` and ``<holder>``
#: stand for a few words of any kind. After ``<under>`` comes the name of a licence: it stands for
#: the words that put something under it ('this code is licensed under the') and for an SPDX tag.
SENTENCES = {
    "apache-2-ref": ["<under> apache license version 2 0", "<under> apache license 2 0", "<under> apache 2 0", "<under> apache license v2 0"],
    "apache-2-grant": ["<under> apache license version 2 0 the license", "the asf licenses this file to you under the apache license version 2 0 the license"],
    "apache-compliance": ["you may not use this file except in compliance with the license", "you may not use this file except in compliance with the license you may obtain a copy of the license at"],
    "as-is-basis": ["unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"],
    "mit-ref": ["<under> mit license", "<under> mit"],
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"
    ],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "isc-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"],
    "bsd-endorse": ["neither the name of <holder> nor the names of <holder> may be used to endorse or promote products derived from this software without specific prior written permission"],
    "bsd-2-ref": ["<under> bsd 2 clause", "<under> 2 clause bsd license", "<under> simplified bsd license"],
    "bsd-3-ref": ["<under> bsd 3 clause", "<under> 3 clause bsd license", "<under> new bsd license", "<under> modified bsd license"],
    "gpl-2-ref": [*_GPL_2, "<under> gpl 2 0 only"],
    "gpl-3-ref": [*_GPL_3, "<under> gpl 3 0 only"],
    "gpl-2-plus": [_GNU_GRANT.format("", "2"), *_later(_GPL_2)],
    "gpl-3-plus": [_GNU_GRANT.format("", "3"), *_later(_GPL_3)],
    "lgpl-2-1-ref": [*_LGPL_2, "<under> lgpl 2 1 only"],
    "lgpl-3-ref": [*_LGPL_3, "<under> lgpl 3 0 only"],
    "agpl-3-ref": [*_AGPL_3, "<under> agpl 3 0 only"],
    "lgpl-2-1-plus": [_GNU_GRANT.format("lesser ", "2 1"), *_later(_LGPL_2)],
    "lgpl-3-plus": [_GNU_GRANT.format("lesser ", "3"), *_later(_LGPL_3)],
    "agpl-3-plus": [_GNU_GRANT.format("affero ", "3"), *_later(_AGPL_3)],
    "gpl-useful": ["<work> is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose"],
    "mpl-2": ["this source code form is subject to the terms of the mozilla public license v 2 0", "<under> mozilla public license version 2 0", "<under> mozilla public license 2 0", "<under> mpl 2 0"],
    "cc0": ["<under> cc0 1 0", "<under> creative commons zero v1 0 universal"],
    "cc-by": ["<under> cc by 4 0", "<under> creative commons attribution 4 0 international license"],
    "cc-by-sa": ["<under> cc by sa 4 0", "<under> creative commons attribution sharealike 4 0 international license"],
    "cc-by-nc": ["<under> cc by nc 4 0", "<under> creative commons attribution noncommercial 4 0 international license"],
    "cc-by-nc-nd": ["<under> cc by nc nd 4 0", "<under> creative commons attribution noncommercial noderivatives 4 0 international license"],
    "reserved": ["all rights reserved"],
    "epl-1-ref": ["<under> eclipse public license version 1 0", "<under> eclipse public license v1 0", "<under> eclipse public license v 1 0", "<under> eclipse public license 1 0", "<under> epl 1 0"],
    "epl-2-ref": ["<under> eclipse public license version 2 0", "<under> eclipse public license v2 0", "<under> eclipse public license v 2 0", "<under> eclipse public license 2 0", "<under> epl 2 0"],
    "unlicense": ["this is free and unencumbered software released into the public domain", "<under> unlicense"],
    "zlib-warranty": ["this software is provided as is without any express or implied warranty"],
    "zlib-grant": [
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions"
    ],
    "zlib-ref": ["<under> zlib license", "<under> zlib"],
}

#: Licences by the sentences that state them, in order; the first rules are the most specific.
RULES = [
    ("Apache-2.0", ["apache-2-grant", "apache-compliance", "as-is-basis"]),
    ("Apache-2.0", ["apache-2-grant", "apache-compliance"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-2.0-or-later", ["gpl-2-plus", "gpl-useful"]),
    ("GPL-3.0-or-later", ["gpl-3-plus", "gpl-useful"]),
    ("GPL-2.0-or-later", ["gpl-2-plus"]),
    ("GPL-3.0-or-later", ["gpl-3-plus"]),
    *[
        (licence, [plus, *useful])
        for useful in (["gpl-useful"], [])
        for licence, plus in (("LGPL-2.1-or-later", "lgpl-2-1-plus"), ("LGPL-3.0-or-later", "lgpl-3-plus"), ("AGPL-3.0-or-later", "agpl-3-plus"))
    ],
    ("ISC", ["isc-grant"]),
    ("Zlib", ["zlib-warranty", "zlib-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("Apache-2.0", ["apache-2-grant"]),
    ("Apache-2.0", ["apache-2-ref"]),
    ("MIT", ["mit-ref"]),
    ("BSD-2-Clause", ["bsd-2-ref"]),
    ("BSD-3-Clause", ["bsd-3-ref"]),
    ("GPL-2.0-only", ["gpl-2-ref"]),
    ("GPL-3.0-only", ["gpl-3-ref"]),
    ("LGPL-2.1-only", ["lgpl-2-1-ref"]),
    ("LGPL-3.0-only", ["lgpl-3-ref"]),
    ("AGPL-3.0-only", ["agpl-3-ref"]),
    ("MPL-2.0", ["mpl-2"]),
    ("EPL-1.0", ["epl-1-ref"]),
    ("EPL-2.0", ["epl-2-ref"]),
    ("Unlicense", ["unlicense"]),
    ("Zlib", ["zlib-ref"]),
    ("CC0-1.0", ["cc0"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-NC-ND-4.0", ["cc-by-nc-nd"]),
    ("all-rights-reserved", ["reserved"]),
]

#: Every statement has one of these in it, so a text without them needs no closer look.
SIGNS = r"(?i)licen[sc]|permission|redistribut|rights reserved|free software|warrant|unencumbered|cc0|cc.by|creative commons|gpl|apache|bsd|mpl\W|epl\W|zlib|under\W+mit\b"

# In normalised texts words are parted by a space, or by a line end where a sentence may begin or end.
_GAP, _WORD = "[ \\n]", "[^ \\n]+"
# A few words before 'licensed under'; 'not licensed under' and the like state nothing.
_LEAD = f"(?:(?!(?:not|never|nor|no|t|without|under){_GAP}){_WORD}{_GAP}){{0,8}}?"
_PUT = "(?:licensed|released|distributed|published|provided|available|dedicated to the public domain)(?: to you)?".replace(" ", _GAP)
_UNDER = f"(?:{_LEAD}{_PUT}{_GAP}(?:under|as){_GAP}(?:the{_GAP}terms{_GAP}of{_GAP})?(?:(?:the|a|an){_GAP})?|(?:{_WORD}{_GAP})?spdx{_GAP}license{_GAP}identifier{_GAP})"
_PARTS = {"<under>": _UNDER, "<work>": f"{_WORD}(?:{_GAP}{_WORD}){{0,7}}?", "<holder>": f"{_WORD}(?:{_GAP}{_WORD}){{0,11}}?"}


def _pattern(form: str) -> str:
    """A known sentence as a regular expression over normalised texts."""
    return _GAP.join(_PARTS.get(word, word) for word in form.split(" "))


def _sentences(text: Column, sentences: Mapping[str, Sequence[str]]) -> Column:
    """The identifiers of the known sentences of ``text``, in order."""
    # Longer sentences first, as some begin with another one.
    forms = sorted(((form, name) for name, forms in sentences.items() for form in forms), key=lambda f: -len(f[0]))
    named = [form.removeprefix("<under> ") for form, _ in forms if form.startswith("<under> ")]
    whole = [(form, name) for form, name in forms if not form.startswith("<under> ")]
    # Places where a sentence may begin or end become line ends, all else between words a space.
    marked = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), "(?<=[.:;!?,])\\s+", "\n")
    plain = F.regexp_replace(F.regexp_replace(marked, "[^\\p{L}\\p{N}\\n]+", " "), " ?\\n[ \\n]*", "\n")
    # A licence's name may be followed by other words, but one of a single word has to end the sentence.
    names = "|".join(_pattern(name) + ("" if " " in name else "(?=\\n)") for name in named)
    pattern = f"(?<! not| never)\\n((?:{'|'.join(_pattern(form) for form, _ in whole)})(?=\\n)|{_UNDER}(?:{names})(?={_GAP}))"
    known = F.create_map(*[F.lit(x) for form, name in forms for x in (form, name)])

    def identify(sentence: Column) -> Column:
        words = F.translate(sentence, "\n", " ")
        open_forms = [F.when(sentence.rlike(f"^{_pattern(form)}$"), name) for form, name in whole if "<" in form]
        return F.coalesce(F.try_element_at(known, words), *open_forms, F.try_element_at(known, F.regexp_replace(words, f"^{_UNDER}", "<under> ")))

    return F.transform(F.regexp_extract_all(plain, F.lit(pattern), F.lit(1)), identify)


def _licences(names: Column, rules: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """Apply the rules to a sequence of identifiers, first rule first."""
    steps = F.array(*[F.struct(F.lit(licence).alias("licence"), F.lit("".join(f"<{n}>" for n in names)).alias("sequence")) for licence, names in rules])
    start = F.struct(F.concat(F.lit(""), F.array_join(F.transform(names, lambda n: F.concat(F.lit("<"), n, F.lit(">"))), "")).alias("left"), F.array().cast("array<string>").alias("found"))
    return F.aggregate(
        steps,
        start,
        lambda state, rule: F.when(
            F.contains(state["left"], rule["sequence"]),
            F.struct(F.replace(state["left"], rule["sequence"], F.lit("|")).alias("left"), F.array_append(state["found"], rule["licence"]).alias("found")),
        ).otherwise(state),
        lambda state: state["found"],
    )


def find_licences(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sentences: Mapping[str, Sequence[str]] = SENTENCES,
    rules: Sequence[tuple[str, Sequence[str]]] = RULES,
) -> DataFrame:
    """The licences that each document states.

    Returns one row per input row: ``doc_id``, ``sentences`` (identifiers of the known licence
    sentences, in order) and ``licences`` (distinct, sorted). A known sentence counts where it begins
    and ends at a line's end or at a full stop, comma, colon or similar before white space; after the
    name of a licence other words may follow. Within it line ends and punctuation do not matter,
    since long statements are often wrapped. Null and empty texts state nothing.

    ``sentences`` and ``rules`` can be extended copies of the ones here. A new sentence needs one of
    ``SIGNS`` in its texts.
    """
    text = F.col(f"`{text_column}`").cast("string")
    rows = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.when(text.rlike(SIGNS), text).alias("text"))
    none = F.array().cast("array<string>")
    found = rows.select("doc_id", F.coalesce(_sentences(F.col("text"), sentences), none).alias("sentences"))
    licences = F.when(F.size("sentences") > 0, F.array_sort(F.array_distinct(_licences(F.col("sentences"), rules)))).otherwise(none)
    return found.select("doc_id", "sentences", licences.alias("licences"))
