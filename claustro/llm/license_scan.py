"""Licence notices in text, by patience alignment with templates.

Words that occur once in a template and once in a stretch of text are sure partners;
the longest rising run of them anchors the alignment, and the gaps between anchors are
aligned in the same way. The share of the template's words that find a partner is the
notice's coverage, so reworded, cut or re-wrapped notices are still recognised.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.llm.corpus import table
from claustro.llm.hashing import text_slices

#: The least share of a template's words that a notice must hold.
COVERAGE = 0.8

_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Notices and licence texts as their publishers word them. Words in braces, which tell licence and version, must all be
#: there, one after the other; a licence text is known by its opening.
TEMPLATES = {
    "Apache-2.0": "Licensed under the {Apache} License, Version {2}.0",
    "Apache-2.0-header": "Licensed under the {Apache} License, Version {2}.0 (the \"License\"); you may not use this file except in compliance "
                         "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "Apache-2.0-text": "{Apache} License Version {2}.0, January 2004 http://www.apache.org/licenses/ Terms and conditions for use, "
                       "reproduction, and distribution",
    "BSD": "Released under the {BSD} License",
    "BSD-2-Clause": "Released under the {BSD 2-Clause} License",
    "BSD-3-Clause": "Released under the {BSD 3-Clause} License",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                "conditions are met:",
    "BSD-3-Clause-text": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                         "derived from this software without specific prior written permission.",
    "BSL-1.0": "Distributed under the {Boost Software} License, Version {1}.0",
    "CC0-1.0": "Released under {CC0} 1.0",
    "CC0-1.0-header": "To the extent possible under law, the author has {waived} all copyright and related or neighboring rights to this work",
    "EPL-1.0": "Licensed under the {Eclipse Public License}, Version {1}.0",
    "EPL-2.0": "Licensed under the {Eclipse Public License}, Version {2}.0",
    "EPL-1.0-header": "This program and the accompanying materials are made available under the terms of the {Eclipse Public License v1}.0",
    "EPL-2.0-header": "This program and the accompanying materials are made available under the terms of the {Eclipse Public License 2}.0",
    "MPL-1.1": "Licensed under the {Mozilla Public License}, Version {1.1}",
    "MPL-2.0": "Licensed under the {Mozilla Public License}, Version {2}.0",
    "MPL-2.0-header": "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2}.0. If a copy of the MPL was not "
                      "distributed with this file, You can obtain one at",
    "MPL-2.0-text": "{Mozilla Public License} Version {2}.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates",
    "Unlicense-text": "This is free and unencumbered software released into the public domain.",
    "Zlib-text": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
                 "damages arising from the use of this software.",
    "MIT": "Released under the {MIT} License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "reserved": "All rights reserved",
}
for _kind, _name in _CREATIVE_COMMONS.items():
    for _version in ("3", "4"):
        TEMPLATES[f"CC-{_kind}-{_version}.0"] = f"Licensed under {{CC {_kind} {_version}}}.0"
        TEMPLATES[f"CC-{_kind}-{_version}.0-name"] = f"licensed under a {{Creative Commons {_name} {_version}}}.0 License"
for _kind, _version, _date in (("GPL", "2", "June 1991"), ("GPL", "3", "29 June 2007"), ("LGPL", "2.1", "February 1999"), ("LGPL", "3", "29 June 2007"),
                               ("AGPL", "3", "19 November 2007")):
    _id = f"{_kind}-{_version}" + ".0" * ("." not in _version)
    _gnu = f"This program is free software: you can redistribute it and/or modify it under the terms of the {{{_GNU[_kind]}}}"
    TEMPLATES |= {
        _id: f"licensed under the {{{_GNU[_kind]}}}, version {{{_version}}}",
        f"{_id}-only": f"{_gnu} as published by the Free Software Foundation, version {{{_version}}} of the License.",
        f"{_id}-or-later": f"{_gnu} as published by the Free Software Foundation, either version {{{_version}}} of the License, or (at your option) "
                           "{any later version}.",
        f"{_id}-text": f"{{{_GNU[_kind]}}} Version {{{_version}}}, {_date} Copyright (C) Free Software Foundation, Inc.",
    }

_WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def template_words(text: str) -> tuple[list[str], list[range]]:
    """A template's words, and the places of those in each pair of braces."""
    words, groups = [], []
    for k, part in enumerate(re.split(r"[{}]", text)):
        new = words_of(part)
        if k % 2 and new:
            groups.append(range(len(words), len(words) + len(new)))
        words += new
    return words, groups


def patience(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Partners (place in a, place in b) of the patience alignment, in order."""
    found, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        a0, a1, b0, b1 = open_.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: k for k, w in enumerate(b[b0:b1], b0) if once_b[w] == 1}
        pairs = [(k, place[w]) for k, w in enumerate(a[a0:a1], a0) if once_a[w] == 1 and w in place]
        if not pairs:
            continue
        tails, ends, back = [], [], []
        for k, (_, j) in enumerate(pairs):
            at = bisect_left(tails, j)
            tails[at:at + 1], ends[at:at + 1] = [j], [k]
            back.append(ends[at - 1] if at else -1)
        k, anchors = ends[-1], []
        while k >= 0:
            anchors.append(pairs[k])
            k = back[k]
        anchors.reverse()
        found += anchors
        edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
        open_ += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(found)


class Templates:
    """Templates as words, each with the words of which any notice of it must hold one."""

    def __init__(self, texts: dict[str, str], coverage: float):
        parsed = {name: template_words(text) for name, text in texts.items()}
        self.words = {name: words for name, (words, _) in parsed.items()}
        self.groups = {name: groups for name, (_, groups) in parsed.items()}
        self.named = {name: {words[k] for g in groups for k in g} for name, (words, groups) in parsed.items()}
        self.coverage, self.keys = coverage, {}
        for name, words in self.words.items():
            spare = int(len(words) * (1 - coverage) + 1e-9)
            # A notice lacks at most `spare` words, so of the places of any spare + 1 words it holds one.
            for k in sorted(range(len(words)), key=lambda k: (-len(words[k]), k))[:spare + 1]:
                self.keys.setdefault(words[k], []).append((name, k))

    def notices(self, text: str) -> list[tuple[str, float, int, int]]:
        """Each notice in a text: template, coverage, begin and end in code points; overlapping ones lose to better."""
        words = words_of(text)
        if self.keys.keys().isdisjoint(words):
            return []
        found = set()
        for at, word in enumerate(words):
            for name, k in self.keys.get(word, ()):
                model = self.words[name]
                slack = int(len(model) * (1 - self.coverage)) + 1
                begin = max(0, at - k - slack)
                part = words[begin:at - k + len(model) + slack]
                if not self.named[name].issubset(part):
                    continue
                if len(Counter(part) & Counter(model)) < self.coverage * len(set(model)) - slack:
                    continue
                pairs = patience(model, part)
                place = dict(pairs)
                named = all(g[0] in place and all(place.get(k) == place[g[0]] + k - g[0] for k in g) for g in self.groups[name])
                if named and len(pairs) >= self.coverage * len(model) - 1e-9:
                    found.add((len(pairs) / len(model), len(pairs), begin + pairs[0][1], begin + pairs[-1][1], name))
        if not found:
            return []
        places = [m.span() for m in _WORD.finditer(text.lower() if len(text.lower()) == len(text) else text)]
        best = []
        for share, size, first, last, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
            if all(last < b or first > e for _, _, b, e in best):
                best.append((name, share, first, last))
        return sorted(((n, s, places[b][0], places[e][1]) for n, s, b, e in best), key=lambda f: f[2])


def find_notices(docs: DataFrame, templates: dict[str, str] | None = None, coverage: float = COVERAGE, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The licence notices in docs, a row each: id, license, coverage, begin, end (code points, end exclusive).

    Words that a template holds in braces must be there whatever the coverage. Null and empty texts have none. Rows that repeat are each reported.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = TEMPLATES if templates is None else templates

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(texts, coverage)
        for batch in text_slices(batches, "text"):
            found = [(k, *n) for k, text in enumerate(batch.column("text").to_pylist()) for n in known.notices(text or "")]
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32()]
            at, *rest = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(at), *rest], ["id", "license", "coverage", "begin", "end"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, license string, coverage double, begin int, end int").withColumnRenamed("id", id_col)


def licenses_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_notices(table(spark, data_dir, "documents"))
