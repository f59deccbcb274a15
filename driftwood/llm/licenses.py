"""Find licence notices by conditional compression.

Text that quotes a licence compresses much better when the licence's wording is given to the
compressor as a dictionary. Around each word that speaks of licences, a block is cut for every
wording, wide enough to hold it on either side; lines play no part. Each block is compressed alone and
with the wording, and all blocks of a text are ranked by the bytes that the wording saves. The
winners are confirmed word by word, down to version numbers; each confirmed notice has a span of
its own.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from difflib import SequenceMatcher
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from driftwood.llm.textblocks import text_blocks
from driftwood.session import read_table

#: What the BSD licences share; the words after it tell them apart.
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
        "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")

#: Usual notices by SPDX identifier; alternative wordings stand on lines of their own.
TEMPLATES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0.
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.""",
    "MIT": """Released under the MIT License.
Licensed under the MIT License.
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction""",
    "BSD-2-Clause": f"""Licensed under the BSD 2-Clause License.
{_BSD} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO""",
    "BSD-3-Clause": f"""Licensed under the BSD 3-Clause License.
{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.""",
    "ISC": """Licensed under the ISC License.
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "EPL-1.0": """Licensed under the Eclipse Public License, version 1.0.
This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0""",
    "EPL-2.0": """Licensed under the Eclipse Public License, version 2.0.
This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0""",
    "AGPL-3.0": """This work is licensed under the GNU Affero General Public License, version 3.
Licensed under the GNU Affero General Public License, version 3.
This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "LGPL-2.1": """This library is licensed under the GNU Lesser General Public License, version 2.1.
Licensed under the GNU Lesser General Public License, version 2.1.
This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.""",
    "GPL-2.0": """This work is licensed under the GNU General Public License, version 2.
Licensed under the GNU General Public License, version 2.
This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.""",
    "GPL-3.0": """This work is licensed under the GNU General Public License, version 3.
Licensed under the GNU General Public License, version 3.
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "LGPL-3.0": """This library is licensed under the GNU Lesser General Public License, version 3.
Licensed under the GNU Lesser General Public License, version 3.""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC0-1.0": "Released into the public domain under CC0 1.0.",
    "CC-BY-4.0": """Licensed under CC BY 4.0.
This work is licensed under a Creative Commons Attribution 4.0 International License.""",
    "CC-BY-SA-4.0": """Licensed under CC BY-SA 4.0.
This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.""",
    "CC-BY-NC-4.0": """Licensed under CC BY-NC 4.0.
This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.""",
}

#: Least saving, as a share of what a wording saves on itself, at which a block is compared word by word.
MIN_SAVING = 0.3
#: Least share of a wording's words that must stand in the notice in the same order.
MIN_WORDING = 0.85

#: Compression level; lower ones overlook matches as short as a notice's words.
LEVEL = 13

#: Words that make another licence of one; a notice has them exactly where its wording does.
_NAMES = frozenset("affero apache bsd eclipse isc lesser mit mozilla nc nd noncommercial noderivatives sa sharealike".split())

_TRIGGER = re.compile(rb"(?i)licen[cs]e|copyright|permission is hereby|permission to use|redistribution|public domain|spdx")
_WORD = re.compile(rb"[a-z]+|[0-9]+(?:\.[0-9]+)*")
_MARKS = re.compile(rb"[^\sA-Za-z0-9\x80-\xff(\[{<]*")


def _plain() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)


class Wording:
    """One wording of a licence, with a compressor that knows it."""

    def __init__(self, name: str, text: str):
        raw = text.encode()
        self.name, self.words = name, [w.decode() for w in _WORD.findall(raw.lower())]
        self.reach = len(self.words) + len(self.words) // 4 + 1
        given = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        given.precompute_compress(level=LEVEL)
        self.given = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, dict_data=given)
        self.most = self.saved(raw, len(_plain().compress(raw)))
        self.places = {w: np.array([v == w for v in self.words]) for w in set(self.words)}
        self.none = np.zeros(len(self.words), bool)

    def saved(self, block: bytes, alone: int) -> int:
        """Bytes by which the wording shrinks a block that takes ``alone`` bytes without it."""
        return alone - len(self.given.compress(block))

    def align(self, words: list[str], at: int) -> tuple[int, int]:
        """First and last word of the part around word ``at`` that follows the wording best.

        A word in order counts 1, a foreign word between them -1. Scores carry the start of
        their part in the lower digits.
        """
        one = len(words) + 1
        score, best = np.full(len(self.words) + 1, -one), (-one, at, at)
        for k, word in enumerate(words):
            longer = np.where(self.places.get(word, self.none), np.maximum(score[:-1], k) + one, -one)
            score = np.maximum.accumulate(np.maximum(np.concatenate([[-one], longer]), score - one))
            value, start = divmod(int(score[-1]), one)
            if k >= at >= start and value > best[0]:
                best = value, start, k
        return best[1:]

    def confirm(self, words: list[str]) -> tuple[float, list[str]] | None:
        """How closely ``words`` follow the wording and what they lack of it, or None if they are another text."""
        matcher = SequenceMatcher(None, self.words, words, autojunk=False)
        same = sum(m.size for m in matcher.get_matching_blocks())
        lost = [w for tag, a, b, _, _ in matcher.get_opcodes() if tag in ("delete", "replace") for w in self.words[a:b]]
        foreign = {w for tag, _, _, a, b in matcher.get_opcodes() if tag in ("insert", "replace") for w in words[a:b]}
        closeness = (2 * same - len(words)) / len(self.words)
        if closeness < MIN_WORDING or any(w[0].isdigit() for w in lost) or _NAMES & foreign.union(lost):
            return None
        return closeness, lost


class Notices:
    """The wordings of a set of templates."""

    def __init__(self, templates: Mapping[str, str]):
        self.plain = _plain()
        self.wordings = [Wording(name, line) for name, text in templates.items() for line in text.split("\n")]

    def find(self, raw: bytes) -> list[tuple[int, int, str, float, float, list[str]]]:
        """``(start, end, licence, saving, wording, differences)`` of every notice in a text.

        Of overlapping notices, the one whose wording saves most stays. It must agree in all its numbers
        and in the names of licences.
        """
        hits = list(_WORD.finditer(raw.lower()))
        words, starts = [h[0].decode() for h in hits], [h.start() for h in hits]
        ranked = []
        for at in sorted({bisect_right(starts, t.start()) - 1 for t in _TRIGGER.finditer(raw)}):
            alone = {}
            for k, wording in enumerate(self.wordings):
                low, high = max(0, at - wording.reach), min(len(words), at + wording.reach + 1)
                block = raw[starts[low]:hits[high - 1].end()]
                if (low, high) not in alone:
                    alone[low, high] = len(self.plain.compress(block))
                saved = wording.saved(block, alone[low, high])
                if saved >= MIN_SAVING * wording.most:
                    ranked.append((-saved, k, at, low, high))
        taken, notices = [], []
        for saved, k, at, low, high in sorted(ranked):
            if any(a <= at <= b for a, b in taken):
                continue
            wording = self.wordings[k]
            first, last = (low + x for x in wording.align(words[low:high], at - low))
            confirmed = all(last < a or b < first for a, b in taken) and wording.confirm(words[first:last + 1])
            if confirmed:
                taken.append((first, last))
                end = _MARKS.match(raw, hits[last].end()).end()
                notices.append((starts[first], end, wording.name, min(1.0, -saved / wording.most), *confirmed))
        return sorted(notices)


@cache
def _notices(templates: tuple[tuple[str, str], ...]) -> Notices:
    return Notices(dict(templates))


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Every licence notice in ``docs(doc_id, text)``; documents without one have no row.

    Returns ``doc_id``, ``license``, ``start`` and ``end`` (bytes of the UTF-8 text),
    ``saving`` (bytes that the wording saves around the notice, as a share of what it saves on itself), ``wording`` (how
    closely the words agree, 1 for exactly) and ``missing`` (words of the template that the
    notice lacks). Null and empty texts have no notices.
    """
    given = tuple(templates.items())

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = _notices(given)
        for block in text_blocks(batches):
            raw, rows = block.data.tobytes(), []
            for k, (a, b) in enumerate(zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())):
                if _TRIGGER.search(raw, a, b):
                    rows += [(k, *notice) for notice in notices.find(raw[a:b])]
            at, low, high, name, saving, wording, missing = zip(*rows) if rows else [()] * 7
            yield pa.record_batch([
                block.rows.column(0).take(pa.array(at, pa.int64())), pa.array(name, pa.string()), pa.array(low, pa.int64()),
                pa.array(high, pa.int64()), pa.array(saving, pa.float64()), pa.array(wording, pa.float64()),
                pa.array(missing, pa.list_(pa.string()))],
                ["doc_id", "license", "start", "end", "saving", "wording", "missing"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        found, f"doc_id {kind}, license string, start long, end long, saving double, wording double, missing array<string>")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with its place and how closely it follows the usual wording."""
    return find_licenses(read_table(spark, root, "documents"))
