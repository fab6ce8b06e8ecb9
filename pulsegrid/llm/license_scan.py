"""Licence notices in documents, ranked by how well a template explains them and confirmed by their exact wording.

The text around licence cues is a candidate block. It is compressed alone and with each template as a
zstandard raw dictionary, and the templates are ranked by the bytes they save. Those that save any are
aligned with the block's words, and the missing and inserted words are listed: places with few enough differences are
notices. Where several templates claim the same words, these are ranked anew by themselves. What is left
before, between and after the notices found is a block again, until no template is confirmed.

Defined results: null and empty texts have no notices; repeated notices are
reported at each place, and so are different notices that stand close together; what is left of a block
around its notices is reported without a licence if it holds a cue, so that unknown notices can be reviewed.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from pulsegrid.llm.tokens import slices

# Wording of common licence notices.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License"],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License"],
    "LGPL-3.0": [
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License"],
    "AGPL-3.0": [
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}
_CUES = re.compile(r"licen[cs]e|public domain|permission is hereby|permission to use|redistributions? (?:and use|of source)|"
                   r"all rights reserved", re.I)
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
_BEFORE, _AFTER = 120, 280  # with these, the text around a template's cues holds all of the template
_LEVEL = 3


@functools.cache
def _templates() -> list[tuple[str, list[str], zstandard.ZstdCompressor]]:
    """``(licence, words, compressor primed with the wording)`` of every template."""
    return [(name, _WORD.findall(text.lower()), zstandard.ZstdCompressor(level=_LEVEL, dict_data=zstandard.ZstdCompressionDict(
        text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))) for name, texts in TEMPLATES.items() for text in texts]


@functools.cache
def _alone() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=_LEVEL)


def blocks(text: str) -> Iterator[tuple[int, int]]:
    """Spans around licence cues; spans that overlap are one block."""
    begin = end = None
    for cue in _CUES.finditer(text):
        if end is not None and cue.start() - _BEFORE <= end:
            end = cue.end() + _AFTER
            continue
        if end is not None:
            yield begin, min(end, len(text))
        begin, end = max(0, cue.start() - _BEFORE), cue.end() + _AFTER
    if end is not None:
        yield begin, min(end, len(text))


def differences(wording: list[str], block: list[str]) -> list[str]:
    """Template words the block lacks (``-word``) and words it inserts between matched ones (``+word``)."""
    same = [m for m in SequenceMatcher(None, wording, block, autojunk=False).get_matching_blocks() if m.size]
    if not same:
        return [f"-{w}" for w in wording]
    matched = {i for m in same for i in range(m.a, m.a + m.size)}
    used = {i for m in same for i in range(m.b, m.b + m.size)}
    return [f"-{w}" for i, w in enumerate(wording) if i not in matched] + [
        f"+{block[i]}" for i in range(same[0].b, same[-1].b + same[-1].size) if i not in used]


def savings(text: str) -> list[int]:
    """The bytes each template saves when ``text`` is compressed."""
    raw = text.lower().encode()
    size = len(_alone().compress(raw))
    return [size - len(compressor.compress(raw)) for _, _, compressor in _templates()]


def places(wording: list[str], words: list[str], at: dict[str, list[int]], allowed: float = 0.1) -> Iterator[tuple[int, int, list[str]]]:
    """``(begin, end, differences)``, in words, wherever the wording stands with few enough differences.

    ``at`` has the positions of each word. So many differences leave at least one of one more parts of the wording intact.
    """
    slack = int(allowed * len(wording))
    cuts = [len(wording) * i // (slack + 1) for i in range(slack + 2)]
    tried = set()
    for low, high in zip(cuts, cuts[1:]):
        for start in at.get(wording[low], []):
            if start - low not in tried and words[start:start + high - low] == wording[low:high]:
                tried.add(start - low)
                first = max(0, start - low - slack)
                near = words[first:start - low + len(wording) + slack]
                found = differences(wording, near)
                if len(found) <= slack:
                    same = [m for m in SequenceMatcher(None, wording, near, autojunk=False).get_matching_blocks() if m.size]
                    yield first + same[0].b, first + same[-1].b + same[-1].size, found


def _confirmed(block: str) -> list[tuple[int, int, str, int, list[str]]]:
    """``(begin, end, licence, bytes saved, differences)`` of the notices whose templates save bytes and are confirmed."""
    ranked = [number for number, saved in enumerate(savings(block)) if saved > 0]
    spans = [m.span() for m in _WORD.finditer(block)]
    words = [block[a:b].lower() for a, b in spans]
    at: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        at.setdefault(word, []).append(i)
    claims = sorted({(begin, end, number, tuple(found)) for number in ranked
                     for begin, end, found in places(_templates()[number][1], words, at)})
    taken, next_ = [], 0
    while next_ < len(claims):
        first, reach = next_, 0  # claims that overlap are settled together
        while next_ < len(claims) and (next_ == first or claims[next_][0] < reach):
            reach, next_ = max(reach, claims[next_][1]), next_ + 1
        group = claims[first:next_]
        # with the next word, as a claim ends before a last word that differs
        saved = savings(block[spans[group[0][0]][0]:spans[min(reach, len(spans) - 1)][1]])
        held: list[tuple[int, int]] = []
        for begin, end, number, found in sorted(group, key=lambda c: (-saved[c[2]], len(c[3]), c)):
            if all(end <= a or b <= begin for a, b in held):
                held.append((begin, end))
                taken.append((spans[begin][0], spans[end - 1][1], _templates()[number][0], max(0, saved[number]), list(found)))
    return sorted(taken)


def notices(block: str) -> Iterator[tuple[int, int, str | None, int, list[str]]]:
    """``(begin, end, licence, bytes saved, differences)`` of each notice in a block and of unexplained rests with cues."""
    taken, rests = [], [(0, len(block))]
    while rests:
        begin, end = rests.pop()
        if not _CUES.search(block, begin, end):
            continue
        found = [(begin + a, begin + b, *rest) for a, b, *rest in _confirmed(block[begin:end])]
        if found:
            taken += found
            rests += zip([begin, *(f[1] for f in found)], [*(f[0] for f in found), end])
        else:
            taken.append((begin, end, None, max(0, *savings(block[begin:end])), []))
    yield from sorted(taken, key=lambda n: n[:2])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        rows: list[tuple] = []
        for row, text in enumerate(part.column("text")):
            text = text.as_py() or ""
            for begin, end in blocks(text):
                rows += [(row, begin + a, begin + b, *found) for a, b, *found in notices(text[begin:end])]
        row, begin, end, name, saved, found = zip(*rows) if rows else ([],) * 6
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(begin, pa.int64()), pa.array(end, pa.int64()),
             pa.array(name, pa.string()), pa.array(saved, pa.int64()), pa.array(found, pa.list_(pa.string()))],
            ["doc_id", "begin", "end", "license", "saved_bytes", "differences"])


def scan(docs: DataFrame) -> DataFrame:
    """One row per licence notice of ``docs`` (doc_id, text): its characters, licence, bytes saved and differences."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {id_type}, begin long, end long, license string, saved_bytes long, differences array<string>")
