"""Licence scans: recognise known licence sentences, then ordered sentence rules.

A text is cut into fragments at line ends and at the ends of sentences.  Runs of
fragments that spell a known sentence, compared in lower case without punctuation,
give the sentence's number; this finds sentences wrapped over lines too.  A licence
is found where the numbers follow one of its rules in order, the longest first.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Licence identifiers (SPDX) with the sentences that state them, in order.  ``<name>``
# stands for one to ``NAME_WORDS`` words, after the second word of a sentence.
RULES: tuple[tuple[str, ...], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "BSD-2-Clause",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution.",
    ),
    (
        "BSD-3-Clause",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution.",
        "Neither the name of <name> nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    (
        "AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "CC0-1.0",
        "To the extent possible under law, <name> has waived all copyright and related or neighboring rights to <name>.",
    ),
    (
        "EPL-1.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies "
        "this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
        "https://www.eclipse.org/legal/epl-2.0/",
    ),
    (
        "GPL-2.0-only",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
        "published by the Free Software Foundation.",
    ),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)

FOUND = "licences array<string>, passages array<struct<licence:string,start:int,end:int>>"
NAME = "<name>"
NAME_WORDS = 12
WORD = re.compile(r"[^\W_]+")
BREAK = re.compile(r"\n|(?<=[.!?:;])[^\S\n]+")


def normalise(sentence: str) -> str:
    return f" {NAME} ".join(" ".join(WORD.findall(part.lower())) for part in sentence.split(NAME)).strip()


@dataclass
class LicenceScanner:
    """Finds the licences of ``rules`` in texts."""

    rules: Sequence[Sequence[str]] = RULES
    numbers: dict[str, int] = field(init=False)
    sequences: dict[tuple[int, ...], str] = field(init=False)

    def __post_init__(self) -> None:
        known = dict.fromkeys(normalise(s) for rule in self.rules for s in rule[1:])
        self.numbers = {s: i for i, s in enumerate(known)}
        self.sequences = {tuple(self.numbers[normalise(s)] for s in rule[1:]): rule[0] for rule in self.rules}
        self.openings = {tuple(s.split()[:2]) for s in known}
        self.longest_sentence = max((len(s.split()) + (NAME_WORDS - 1) * s.count(NAME) for s in known), default=0)
        any_name = rf"\S+(?: \S+){{0,{NAME_WORDS - 1}}}"
        self.named = [(re.compile(s.replace(NAME, any_name)), i) for s, i in self.numbers.items() if NAME in s]
        self.longest_rule = max(map(len, self.sequences), default=0)
        # A text that holds a known sentence holds that sentence's longest word.
        self.signs = "(?i)" + "|".join(sorted({max(s.replace(NAME, "").split(), key=len) for s in known})) if known else "$^"

    def number(self, sentence: str) -> int | None:
        """The number of a known sentence, whatever names it holds."""
        if (number := self.numbers.get(sentence)) is not None:
            return number
        return next((i for pattern, i in self.named if pattern.fullmatch(sentence)), None)

    def sentences(self, text: str) -> list[tuple[int, int, int]]:
        """Known sentences in order: number, start and end."""
        pieces, start = [], 0
        for gap in [*BREAK.finditer(text), None]:
            end = gap.start() if gap else len(text)
            if words := WORD.findall(text[start:end].lower()):
                pieces.append((words, start, end))
            start = gap.end() if gap else end
        found, i = [], 0
        while i < len(pieces):
            best, words = None, []
            for j in range(i, len(pieces)):
                words = words + pieces[j][0]
                if tuple(words[:2]) not in self.openings and len(words) > 1 or len(words) > self.longest_sentence:
                    break
                if (number := self.number(" ".join(words))) is not None:
                    best = (j, number)
            if best:
                found.append((best[1], pieces[i][1], pieces[best[0]][2]))
            i = best[0] + 1 if best else i + 1
        return found

    def licences(self, text: str) -> list[dict]:
        """Licences stated in the text, in order, with the passage that states each."""
        sentences, found, i = self.sentences(text), [], 0
        while i < len(sentences):
            for n in range(min(self.longest_rule, len(sentences) - i), 0, -1):
                part = sentences[i : i + n]
                if name := self.sequences.get(tuple(s[0] for s in part)):
                    found.append({"licence": name, "start": part[0][1], "end": part[-1][2]})
                    break
            i += n
        return found


def find_licences(scanner: LicenceScanner | None = None) -> Callable[[Column | str], Column]:
    """A column function from a text to its licences and their passages.

    Null and empty texts have none.  Passages are in characters, the end excluded.
    """
    scanner = scanner or LicenceScanner()

    def scan(texts: pa.Array) -> pa.Array:
        likely = pc.fill_null(pc.match_substring_regex(texts, scanner.signs), False)
        passages: list[list[dict]] = [[] for _ in range(len(texts))]
        for i in pc.indices_nonzero(likely).to_pylist():
            passages[i] = scanner.licences(texts[i].as_py())
        names = [list(dict.fromkeys(p["licence"] for p in ps)) for ps in passages]
        kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(names, pa.list_(pa.string())), pa.array(passages, kind)], ["licences", "passages"])

    return F.arrow_udf(scan, FOUND)
