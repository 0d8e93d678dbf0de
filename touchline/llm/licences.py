"""Licence texts in documents, by matching statistics over a suffix automaton of all templates.

One automaton holds every word run of every template. Reading a document, it gives at each word the
longest run ending there that some template has. Long runs are chained, in template order, into
covered spans, and a licence is found where enough of a template is covered. Short fixed phrases are
templates too: the automaton marks the states that end in one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.arrow import with_computed
from touchline.llm.decontaminate import Lookup
from touchline.llm.words import LETTERS_DIGITS, blocks, run_hashes, split_words

# Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices that files carry, by label.
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
              "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
              "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
              "either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
           "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
           "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
           "documentation and/or other materials provided with the distribution.",
    "bsl": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
           "documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and "
           "to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so",
    "cc0": ("CC0 1.0 Universal", "Licensed under CC0"),
    "epl": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
           "https://www.eclipse.org/legal/epl-2.0/",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
           "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl": ("GNU Affero General Public License",),
    "lgpl": ("GNU Lesser General Public License",),
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
           "the above copyright notice and this permission notice appear in all copies.",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
           "file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, "
                 "or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and "
                 "by any means.",
    "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
            "arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial "
            "applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
           "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
           "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
           "the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions "
           "of the Software.",
}

# Creative Commons kinds; any version may follow.
for _kind, _name in {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives", "by-nc": "Attribution-NonCommercial",
                     "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}.items():
    NOTICES[f"cc-{_kind}"] = (f"Licensed under CC {_kind}", *(f"licensed under {x} Creative Commons {_name}" for x in ("a", "the")))

SHORTEST_RUN = 4
# Words of a document between two chained runs, at most.
GAP = 40
COVERED = 0.6
# Notices of fewer words differ from each other by one or two, so they must be covered whole.
SHORT = 15


@dataclass
class State:
    following: dict[int, int]
    link: int
    length: int
    places: dict[int, int]
    phrases: tuple[tuple[int, int], ...] = ()


class Templates:
    """A generalised suffix automaton over the word hashes of all templates."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str | tuple[str, ...]]):
        forms = [(label, form) for label, x in notices.items() for form in ((x,) if isinstance(x, str) else x)]
        self.labels = [*phrases.values(), *(label for label, _ in forms)]
        self.states = [State({}, -1, 0, {})]
        texts = pa.array([*phrases, *(form for _, form in forms)], pa.large_string())
        pairs = []
        self.sizes = []
        for block in blocks(texts, 1 << 40):
            words = split_words(block, LETTERS_DIGITS)
            for t in range(len(self.labels)):
                run = words.hashes[words.bounds[t]:words.bounds[t + 1]]
                self.sizes.append(len(run))
                pairs.append(run_hashes(run, 2))
                self._add(t, run.tolist(), t < len(phrases))
        self.pairs = Lookup(np.concatenate(pairs))
        for state in sorted(self.states[1:], key=lambda s: s.length):
            state.phrases += self.states[state.link].phrases

    def _add(self, template: int, run: list[int], phrase: bool) -> None:
        states, last = self.states, 0
        for end, word in enumerate(run, 1):
            last = self._extend(last, word)
            at = last
            while at > 0 and template not in states[at].places:
                states[at].places[template] = end
                at = states[at].link
        if phrase:
            states[last].phrases = ((len(run), template),)

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if word in states[last].following:
            old = states[last].following[word]
            return old if states[old].length == states[last].length + 1 else self._split(last, old, word)
        new = len(states)
        states.append(State({}, 0, states[last].length + 1, {}))
        at = last
        while at >= 0 and word not in states[at].following:
            states[at].following[word] = new
            at = states[at].link
        if at >= 0:
            old = states[at].following[word]
            states[new].link = old if states[old].length == states[at].length + 1 else self._split(at, old, word)
        return new

    def _split(self, at: int, old: int, word: int) -> int:
        """A copy of ``old`` for the shorter runs that reach it by ``at``."""
        states, copy = self.states, len(self.states)
        states.append(State(dict(states[old].following), states[old].link, states[at].length + 1, dict(states[old].places)))
        states[old].link = copy
        while at >= 0 and states[at].following.get(word) == old:
            states[at].following[word] = copy
            at = states[at].link
        return copy

    def scan(self, run: list[int], first: int):
        """Phrases (start, template) and long runs (start, length, state) in consecutive words."""
        states, at, length = self.states, 0, 0
        phrases, runs = [], []
        for place, word in enumerate([*run, None], first):
            longest, state = length, at
            while at and word not in states[at].following:
                at = states[at].link
                length = states[at].length
            if word in states[at].following:
                at, length = states[at].following[word], length + 1
            else:
                length = 0
            if length <= longest and longest >= SHORTEST_RUN:
                runs.append((place - longest, longest, state))
            phrases += [(place + 1 - size, template) for size, template in states[at].phrases if size <= length]
        return phrases, runs

    def coverage(self, runs: list[tuple[int, int, int]]) -> dict[int, float]:
        """The largest share of each template that a chain of runs covers."""
        chains: dict[int, tuple[int, int, int]] = {}
        best: dict[int, float] = {}
        for start, length, state in runs:
            for template, end in self.states[state].places.items():
                stop, reached, words = chains.get(template, (0, 0, 0))
                fresh = min(length, end - reached)  # runs overlap by the words that both have
                if fresh <= 0 or start > stop + GAP:
                    fresh, words = length, 0
                chains[template] = start + length, end, words + fresh
                best[template] = max(best.get(template, 0.0), min(1.0, (words + fresh) / self.sizes[template]))
        return best


def find_licences(docs: DataFrame, text: str = "text", phrases: dict[str, str] | None = None, notices: dict[str, str | tuple[str, ...]] | None = None) -> DataFrame:
    """``docs`` with the column ``licences``, a struct of what a whole text holds:

    n_words; n_phrases (all places of phrases), first_phrase and last_phrase (their smallest and largest
    first word, from 0; null without one), phrase_labels; labels (with those of covered notices), both
    sorted and distinct; score: the share covered of the best template, 1 for a phrase, 0 for nothing.
    A notice may have several forms. Phrases and notices (of two words or more) default to ``PHRASES`` and ``NOTICES``. Null and empty
    texts have no words and score 0.
    """
    templates = Templates(PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)

    def scan(texts: pa.Array) -> list:
        out = []
        for block in blocks(texts):
            words = split_words(block, LETTERS_DIGITS)
            at, _ = templates.pairs.find(run_hashes(words.hashes, 2))
            inside = np.searchsorted(words.bounds, at, side="right")
            whole = at + 1 < words.bounds[inside]
            at, inside = at[whole], inside[whole] - 1
            new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(inside, prepend=-1) != 0))
            rows = [{"n_words": n, "n_phrases": 0, "phrase_labels": [], "labels": [], "score": 0.0} for n in words.counts.tolist()]
            found: dict[int, tuple[list, list]] = {}
            for a, b in zip(new.tolist(), np.append(new[1:], len(at)).tolist(), strict=False):
                doc = int(inside[a])
                places, runs = templates.scan(words.hashes[at[a]:at[b - 1] + 2].tolist(), int(at[a] - words.bounds[doc]))
                if places or runs:
                    held = found.setdefault(doc, ([], []))
                    held[0].extend(places)
                    held[1].extend(runs)
            for doc, (places, runs) in found.items():
                covered = {t: c for t, c in templates.coverage(runs).items()} | {t: 1.0 for _, t in places}
                row, base = rows[doc], {templates.labels[t] for _, t in places}
                row |= {"n_phrases": len(places), "phrase_labels": sorted(base), "score": max(covered.values()),
                        "labels": sorted(base | {templates.labels[t] for t, c in covered.items() if c >= (COVERED if templates.sizes[t] >= SHORT else 1)})}
                if places:
                    row |= {"first_phrase": min(places)[0], "last_phrase": max(places)[0]}
            out += rows
        return [pa.array(out, kind)]

    kind = pa.struct([("n_words", pa.int64()), ("n_phrases", pa.int64()), ("first_phrase", pa.int64()), ("last_phrase", pa.int64()),
                      ("phrase_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())])
    sql = "struct<n_words: long, n_phrases: long, first_phrase: long, last_phrase: long, phrase_labels: array<string>, labels: array<string>, score: double>"
    return with_computed(docs, text, {"licences": sql}, lambda: scan)
