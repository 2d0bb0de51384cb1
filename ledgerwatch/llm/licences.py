"""Search for licence notices in whole texts.

Text is normalised to lower-case words of letters and digits and compared with
templates by the Dice coefficient of their sets of word pairs.  A template is
only tried on a text that holds enough of its pairs for the coefficient to reach
the threshold at all.  The stretch compared is as long as the template and slides
over the text.

Each licence has several templates: its full text, the headers that files carry,
and short forms of its name.  Many differ from those of another licence
in a version or one word only.  So words in braces must be in the stretch, and
where stretches overlap, the one with most pairs in common with its template counts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm import words

#: Headers and sentences that state a licence, by SPDX identifier.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the {Apache License}, Version 2.0.",
        'Licensed under the {Apache License}, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "MIT": (
        "Released under the {MIT License}.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}.",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}
#: Short forms of two words or more, which must be there as they are.
NAMES = {
    "0BSD": ("Zero-Clause BSD", "BSD Zero Clause"),
    "Apache-2.0": (
        "Apache License Version 2", "Apache License 2", "Apache License v2", "Apache 2.0", "Apache v2",
        "Apache Version 2", "apache.org/licenses/LICENSE-2.0", "Apache2 license", "ASL 2.0",
    ),
    "BSD-2-Clause": (
        "BSD 2-Clause", "2-Clause BSD", "BSD two-clause", "two-clause BSD", "Simplified BSD License", "FreeBSD License",
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause", "3-Clause BSD", "BSD three-clause", "three-clause BSD", "New BSD License", "Modified BSD License",
    ),
    "CC0-1.0": ("CC0 1.0", "creativecommons.org/publicdomain/zero/1.0", "Creative Commons Zero"),
    "MIT": ("opensource.org/licenses/MIT", "Expat License"),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0",
        "Mozilla Public License, v. 2.0", "mozilla.org/MPL/2.0", "MPL 2.0", "MPL v2", "MPL version 2",
    ),
    "Unlicense": ("the Unlicense", "unlicense.org"),
}
#: Short forms of one word, which are read as a licence in the company of ``_COMPANY``.
WORDS = {
    "0BSD": ("0BSD",), "AGPL-3.0": ("AGPLv3", "AGPL3"), "CC0-1.0": ("CC0",), "GPL-2.0": ("GPLv2", "GPL2"),
    "GPL-3.0": ("GPLv3", "GPL3"), "ISC": ("ISC",), "LGPL-2.1": ("LGPLv2.1",), "LGPL-3.0": ("LGPLv3", "LGPL3"),
    "MIT": ("MIT",), "MPL-2.0": ("MPLv2", "MPL2"), "Unlicense": ("Unlicense",),
}
_COMPANY = (
    "{} License", "{} licensed", "License: {}", "License-Identifier: {}", "licensed under {}", "released under {}",
    "distributed under {}", "available under {}", "GNU {}", "{} or later",
)
#: GNU licences: identifier, name, abbreviation and version.
GNU = (
    ("GPL-1.0", "GNU General", "GPL", "1"),
    ("GPL-2.0", "GNU General", "GPL", "2"),
    ("GPL-3.0", "GNU General", "GPL", "3"),
    ("LGPL-2.0", "GNU Library General", "LGPL", "2"),
    ("LGPL-2.1", "GNU Lesser General", "LGPL", "2.1"),
    ("LGPL-3.0", "GNU Lesser General", "LGPL", "3"),
    ("AGPL-3.0", "GNU Affero General", "AGPL", "3"),
)
_GNU_NOTICES = (
    "This work is licensed under the {{{name}}} Public License, {{version {v}}}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {{{name}}} Public License as published by the Free Software Foundation, either {{version {v}}} of the License, or (at your option) any later version.",
    "under the terms of the {{{name}}} Public License as published by the Free Software Foundation, {{version {v}}}",
)
_GNU_NAMES = (
    "{name} Public License version {v}", "{name} Public License v{v}", "{name} Public License {v}",
    "version {v} of the {name} Public License", "{short} version {v}", "{short} v{v}", "{short} {v}",
    "gnu.org/licenses/{short}-{v}",
)
#: Creative Commons licences by the terms in their names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
THRESHOLD = 0.8
_NOT_WORD = re.compile(r"[\W_]+")


def normalised(text: str) -> bytes:
    """Lower-case words of letters and digits with single spaces; licence is spelt license."""
    return _NOT_WORD.sub(" ", text.lower().replace("licence", "license")).strip().encode()


def all_notices() -> dict[str, list[str]]:
    """Every template by SPDX identifier, longest first."""
    found: dict[str, list[str]] = {}
    add = lambda name, *texts: found.setdefault(name, []).extend(texts)
    for file in resources.files(__package__).joinpath("licence_texts").iterdir():
        text = file.read_text(encoding="utf-8")
        if text.startswith("Creative Commons"):  # only the name tells some of these apart
            text = "{" + text.replace("\n", "}\n", 1)
        add(file.name.removesuffix(".txt"), text)
    for name, texts in NOTICES.items():
        add(name, *texts)
    for name, texts in NAMES.items():
        add(name, *("{" + t + "}" for t in texts))
    for name, texts in WORDS.items():
        add(name, *("{" + form.format(t) + "}" for t in texts for form in _COMPANY))
    for name, full, short, version in GNU:
        add(name, *(t.format(name=full, v=version) for t in _GNU_NOTICES))
        add(name, *("{" + t.format(name=full, short=short, v=version) + "}" for t in _GNU_NAMES))
    add("GPL-3.0", "{GNU Public License version 3}")
    add("GPL-2.0", "{GNU Public License version 2}")
    for short, full in CREATIVE_COMMONS.items():
        add(
            f"CC-{short}-4.0",
            f"This work is licensed under a {{Creative Commons {full} 4.0}} International License.",
            f"{{Creative Commons {full} 4.0}}",
            f"{{{full} 4.0 International}}",
            f"Licensed under {{CC {short} 4.0}}.",
            f"{{CC {short} 4.0}}",
            f"{{Creative Commons {short} 4.0}}",
            f"{{creativecommons.org/licenses/{short}/4.0}}",
        )
    return {name: sorted(found[name], key=len, reverse=True) for name in sorted(found)}


def _pairs(text: str) -> np.ndarray:
    return words.runs(words.scan(normalised(text))[0], 2)


class Templates:
    """Word pairs of notices, prepared for comparison with many texts."""

    def __init__(self, notices: dict[str, list[str]], threshold: float = THRESHOLD):
        self.threshold = threshold
        self.names, self.own, self.needed, self.widths = [], [], [], []
        for name, texts in notices.items():
            for text in texts:
                pairs = _pairs(text.replace("{", "").replace("}", ""))
                if len(pairs):
                    needed = [_pairs(t) for t in re.findall(r"\{(.*?)\}", text, re.DOTALL)]
                    self.names.append(name)
                    self.own.append(words.distinct(pairs))
                    self.needed.append(words.distinct(np.concatenate([np.empty(0, np.uint64), *needed])))
                    self.widths.append(len(pairs))
        self.every = words.distinct(np.concatenate([np.empty(0, np.uint64), *self.own]))
        self.holds = np.array([np.isin(self.every, own) for own in self.own], dtype=bool).T
        # A stretch has at least as many distinct pairs as it has in common with the template.
        self.least = np.array([threshold * len(own) / (2 - threshold) for own in self.own])

    def likely(self, pairs: np.ndarray) -> list[int]:
        """Templates of which a text holds enough pairs."""
        if not len(self.every) or not len(pairs):
            return []
        at = np.searchsorted(self.every, pairs)
        at[at == len(self.every)] = 0
        present = words.distinct(at[self.every[at] == pairs])
        if not len(present):
            return []
        return np.flatnonzero(self.holds[present].sum(axis=0) >= self.least).tolist()

    def matches(self, pairs: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Stretches of a text that match: licence, first word, end and Dice coefficient.

        ``pairs`` are hashed word pairs in order.  Of overlapping stretches only that
        with most distinct pairs in common counts, then the most alike, then the first.
        """
        likely = self.likely(pairs)
        if not likely:
            return []
        before, scored = previous(pairs), []
        everything = np.ones(len(pairs), bool)
        for k in likely:
            own, needed, width = self.own[k], self.needed[k], self.widths[k]
            common = distinct_in_stretches(np.isin(pairs, own), before, width)
            dice = 2 * common / (distinct_in_stretches(everything, before, width) + len(own))
            good = dice >= self.threshold
            if len(needed) and good.any():
                good &= distinct_in_stretches(np.isin(pairs, needed), before, width) == len(needed)
            for start in np.flatnonzero(good).tolist():
                end = min(start + width, len(pairs)) + 1
                scored.append((-int(common[start]), -float(dice[start]), start, k, end))
        starts, found = [], []
        for _, dice, start, k, end in sorted(scored):
            at = bisect_left(starts, start)
            if (at == 0 or found[at - 1][2] <= start) and (at == len(starts) or end <= starts[at]):
                starts.insert(at, start)
                found.insert(at, (self.names[k], start, end, -dice))
        return found


def previous(values: np.ndarray) -> np.ndarray:
    """For each value, where the same one was last before it; -1 for the first."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    out = np.full(len(values), -1)
    out[order[1:][same]] = order[:-1][same]
    return out


def distinct_in_stretches(marked: np.ndarray, before: np.ndarray, width: int) -> np.ndarray:
    """How many distinct marked values each stretch of ``width`` holds, by its start."""
    n = len(marked)
    at = np.flatnonzero(marked)
    # A value counts in the stretches that reach it and start after its previous copy.
    first = np.maximum(before[at] + 1, np.maximum(at - width + 1, 0))
    change = np.bincount(first, minlength=n + 1) - np.bincount(at + 1, minlength=n + 1)
    return np.cumsum(change)[: max(1, n - width + 1)]


def find_licences(
    docs: DataFrame, notices: dict[str, list[str]] | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """``(doc_id, licence, start_word, end_word, dice)`` for each notice found.

    Words are counted after normalising.  ``docs`` needs ``doc_id`` and ``text``;
    null and empty texts, and notices of one word, match nothing.  ``notices`` has
    the templates of each licence, ``all_notices()`` unless given.
    """
    templates = Templates(all_notices() if notices is None else notices, threshold)

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        plain = pa.array([normalised(t or "") for t in batch["text"].to_pylist()], pa.binary())
        for doc_id, (hashes, _, _) in zip(
            batch["doc_id"].to_pylist(), words.scan_all(plain), strict=True
        ):
            pairs = words.runs(hashes, 2)
            rows += [(doc_id, *m) for m in templates.matches(pairs)]
        types = {
            "doc_id": pa.int64(),
            "licence": pa.string(),
            "start_word": pa.int64(),
            "end_word": pa.int64(),
            "dice": pa.float64(),
        }
        columns = list(zip(*rows, strict=True)) or [[]] * len(types)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))

    schema = "doc_id long, licence string, start_word long, end_word long, dice double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(words.per_batch(find), schema)
