"""License notices in documents, found by MinHash bands over overlapping windows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylint.llm.texts import mix, slices, word_hashes
from supplylint.session import ship_library

SHINGLE = 5
CONTAINED = 0.8
#: One hash value per band.  A window that holds a template shares at least 0.19 of the
#: shingles of both, so 64 bands miss it with a probability below 2 in a million.
BANDS = 64

# Notices of common licenses, as authors put them into their works.
NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    ),
    "GPL-3.0": (
        "licensed under the GNU General Public License, version 3",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
        version""",
    ),
    "GPL-2.0": (
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later
        version""",
    ),
    "BSD": (
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met""",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
}

# Everything but letters, digits and non-ASCII bytes separates words.
_SPLITS = np.ones(256, bool)
_SPLITS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """One hash for each run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mix(out + words[i : i + n])
    return out


def bands(values: np.ndarray) -> np.ndarray:
    """The least value of a window's shingles under each of ``BANDS`` permutations."""
    salts = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    return mix(values[:, None] ^ salts[None, :]).min(0)


class Templates:
    """Shingles and bands of every notice, in classes of like length."""

    def __init__(self, notices: Mapping[str, tuple[str, ...]]):
        texts = [(name, text) for name, own in notices.items() for text in own]
        hashes, bounds = word_hashes(pa.array([t for _, t in texts], pa.string()), _SPLITS)
        self.names, self.sets, self.bands, self.span = [], [], [], []
        for (name, text), a, b in zip(texts, bounds, bounds[1:], strict=False):
            own = np.unique(shingles(hashes[a:b]))
            if not len(own):
                raise ValueError(f"a notice needs {SHINGLE} words at least: {text!r}")
            self.names.append(name)
            self.sets.append(own)
            self.bands.append(bands(own))
            self.span.append(1 << int(b - a - SHINGLE).bit_length())  # its shingles fill over half of this
        self.all = np.unique(np.concatenate(self.sets)) if texts else np.zeros(0, np.uint64)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.all & np.uint64(0xFFFF)).astype(np.int64)] = True

    def search(self, doc: np.ndarray) -> list[tuple[str, int, int, float]]:
        """(license, first word, word after the last, containment) of each notice in the
        shingles of one text."""
        found: dict[tuple[int, int], tuple[str, int, int, float]] = {}
        hits = np.flatnonzero(np.isin(doc, self.all))
        for span in set(self.span):
            # Windows of twice the span, each half a window on: one holds the whole notice.
            # One without a template's shingle agrees with no template in any band.
            numbers = np.unique(np.concatenate([hits // span, hits // span - 1]))
            for w in numbers[numbers >= 0] if len(doc) > span else [0]:
                window = doc[w * span : (w + 2) * span]
                own = bands(window)
                for i in (i for i, s in enumerate(self.span) if s == span and (self.bands[i] == own).any()):
                    inside = np.flatnonzero(np.isin(window, self.sets[i]))
                    share = len(np.unique(window[inside])) / len(self.sets[i])
                    if share >= CONTAINED:
                        start = int(w * span + inside[0])
                        found.setdefault((i, start), (self.names[i], start, int(w * span + inside[-1]) + SHINGLE, share))
        return sorted(found.values(), key=lambda m: (m[1], m[0]))


def find_licenses(docs: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """Find license notices in whole texts, copied or slightly changed.

    Overlapping windows of each text retrieve the templates that share a band with them;
    a match needs ``CONTAINED`` of the template's five-word shingles in the window.
    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row per input
    row: doc_id, ``licenses`` (distinct names in order of appearance) and ``notices``
    (license, start and end as word numbers, containment).  Null texts, empty ones and
    those below five words have none; repeated rows repeat their result."""
    ship_library(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices)
        kind = pa.list_(pa.struct([("license", pa.string()), ("start_word", pa.int64()), ("end_word", pa.int64()), ("containment", pa.float64())]))
        for part in slices(batches):
            words, bounds = word_hashes(part.column("text"), _SPLITS)
            every = shingles(words)
            likely = np.flatnonzero(templates.maybe[(every & np.uint64(0xFFFF)).astype(np.int64)])
            likely = likely[np.isin(every[likely], templates.all)]
            found: list = [[] for _ in range(part.num_rows)]
            text = np.searchsorted(bounds, likely, side="right") - 1
            for row in np.unique(text[likely + SHINGLE <= bounds[text + 1]]):  # others reach into the next text
                found[row] = templates.search(every[bounds[row] : bounds[row + 1] - SHINGLE + 1])
            rows = [[dict(zip(("license", "start_word", "end_word", "containment"), m, strict=True)) for m in own] for own in found]
            names = [list(dict.fromkeys(m[0] for m in own)) for own in found]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.list_(pa.string())), pa.array(rows, kind)], ["doc_id", "licenses", "notices"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, licenses array<string>, notices array<struct<license: string, start_word: long, end_word: long, containment: double>>"
    )
