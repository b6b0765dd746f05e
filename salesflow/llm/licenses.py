"""Finding licence texts and notices inside documents, and how much of them is there.

Each template is cut into runs of three words; winnowing keeps the run with the smallest
hash of every two neighbours, so a template of any length costs an inverted index few
entries and a passage of four words in common always meets one. Index hits give
candidates with a rough place, and a banded alignment of template and text words gives
the share of the template that is matched and where.

Templates are a catalogue of fixed size and travel to every task.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from salesflow.llm.text import read_documents

# Opening notices of common licences, as they stand in files that are under them.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                         "compliance with the License. You may obtain a copy of the License at",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met:",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                      "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                      "option) any later version.",
    "MIT": "Released under the MIT License.",
    "MIT header": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files (the \"Software\"), to deal in the Software without restriction",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
RUN, WINDOW, BAND = 3, 2, 8
EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~"
MATCH = StructType([StructField("license", StringType()), StructField("coverage", DoubleType()),
                    StructField("start", LongType()), StructField("end", LongType())])


def plain_words(text: str) -> list[str]:
    return [w.strip(EDGES) for w in text.lower().split()]


def winnowed(hashes: list[int | None]) -> set[int]:
    """Places of the smallest hash in every window, the rightmost of equal ones; None is larger than any."""
    kept = set()
    for start in range(max(1, len(hashes) - WINDOW + 1)):
        window = [(h, -i) for i, h in enumerate(hashes[start:start + WINDOW], start) if h is not None]
        if window:
            kept.add(-min(window)[1])
    return kept


class LicenseIndex:
    """Winnowed fingerprints of the templates, and where each occurs."""

    def __init__(self, templates: dict[str, str]):
        self.templates = {name: plain_words(text) for name, text in templates.items()}
        self.vocabulary = {w for ws in self.templates.values() for w in ws}
        self.places: dict[int, list[tuple[str, int]]] = defaultdict(list)
        for name, ws in self.templates.items():
            hashes = self.hashes(ws)
            for i in winnowed(hashes):
                self.places[hashes[i]].append((name, i))

    @staticmethod
    def hashes(ws: list[str]) -> list[int]:
        return [xxhash.xxh3_64_intdigest(" ".join(ws[i:i + RUN])) for i in range(len(ws) - RUN + 1)]

    def candidates(self, ws: list[str]) -> dict[str, list[int]]:
        """Templates and the places in ``ws`` where they may begin."""
        known = [i for i, w in enumerate(ws) if w in self.vocabulary]
        found: dict[str, set[int]] = defaultdict(set)
        first = 0
        # Only stretches of template words can hold a run of a template.
        for i in range(1, len(known) + 1):
            if i == len(known) or known[i] != known[i - 1] + 1:
                start, end = known[first], known[i - 1] + 1
                first = i
                if end - start >= RUN:
                    hashes = self.hashes(ws[start:end])
                    for k in winnowed([None, *hashes, None]):
                        for name, at in self.places.get(hashes[k - 1], ()):
                            found[name].add(start + k - 1 - at)
        return {name: sorted(starts) for name, starts in found.items()}

    def matches(self, text: str, least: float) -> list[dict]:
        """All matches that cover at least ``least`` of a template, by place."""
        ws, found, bounds = plain_words(text), [], None
        for name, starts in self.candidates(ws).items():
            template, done = self.templates[name], -1
            for start in starts:
                if start < done:
                    continue
                pairs = align(template, ws, start)
                if len(pairs) < least * len(template):
                    continue
                bounds = bounds or [m.span() for m in re.finditer(r"\S+", text)]
                done = pairs[-1] + 1
                found.append({"license": name, "coverage": len(pairs) / len(template), "start": bounds[pairs[0]][0], "end": bounds[pairs[-1]][1]})
        return sorted(found, key=lambda m: (m["start"], m["license"]))


def align(template: list[str], ws: list[str], start: int) -> list[int]:
    """Places in ``ws`` matched by the longest common subsequence within a band around ``start``.

    Template word i may only match words from start + i - BAND to start + i + BAND, so
    the work grows with the template, not with the text.
    """
    width = 2 * BAND + 1
    best = [[0] * (width + 1)]
    for i, word in enumerate(template):
        above, row = best[-1], [0] * (width + 1)
        for k in range(width):
            at = start + i + k - BAND
            # The band moves one word per row: the cell above is one to the right.
            row[k] = max(above[k + 1] if k + 1 < width else 0, row[k - 1] if k else 0)
            if 0 <= at < len(ws) and ws[at] == word:
                row[k] = max(row[k], above[k] + 1)
        best.append(row)
    pairs, i, k = [], len(template), width - 1
    while i and k >= 0:
        value = best[i][k]
        if k and best[i][k - 1] == value:
            k -= 1
        elif k + 1 < width and best[i - 1][k + 1] == value:
            i, k = i - 1, k + 1
        elif value:
            pairs.append(start + i - 1 + k - BAND)
            i -= 1
        else:
            break
    return pairs[::-1]


def scan_licenses(df: DataFrame, templates: dict[str, str] | None = None, text_col: str = "text", least: float = 0.8,
                  keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``df`` (default: all) with ``licenses``.

    ``licenses`` lists the matches of a text: the template, the share of its words that
    is matched in order, and the start and end character. It is empty for a null text. A
    column of ``df`` with this name is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(LicenseIndex(TEMPLATES if templates is None else templates))
    rest = [c for c in (df.columns if keep is None else keep) if c != "licenses"]
    rows = df.select(*[F.col(f"`{c}`") for c in rest], F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("_text"))
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.matches(t.as_py(), least) for t in batch.column(len(rest))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)], names=[*rest, "licenses"])

    return rows.mapInArrow(scan, StructType([*rows.schema.fields[:-1], StructField("licenses", ArrayType(MATCH))]))


def licensed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice found in the documents, with its coverage and place."""
    found = scan_licenses(read_documents(spark, data_dir), keep=["doc_id"])
    return found.select("doc_id", F.inline("licenses"))
