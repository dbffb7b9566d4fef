"""Licence scan of a source tree: which licence holds for each file.

Every line and every paragraph of a file is compared with known licence texts by the
cosine of their sparse TF-IDF vectors. A file without a licence of its own inherits that
of the nearest directory above it that has a licence file.

The comparison is cheap because it is exact only where it matters: of each template the
heaviest terms are taken until the rest could no longer reach the threshold. Text without
any of these terms cannot match and is not compared.

Defined results: a null text is empty and has no licence of its own; a null path has no
directory; of equally similar templates the first by name counts; repeated rows give equal rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ..session import cut_lineage

# Notices and opening passages of common licences, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
                "This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3 of the License, or any later version."],
    "GPL-2.0": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
                "This work is licensed under the GNU General Public License, version 2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation; either version 2 of the License, or any later version."],
    "LGPL-3.0": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
                 "Licensed under the GNU Lesser General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
}
# Licences whose text is another one's with more conditions: where both are found, the longer one holds.
EXTENDED = {"BSD-2-Clause": "BSD-3-Clause"}
LICENCE_FILE = r"(?i)^(?:un)?(?:licen[cs]e|copying)(?:[.-][^/]*)?$"
_TERM = re.compile(r"[a-z]+|[0-9]+")


def terms(text: str) -> list[str]:
    """The lower-cased words and numbers of a text."""
    return _TERM.findall(text.lower())


class Matcher:
    """Templates as unit TF-IDF vectors, with the terms that a match cannot do without."""

    def __init__(self, templates: Mapping[str, list[str]], idf: Mapping[str, float], least: float):
        self.idf, self.least = dict(idf), least
        self.vectors: list[tuple[str, dict[str, float]]] = []
        needed: set[str] = set()
        for name in sorted(templates):
            for text in templates[name]:
                weights = {t: n * self.idf[t] for t, n in Counter(terms(text)).items()}
                norm = math.sqrt(sum(w * w for w in weights.values()))
                vector = {t: w / norm for t, w in weights.items()}
                self.vectors.append((name, vector))
                rest = 1.0
                for t in sorted(vector, key=lambda t: (-vector[t], t)):
                    if rest < least * least:
                        break
                    needed.add(t)
                    rest -= vector[t] ** 2
        self.needed = needed

    def best(self, text: str) -> tuple[float, str | None]:
        """The most similar template of a passage, if it is similar enough."""
        counts = Counter(terms(text))
        if self.needed.isdisjoint(counts):
            return 0.0, None
        # Names, years and other terms that no template has weigh as little as the most common term.
        weights = {t: n * self.idf.get(t, 1.0) for t, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        top, name = max(((sum(w * v.get(t, 0.0) for t, w in weights.items()) / norm, i) for i, (_, v) in enumerate(self.vectors)),
                        key=lambda x: (round(x[0], 9), -x[1]))
        return (top, self.vectors[name][0]) if top >= self.least else (0.0, None)

    def scan(self, text: str) -> tuple[float, str | None]:
        """The best match among all lines and paragraphs of a file."""
        if self.needed.isdisjoint(terms(text)):
            return 0.0, None
        passages = dict.fromkeys([*text.split("\n"), *(p for p in re.split(r"\n\s*\n", text) if "\n" in p.strip())])
        found = [self.best(p) for p in passages]
        top, name = max(found, key=lambda m: m[0])
        return next((m for m in found if name in EXTENDED and m[1] == EXTENDED[name]), (top, name))


def term_weights(files: DataFrame, text_col: str, templates: Mapping[str, list[str]]) -> dict[str, float]:
    """The inverse document frequency, over all files, of every term in the templates."""
    vocabulary = frozenset(t for texts in templates.values() for text in texts for t in terms(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts[""] += 1
                counts.update(vocabulary.intersection(terms(text.as_py() or "")))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["term", "n"])

    rows = files.select(text_col).mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {r.term: r.n for r in rows}  # at most one row for each term of the templates
    return {t: 1 + math.log((1 + found.get("", 0)) / (1 + found.get(t, 0))) for t in vocabulary}


def scan_licences(files: DataFrame, path_col: str = "path", text_col: str = "text", least: float = 0.75,
                  templates: Mapping[str, list[str]] = TEMPLATES) -> DataFrame:
    """``files`` without their text, with the licence that holds for each.

    New columns: ``own_licence`` and ``similarity`` of the best match in the file,
    ``inherited_from`` (the directory whose licence file counts, if the file has none of
    its own) and ``licence``.
    """
    matcher = Matcher(templates, term_weights(files, text_col, templates), least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matcher.scan(t.as_py() or "") for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([n for _, n in found], pa.string()), pa.array([s for s, _ in found], pa.float64())],
                names=[*batch.schema.names[:-1], "own_licence", "similarity"])

    new = ("own_licence", "similarity", "inherited_from", "licence")
    kept = files.drop(text_col, *new)
    found = [StructField("own_licence", StringType()), StructField("similarity", DoubleType())]
    scanned = files.select(*kept.columns, F.col(text_col).alias("_text")).mapInArrow(run, StructType([*kept.schema.fields, *found]))
    return inherit_licences(scanned, path_col)


def inherit_licences(scanned: DataFrame, path_col: str = "path") -> DataFrame:
    """Give files without ``own_licence`` that of the licence file in the nearest directory above them."""
    parts = F.split(F.col(path_col), "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    placed = cut_lineage(scanned.withColumn("_folder", folder).withColumn("_name", F.element_at(parts, -1)))
    licensed = placed.where(F.col("own_licence").isNotNull() & F.col("_name").rlike(LICENCE_FILE)) \
        .groupBy(F.col("_folder").alias("above")).agg(F.min_by("own_licence", F.struct(-F.col("similarity"), F.col("own_licence"))).alias("l"))
    # Each directory looks up all directories above it once, however many files it has.
    levels = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(levels)), lambda n: F.array_join(F.slice(levels, F.lit(1), n), "/"))
    nearest = placed.select("_folder").where("_folder is not null").distinct().select("_folder", F.explode(above).alias("above")) \
        .join(licensed, "above").groupBy("_folder").agg(F.max_by(F.struct("above", "l"), F.length("above")).alias("_near"))
    needs = F.col("own_licence").isNull()
    return placed.join(nearest, "_folder", "left") \
        .withColumn("inherited_from", F.when(needs, F.col("_near.above"))) \
        .withColumn("licence", F.coalesce("own_licence", "_near.l")).drop("_folder", "_name", "_near")
