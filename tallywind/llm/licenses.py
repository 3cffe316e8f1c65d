"""License scans: notices by TF-IDF cosine to templates, then inheritance down the directories."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywind.llm.common import stored


def each_version(name: str, versions: Sequence[str], notices: str) -> dict[str, str]:
    """``notices`` of every version; V stands for the version in them and in ``name``."""
    return {re.sub(r"V\b", v, name): re.sub(r"V\b", v, notices) for v in versions}


def gnu(short: str, title: str, versions: Sequence[str]) -> dict[str, str]:
    """Notices of a GNU licence with and without a version."""
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    return {short: f"{title}\n{short}\n{short} License\nLicensed under the {short}\nThis work is licensed under the {title}"} | each_version(
        f"{short}-V", versions, f"""This work is licensed under the {title}, version V.
{title}, version V
{title} version V, June 1991
{title} version V, 29 June 2007 Copyright (C) Free Software Foundation, Inc.
{title} version V, 19 November 2007
{short} V
{short}vV
Licensed under the {short} version V
{free} {title} as published by the Free Software Foundation, either version V of the License, or (at your option) any later version.
{free} {title} version V as published by the Free Software Foundation.""")


def creative_commons() -> dict[str, str]:
    out = {}
    for short, title in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                         ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                         ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
        out[f"CC-{short}"] = f"Licensed under CC {short}\nCreative Commons {title} License"
        out |= each_version(f"CC-{short}-V", ("1.0", "2.0", "2.5", "3.0", "4.0"), f"""Licensed under CC {short} V.
CC {short} V
Creative Commons {title} V International Public License
This work is licensed under a Creative Commons {title} V International License.""")
    return out


#: Notices that name a licence, one a line. A name that others continue, as GPL-3.0 does GPL, stands for an unknown version.
TEMPLATES = {
    "MIT": """Released under the MIT License.
MIT License
The MIT License (MIT)
License: MIT
This project is licensed under the MIT License - see the LICENSE file for details.
Use of this source code is governed by an MIT-style license that can be found in the LICENSE file.
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
Permission is hereby granted, free of charge, to any person obtaining a copy""",
    "ISC": """ISC License
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Apache": "Apache License\nLicensed under the Apache License",
    **each_version("Apache-V", ("1.0", "1.1", "2.0"), """Licensed under the Apache License, Version V.
Apache License, Version V
Apache License Version V, January 2004 http://www.apache.org/licenses/
License: Apache V
This project is licensed under the Apache License V - see the LICENSE file for details.
Licensed under the Apache License, Version V (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"""),
    **gnu("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    **gnu("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    "LGPL-2.0": "GNU Library General Public License, version 2.0\nGNU Library General Public License version 2, June 1991",
    **gnu("AGPL", "GNU Affero General Public License", ("3.0",)),
    "MPL": "Mozilla Public License",
    **each_version("MPL-V", ("1.1", "2.0"), """Mozilla Public License Version V
This Source Code Form is subject to the terms of the Mozilla Public License, v. V. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/V/."""),
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted.
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
BSD License
Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.""",
    **each_version("BSD-V-Clause", ("2", "3"), "BSD V-Clause License\nThe V-Clause BSD License\nLicense: BSD-V-Clause"),
    **creative_commons(),
    "CC0-1.0": "CC0 1.0 Universal\nCreative Commons Legal Code CC0 1.0 Universal",
    "proprietary": "Copyright. All rights reserved.\nAll rights reserved.",
}
TEMPLATES["Apache-2.0 OR MIT"] = """Licensed under either of Apache License, Version 2.0 or MIT license at your option.
Licensed under either of Apache License, Version 2.0 or MIT license
Dual licensed under the MIT license or the Apache License, Version 2.0"""
TEMPLATES["BSD-3-Clause"] += ("\nNeither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                              "products derived from this software without specific prior written permission.")
#: Counts only where no licence is named, since many licences come with it.
RESERVED = "proprietary"
#: Least cosine that counts as a notice, and as the full text of a licence: other licences share much of their wording.
LEAST = 0.7
LEAST_FULL = 0.9
#: Names of files that speak for their whole directory.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
#: A word or a number; 2.0 is the number 2, and GPLv3 a word and a number.
WORD = re.compile(r"[^\W\d_]+|(?<![\d.])\d+(?:\.[1-9]\d*)?")
#: A line that says its licence in a standard expression.
SPDX_NAME = r"\(*[\w.+:-]*[\w+]\)*"
SPDX = re.compile(rf"(?i:SPDX-License-Identifier):[ \t]*({SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_NAME})*)")
#: Words that turn a notice into its opposite, unless the template has them too.
DENIALS = {"not", "never", "neither", "nor", "isn"}
COMMENT = tuple("#*/;%-!")


def license_texts() -> dict[str, str]:
    """The full texts of common licences, by name."""
    return {f.name.removesuffix(".txt"): f.read_text("utf-8")
            for f in package_files("tallywind.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")}


def terms(text: str) -> list[str]:
    return WORD.findall(text.lower())


class Matcher:
    """Templates, as (name, text), as unit vectors of term weights; words of no template weigh as the rarest term.

    With ``strict``, a template fits only texts that hold all terms it shares with its name, such as the version,
    and that deny nothing which the template does not deny.
    """

    def __init__(self, templates: Sequence[tuple[str, str]], lines: int, with_term: Mapping[str, int], strict: bool):
        self.rarest = math.log(2 + lines)
        self.weight = {t: math.log((2 + lines) / (1 + with_term.get(t, 0))) for _, text in templates for t in terms(text)}
        self.names = [name for name, _ in templates]
        self.needs = [set(terms(name)).intersection(terms(text)) if strict else set() for name, text in templates]
        self.denies = [DENIALS.intersection(terms(text)) if strict else DENIALS for _, text in templates]
        self.holding = defaultdict(list)
        for number, (_, text) in enumerate(templates):
            vector = {t: n * self.weight[t] for t, n in Counter(terms(text)).items()}
            norm = math.hypot(*vector.values()) or 1.0
            for t, w in vector.items():
                self.holding[t].append((number, w / norm))

    def fitting(self, words: list[str], least: float) -> Iterator[tuple[float, str]]:
        """The cosines from ``least`` on, each with the name of its template."""
        weight = self.weight
        if not any(map(weight.__contains__, words)):
            return
        known, strange = {}, 0.0
        for t, n in Counter(words).items():
            if t in weight:
                known[t] = n * weight[t]
            else:
                strange += (n * self.rarest) ** 2
        inside = sum(w * w for w in known.values())
        if inside < least * least * (inside + strange) or not inside:  # no template can reach the least cosine
            return
        norm, scores, denied = math.sqrt(inside + strange), defaultdict(float), DENIALS.intersection(words)
        for t, w in known.items():
            for number, share in self.holding[t]:
                scores[number] += w * share
        for number, score in scores.items():
            if score >= least * norm and self.needs[number] <= known.keys() and denied <= self.denies[number]:
                yield round(score / norm, 9), self.names[number]


class Scanner:
    """Finds the notice of a text among its lines, paragraphs and comments."""

    def __init__(self, notices: Matcher, texts: Matcher, least: float):
        self.notices, self.texts, self.least = notices, texts, least
        names = set(notices.names)
        self.rank = {n: 0 if n == RESERVED else 1 if any(o.startswith(f"{n}-") for o in names) else 2 for n in names}

    def best(self, text: str, whole: bool) -> tuple[float, str | None]:
        """The score and name of the notice; ``whole`` texts are also compared as one with full licences.

        A standard expression goes first, then licences with a version, then those without, then
        reserved rights; among them the highest cosine, and of equal ones the first in the text.
        """
        if stated := SPDX.search(text):
            return 1.0, stated[1]
        best = (-1, 0.0, None)

        def compare(words: list[str], matcher: Matcher) -> None:
            nonlocal best
            least = self.least if matcher is self.notices else max(self.least, LEAST_FULL)
            for score, name in sorted(matcher.fitting(words, least), key=lambda f: f[1]):
                if (found := (self.rank.get(name, 2), score)) > best[:2]:
                    best = (*found, name)

        everything, paragraph, comment, lines, breaks = [], [], [], 0, 0
        for line in [*text.split("\n"), "", None]:
            words = terms(line or "")
            if words:
                compare(words, self.notices)
                paragraph += words
                lines += 1
            else:
                if lines > 1:
                    compare(paragraph, self.notices)
                paragraph, lines = [], 0
            if line is not None and line.lstrip().startswith(COMMENT):
                comment += words
                breaks += not words
            else:
                if breaks and comment:
                    compare(comment, self.texts)
                comment, breaks = [], 0
            if whole:
                everything += words
        if whole:
            compare(everything, self.texts)
        return best[1:]


def term_lines(texts: DataFrame, wanted: set[str]) -> tuple[int, dict[str, int]]:
    """How many lines all ``text`` values have, and how many of them hold each wanted term."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch.column(0):
                for line in (text.as_py() or "").split("\n"):
                    total[""] += 1
                    total.update(wanted.intersection(terms(line)))
        yield pa.record_batch({"term": pa.array(list(total), pa.string()), "lines": pa.array(list(total.values()), pa.int64())})

    found = texts.select("text").mapInArrow(counted, "term string, lines long").groupBy("term").agg(F.sum("lines").alias("lines"))
    counts = {r.term: r.lines for r in found.collect()}  # a row per template term
    return counts.pop("", 0), counts


def notices(scanner: Scanner, text: Column, whole: Column) -> Column:
    """The notice of each text, which is compared as a whole too where ``whole`` is true."""
    @F.arrow_udf("score double, license string")
    def found(texts: pa.Array, wholes: pa.Array) -> pa.Array:
        rows = [scanner.best(text or "", bool(as_one)) for text, as_one in zip(texts.to_pylist(), wholes.to_pylist())]
        return pa.array([{"score": score, "license": name} for score, name in rows],
                        pa.struct([("score", pa.float64()), ("license", pa.string())]))

    return found(text, whole)


def scan_licenses(files: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: float = LEAST) -> DataFrame:
    """``path``, ``own`` licence with its ``score``, ``license`` and the directory it is ``inherited`` from.

    ``files`` has ``path`` (parts separated by /) and ``text``. A file without a notice of its own
    takes the licence of the nearest directory above it whose licence file has one; of several in
    one directory the first by name counts. Null paths and texts are empty; repeated rows stay.
    ``templates`` has notices by licence, one a line. Licence files, and comments of several
    paragraphs, are also compared with :func:`license_texts`.
    """
    short = [(name, line) for name, text in templates.items() for line in text.split("\n")]
    full = list(license_texts().items())
    counts = term_lines(files, {t for _, text in short + full for t in terms(text)})
    scanner = Scanner(Matcher(short, *counts, strict=True), Matcher(full, *counts, strict=False), least)
    path = F.coalesce("path", F.lit(""))
    name = F.regexp_extract(path, "[^/]*$", 0)
    speaks = name.rlike(LICENSE_FILE)
    rows = stored(files.select(
        "path", F.regexp_replace(path, "/?[^/]*$", "").alias("directory"), name.alias("name"), speaks.alias("speaks"),
        notices(scanner, F.col("text"), speaks).alias("notice")), "license-notices")
    speaking = rows.where("speaks and notice.license is not null").groupBy(F.col("directory").alias("above")).agg(
        F.min(F.struct("name", "notice.license")).alias("set"))
    parts = F.split("directory", "/")
    above = rows.select("directory").distinct().select("directory", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"))
    nearest = stored(above.distinct().join(speaking, "above").groupBy("directory").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", F.col("set.license").alias("license"))).alias("near")),
        "directory-licenses")
    own = F.col("notice.license")
    return rows.join(nearest, "directory", "left").select(
        "path", own.alias("own"), "notice.score", F.coalesce(own, "near.license").alias("license"),
        F.when(own.isNull(), F.col("near.above")).alias("inherited"))
