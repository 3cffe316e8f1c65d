"""Licence notices and their inheritance in an invented tree."""

from __future__ import annotations

import math
from collections import Counter

from tallywind.llm import licenses


def test_notices_and_nearest_directory(spark):
    mit, gpl = licenses.TEMPLATES["MIT"], licenses.TEMPLATES["GPL-3.0"]
    rows = [("LICENSE", gpl), ("a/COPYING.txt", f"Some words before.\n{mit.upper()}"), ("a/b/c/code.py", "no notice here at all"),
            ("a/b/own.py", f"plain words\n# {gpl}\nmore of them"), ("z/deep/file", "the of and this work is plain"), ("top", None),
            ("a/b/NOTICE", "says nothing"), ("a/licensed.md", "x"), (None, "x"), ("z/deep/file", "the of and this work is plain")]
    files = spark.createDataFrame([(*r, 1) for r in rows], "path string, text string, license int")
    got = {r.path: (r.own, r.license, r.inherited) for r in licenses.scan_licenses(files).collect()}
    assert got == {
        "LICENSE": ("GPL-3.0", "GPL-3.0", None), "a/COPYING.txt": ("MIT", "MIT", None),
        "a/b/c/code.py": (None, "MIT", "a"), "a/b/own.py": ("GPL-3.0", "GPL-3.0", None),
        "z/deep/file": (None, "GPL-3.0", ""), "top": (None, "GPL-3.0", ""), "a/b/NOTICE": (None, "MIT", "a"),
        "a/licensed.md": (None, "MIT", "a"), None: (None, "GPL-3.0", "")}
    assert licenses.scan_licenses(files.limit(0)).count() == 0


#: Usual wordings of real licences; the holders and years are made up for the test.
USUAL = {
    "SPDX-License-Identifier: MIT": "MIT",
    "// SPDX-License-Identifier: (GPL-2.0-only OR Zlib) */": "(GPL-2.0-only OR Zlib)",
    "MIT License": "MIT",
    "GNU GENERAL PUBLIC LICENSE": "GPL",
    "Apache License": "Apache",
    "GNU General Public License, version 2.": "GPL-2.0",
    "Licensed under the GPLv2": "GPL-2.0",
    "Licensed under the Apache License, Version 1.1.": "Apache-1.1",
    "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0",
    "Licensed under the Zlib License": None,
    "This is not released under the MIT License.": None,
    "Write SPDX-License-Identifier: GPL-2.0 in a header.": "GPL-2.0",
    "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0.": "GPL-2.0-or-later WITH Classpath-exception-2.0",
    "Licensed under either of Apache License, Version 2.0 or MIT license": "Apache-2.0 OR MIT",
    "The licence of the driver was renewed after the test": None,
    "Copyright (c) 2001 Ann Other\nAll rights reserved.\n\nLicensed under the BSD 3-Clause License": "BSD-3-Clause",
    """/*
 * Copyright 2011 Ann Other
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 */
int main() {}""": "Apache-2.0",
    """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
import os""": "GPL-2.0",
    """# Copyright (c) 2011 Ann Other
#
# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights
# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
# copies of the Software, and to permit persons to whom the Software is
# furnished to do so, subject to the following conditions:
import os""": "MIT",
}


def test_usual_wordings(spark):
    rows = [(f"{i}/file", text) for i, text in enumerate(USUAL)]
    rows += [("plain", "\n".join(f"some plain line {i} of the text and its words" for i in range(500)))]
    got = {r.path: r.own for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {text: got[f"{i}/file"] for i, text in enumerate(USUAL)} == USUAL


def plain_cosine(words, template, lines, with_term, known):
    """The cosine of two texts whose terms weigh by the lines that hold them; unknown terms weigh most."""
    def vector(text):
        return {t: n * math.log((2 + lines) / (1 + with_term[t] if t in known else 1)) for t, n in Counter(text).items()}

    a, b = vector(words), vector(template)
    return sum(w * b.get(t, 0) for t, w in a.items()) / math.hypot(*a.values()) / math.hypot(*b.values())


def test_scores_are_plain_cosines(spark):
    """Invented lines against two templates."""
    templates = {"MIT": "Released under the MIT License", "Zlib": "This code uses the Zlib License terms"}
    texts = ["released under the mit license", "Code released under the MIT License today", "this uses the zlib license terms",
             "under the the the code", "nothing"]
    files = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, text string")
    known = {t for text in [*templates.values(), *licenses.license_texts().values()] for t in licenses.terms(text)}
    with_term = Counter(t for text in texts for t in set(licenses.terms(text)))
    for row in licenses.scan_licenses(files, templates, least=0.3).collect():
        words = licenses.terms(texts[int(row.path)])
        scores = {name: plain_cosine(words, licenses.terms(text), len(texts), with_term, known)
                  for name, text in templates.items() if name.lower() in words}
        assert row.own == max(scores, key=scores.get, default=None)
        assert abs(row.score - max(scores.values(), default=0)) < 1e-6


def test_unknown_licences_get_no_name_of_another():
    """Half of a licence's sentences among invented ones is not that licence."""
    full = licenses.license_texts()
    scanner = licenses.Scanner(*(licenses.Matcher(list(t.items()), 1, {}, strict) for t, strict in (({}, True), (full, False))), 0.7)
    for name in ("BSD-3-Clause", "GPL-3.0"):
        words = full[name].split()
        assert scanner.best(" ".join(words), True)[1] == name
        mixed = [w if i // 40 % 2 else f"other{i % 97}" for i, w in enumerate(words)]
        assert scanner.best(" ".join(mixed), True)[1] is None


def test_whole_licence_files(spark):
    """Full texts name their licence with and without their first lines, and their directory inherits it."""
    full = licenses.license_texts()
    rows = [(f"{name}/{part}/LICENSE", text if part == "all" else "\n".join(text.split("\n")[8:]))
            for name, text in full.items() for part in ("all", "rest") if part == "all" or len(text) > 5000]
    rows += [(f"{name}/all/src/code.py", "plain") for name in full]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.license for r in got} == {path: path.split("/")[0] for path, _ in rows}
