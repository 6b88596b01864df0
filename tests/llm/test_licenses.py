"""Licence scan on notices and ordinary lines that it has not learned from."""

from __future__ import annotations

from vulnspark.llm import licenses

SCHEMA = "doc_id long, text string"

# Notices in other words than those of the training examples.
NOTICES = {
    "MIT": ["The package is offered under the MIT License.", "You can use it under the terms of the MIT license", "# License: MIT (see LICENSE.txt)"],
    "Apache-2.0": ["The library is licensed under the Apache License, Version 2.0", "All examples are released under Apache License 2.0"],
    "GPL": ["It may be redistributed under the terms of the GNU General Public License", "The tool is covered by the GNU General Public License, version 3"],
    "BSD": ["Our driver is released under the BSD 3-Clause license", "Use of this code is governed by a BSD-style license"],
    "Creative Commons": ["Photos are licensed under CC BY-SA 4.0", "The text is under a Creative Commons Attribution license."],
    "MPL": ["All files are subject to the terms of the Mozilla Public License, v. 2.0", "The add-on is released under the Mozilla Public License 2.0"],
    "EPL": ["The plug-in is made available under the terms of the Eclipse Public License 2.0"],
    "ISC": ["The module is licensed under the ISC License", "Permission to use, copy, modify, and distribute this software for any purpose is hereby granted"],
    "Zlib": ["The game is released under the zlib License"],
    "Unlicense": ["Everything here is free and unencumbered software released into the public domain"],
    "proprietary": ["(c) 2021 Example Ltd. All rights reserved."],
}
OTHERS = [
    "The council renewed the license of the market.",
    "Her license to fly expired in May.",
    "A license was never needed under the old rules.",
    "The museum holds the copyright for the painting.",
    "Permission to enter is granted at the gate.",
    "The warranty is void if the seal is broken.",
    "They released a new version of the software on Monday.",
    "The general public may visit the garden.",
    "All seats were reserved for the guests.",
    "The lecture at MIT was about bridges.",
    "The apache web server was restarted twice.",
    "Licensed under the Boost Software License.",
    "The house was built under great pressure.",
    "Creative people share their work.",
    "The eclipse was visible from the public beach.",
    "The software was distributed on tapes.",
]


def test_unseen_notices_and_lines(spark, scratch):
    lines = [(family, text) for family, texts in NOTICES.items() for text in texts] + [(None, text) for text in OTHERS]
    table = spark.createDataFrame([(i, f"Intro\n{text}\nOutro") for i, (_, text) in enumerate(lines)], SCHEMA)
    model = licenses.LicenseModel.train(spark)
    found = {r.doc_id: r.family for r in licenses.find_licenses(table, model).collect()}
    right = sum(found.get(i) == family for i, (family, _) in enumerate(lines) if family)
    wrong = [(found[i], lines[i]) for i in found if found[i] != lines[i][0]]
    assert right >= 0.9 * sum(family is not None for family, _ in lines), [line for i, line in enumerate(lines) if line[0] and i not in found]
    assert len(wrong) <= 1, wrong

    model.save(f"{scratch}/model")
    again = licenses.find_licenses(table, licenses.LicenseModel.load(spark, f"{scratch}/model"))
    assert {r.doc_id: r.family for r in again.collect()} == found


def test_odd_rows(spark):
    rows = [(1, "Released under the MIT License.", "x", 1)] * 2 + [(1, None, None, None), (None, "", "x", 1), (2, "license " * 100_000, "x", 1)]
    table = spark.createDataFrame(rows, f"{SCHEMA}, family string, words int")
    assert [(r.doc_id, r.family) for r in licenses.find_licenses(table).collect()] == [(1, "MIT")] * 2
