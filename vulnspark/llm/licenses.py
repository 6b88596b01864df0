"""Find licence notices in texts, with Spark's own functions only.

A paragraph is a line of a text.  Its features are runs of two or three words
around a word that licences use (``ANCHORS``).  A logistic regression with a
sparse penalty, trained on the notices below, names the licence family or
``unknown``.  It learns from common notices, from every licence name in the usual
forms of words, and from ordinary lines and other licences with similar words.
The probability that a paragraph needs is calibrated on a third of these
examples that the regression has not seen: it is the lowest one at which no
unknown example is accepted.  A named paragraph counts only if it also shares
enough word pairs with a notice of that family.

A paragraph that shares no word pair around an anchor with any notice has none
of the features that the regression knows, and is unknown by definition, so
such lines are dropped before anything else is computed.  Between the words of
a pair any other characters may stand.

Null and empty texts have no notices, repeated rows have the same ones each,
other columns are ignored, and an empty table gives an empty one.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
LEAST_PROBABILITY = 0.5
LEAST_SHARED = 0.5
"""Share of the shorter text's word pairs that a notice and a paragraph must have in common."""

#: Common notices of each licence family, and lines with similar words that are none.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License. See LICENSE in the project root for license information.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "SPDX-License-Identifier: MIT",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GNU GPL version 2 or later.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: GPL-2.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Licensed under the BSD license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "Creative Commons": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Released under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License 2.0.",
        "Licensed under MPL 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License 2.0.",
        "Licensed under EPL 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
        "Licensed under the zlib License.",
        "SPDX-License-Identifier: Zlib",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Licensed under the Unlicense.",
        "SPDX-License-Identifier: Unlicense",
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright 2020 the authors. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher. All rights reserved.",
        "SPDX-License-Identifier: LicenseRef-Proprietary",
    ],
    UNKNOWN: [
        "A driving license is needed to rent a car.",
        "The restaurant lost its license last year.",
        "She was licensed to practise medicine in two states.",
        "The copyright debate went on for years.",
        "He asked for permission to leave early.",
        "The warranty covers parts and labour for two years.",
        "The apache helicopter flew over the field.",
        "The general public was not admitted.",
        "Students at MIT built a solar car.",
        "Seats are reserved for members.",
        "The license plate was hard to read.",
        "Permission was granted by the town council.",
        "The software runs on most machines.",
        "Fishing without a license is not allowed in this area.",
        "The creative director left the agency.",
        "Human rights were reserved for the last chapter.",
        "The new version of the license fee law was debated.",
        "A gnu is a large antelope.",
        "SPDX-License-Identifier: BSL-1.0",
        "SPDX-License-Identifier: Artistic-2.0",
        "SPDX-License-Identifier: PostgreSQL",
    ],
}

#: How notices are worded, and the names of licences in them.  Names under ``unknown`` belong to no family here.
WORDINGS = [
    "Released under {}.",
    "Licensed under {}.",
    "Distributed under {}. See the file LICENSE.",
    "This project is licensed under the terms of {}.",
    "This file is licensed under {}.",
    "This software is available under {}.",
    "The code is published under {}.",
    "License: {}",
]
NAMES = {
    "MIT": ["the MIT License", "the MIT license", "MIT"],
    "Apache-2.0": ["the Apache License 2.0", "the Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "GPL": ["the GNU General Public License v3", "the GNU GPL", "GPL version 2", "the GNU Affero General Public License", "LGPL 2.1"],
    "BSD": ["the BSD 3-Clause License", "the BSD 2-Clause License", "the BSD license", "a BSD-style license"],
    "Creative Commons": ["CC BY 4.0", "CC BY-SA 4.0", "CC0 1.0", "a Creative Commons Attribution License"],
    "MPL": ["the Mozilla Public License 2.0", "MPL 2.0"],
    "EPL": ["the Eclipse Public License 2.0", "EPL 2.0"],
    "ISC": ["the ISC License", "the ISC license"],
    "Zlib": ["the zlib License", "the zlib/libpng license"],
    "Unlicense": ["the Unlicense"],
    "proprietary": ["a proprietary license. All rights reserved"],
    UNKNOWN: ["the Artistic License 2.0", "the Boost Software License", "the PostgreSQL License", "a new name", "the old law", "great pressure", "the bridge"],
}

#: Ordinary lines about things whose names hold words of licences.
SENTENCES = [
    "The {} was discussed at length.",
    "She wrote a long letter about the {}.",
    "Nobody had asked for the {}.",
    "He found the {} in an old box.",
    "Most people never notice the {}.",
    "This {} costs more than last year.",
]
THINGS = [
    "driving license", "fishing license", "license plate", "license fee", "copyright law", "copyright debate", "permission slip",
    "written permission", "warranty period", "apache helicopter", "apache tribe", "gnu herd", "general public", "public library",
    "creative director", "software update", "free software movement", "reserved seat", "redistribution of wealth", "mit campus",
    "bsd conference", "eclipse of the sun", "public domain of the village", "software company", "liquor license",
]


def examples() -> list[tuple[str, str]]:
    """Family and text of everything that the regression learns from."""
    noted = [(family, text) for family, texts in NOTICES.items() for text in texts]
    named = [(family, wording.format(name)) for family, names in NAMES.items() for name in names for wording in WORDINGS]
    return noted + named + [(UNKNOWN, sentence.format(thing)) for thing in THINGS for sentence in SENTENCES]

ANCHORS = ("licen[sc]", "copyright", "permission", "warrant", "reserved", "redistribut", "gnu", "[al]?gpl", "apache", "bsd", "creative", "software", "mit(?![a-z0-9])", "cc0?(?![a-z0-9])", "unlicen[sc]", "[me]pl(?![a-z0-9])")
"""How the words begin that mark a line as a possible notice."""

_CUE = r"(?i)(?<![a-z0-9])(?:" + "|".join(ANCHORS) + ")"


def known_pairs() -> str:
    """A pattern for the word pairs around an anchor in all notices, whatever stands between the words."""
    texts = [re.findall("[a-z0-9]+", text.lower()) for family, text in examples() if family != UNKNOWN]
    pairs = {pair for words in texts for pair in zip(words, words[1:]) if re.search(_CUE, " ".join(pair))}
    follow = {first: "|".join(sorted(b for a, b in pairs if a == first)) for first, _ in pairs}
    return r"(?i)(?<![a-z0-9])(?:" + "|".join(f"{first}[^a-z0-9]+(?:{follow[first]})" for first in sorted(follow)) + ")(?![a-z0-9])"


def words_of(paragraph: Column) -> Column:
    return F.filter(F.split(F.lower(paragraph), r"[^a-z0-9]+"), lambda word: word != "")


def runs(words: Column, length: int) -> Column:
    """All runs of some words in order, each as one string."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
    return F.when(
        F.size(words) >= length, F.transform(starts, lambda i: F.concat_ws(" ", F.slice(words, i, length)))
    ).otherwise(F.array().cast("array<string>"))


def features(words: Column) -> Column:
    """Runs of two and three words that hold an anchor."""
    return F.filter(F.concat(runs(words, 2), runs(words, 3)), lambda run: run.rlike(_CUE))


FAMILIES = sorted(NOTICES, key=lambda family: family != UNKNOWN)


class LicenseModel:
    """The trained regression with its calibrated bound."""

    families = FAMILIES

    def __init__(self, vocabulary: CountVectorizerModel, regression: LogisticRegressionModel, bound: float) -> None:
        self.vocabulary, self.regression, self.bound = vocabulary, regression, bound

    @classmethod
    def train(cls, spark: SparkSession) -> LicenseModel:
        rows = [(FAMILIES.index(family), text, i) for i, (family, text) in enumerate(examples())]
        notices = spark.createDataFrame(rows, "label int, text string, i int").coalesce(1)
        learnt = notices.withColumn("features_in", features(words_of(F.col("text")))).cache()
        vocabulary = CountVectorizer(inputCol="features_in", outputCol="counts", binary=True).fit(learnt)
        counted = vocabulary.transform(learnt)
        learner = LogisticRegression(featuresCol="counts", family="multinomial", regParam=0.0005, elasticNetParam=0.5, maxIter=60)
        unseen = learner.fit(counted.where("i % 3 > 0")).transform(counted.where("label = 0 and i % 3 = 0"))
        highest = F.max(F.array_max(F.slice(vector_to_array("probability"), 2, len(FAMILIES) - 1)))
        bound = max(LEAST_PROBABILITY, unseen.agg(highest).first()[0])
        regression = learner.fit(counted)
        learnt.unpersist()
        return cls(vocabulary, regression, bound)

    def save(self, folder: str) -> None:
        """Store the model in a new folder, from which ``load`` reads it."""
        self.vocabulary.save(f"{folder}/vocabulary")
        self.regression.save(f"{folder}/regression")
        spark = SparkSession.active()
        spark.createDataFrame([(self.bound,)], "bound double").coalesce(1).write.parquet(f"{folder}/bound")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LicenseModel:
        vocabulary = CountVectorizerModel.load(f"{folder}/vocabulary")
        return cls(vocabulary, LogisticRegressionModel.load(f"{folder}/regression"), spark.read.parquet(f"{folder}/bound").first()[0])

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """Add family and probability to rows with ``words``."""
        counted = self.vocabulary.transform(paragraphs.withColumn("features_in", features(F.col("words"))))
        scored = self.regression.transform(counted).withColumn("each", vector_to_array("probability"))
        best = F.array_max(F.slice("each", 2, len(self.families) - 1))
        names = F.array(*map(F.lit, self.families))
        family = F.when(best > self.bound, F.get(names, F.array_position("each", best).cast("int") - 1)).otherwise(UNKNOWN)
        return scored.select(*paragraphs.columns, family.alias("family"), best.alias("probability"))


def closeness(words: Column, family: Column) -> Column:
    """The largest share of word pairs that a paragraph has in common with a notice of its family."""
    own = F.array_distinct(runs(words, 2))
    best = F.lit(0.0)
    for name, texts in NOTICES.items():
        pairs = [F.array_distinct(runs(words_of(F.lit(text)), 2)) for text in texts]
        shares = [F.size(F.array_intersect(own, p)) / F.greatest(F.least(F.size(own), F.size(p)), F.lit(1)) for p in pairs]
        best = F.when(family == name, F.greatest(*shares)).otherwise(best)
    return best


def find_licenses(documents: DataFrame, model: LicenseModel | None = None) -> DataFrame:
    """doc_id, paragraph (line number from 0), family, probability, closeness and text of every notice.

    Without a stored model one is trained first.
    """
    model = model or LicenseModel.train(documents.sparkSession)
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("paragraph"), line.alias("notice")))
    pairs = known_pairs()
    possible = F.filter(lines, lambda x: x["notice"].rlike(_CUE) & x["notice"].rlike(pairs))
    told = documents.where(F.col("text").rlike(_CUE)).select("doc_id", F.explode(possible).alias("line"))
    paragraphs = told.select("doc_id", "line.*").withColumn("words", words_of(F.col("notice")))
    named = model.classify(paragraphs).where(F.col("family") != UNKNOWN)
    confirmed = named.withColumn("closeness", closeness(F.col("words"), F.col("family"))).where(F.col("closeness") >= LEAST_SHARED)
    return confirmed.select("doc_id", "paragraph", "family", "probability", "closeness", "notice")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in the table ``documents`` of a folder."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
