"""Find the licence of every file in source trees.

Sections that speak of licences, and whole licence files, are compared with short
standard notices by the cosine of their TF-IDF vectors. A section is a line, or a
block of neighbouring lines, because notices are often wrapped. Whole licence
files are also compared with the full texts of common licences; these share most
of their words, so the match must be closer. SPDX tags are notices of a few words,
which must all agree; the "only" and "or later" forms count as the licence itself, and
a tag that names several licences or an unknown one gives none. Document frequencies are counted over
all lines and licence files of the corpus; a term that no notice uses weighs as
much as the rarest one that some notice does. A file without a notice of its own
inherits from the licence file of its nearest ancestor directory.

Edge cases: null and empty texts have no notice but may inherit; a row without a
path is left out; paths that repeat are one file, whose texts are compared one by
one and which keeps the best match;
of several licence files in one directory the best match counts, then the
smaller licence name; an empty table gives an empty result; other columns are
not used.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import stored

_FREE_SOFTWARE = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
                  "as published by the Free Software Foundation, {} of the License, or (at your option) any later version.")

#: Standard notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("GPL-3.0", _FREE_SOFTWARE.format("program", "", "either version 3")),
    ("GPL-2.0", _FREE_SOFTWARE.format("program", "", "either version 2")),
    ("LGPL-3.0", _FREE_SOFTWARE.format("library", "Lesser ", "either version 3")),
    ("LGPL-2.1", _FREE_SOFTWARE.format("library", "Lesser ", "either version 2.1")),
    ("AGPL-3.0", _FREE_SOFTWARE.format("program", "Affero ", "either version 3")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
]
#: SPDX identifiers that tags are recognised for, beside those of the notices and the full texts.
FURTHER_TAGS = ["0BSD", "AGPL-3.0", "Apache-1.1", "Artistic-2.0", "BSL-1.0", "CC-BY-3.0", "CC-BY-SA-3.0", "CDDL-1.0", "EPL-1.0", "EPL-2.0", "EUPL-1.2",
                "LGPL-2.1", "MIT-0", "MS-PL", "OFL-1.1", "PostgreSQL", "PSF-2.0", "Unlicense", "WTFPL", "Zlib"]
THRESHOLD = 0.7
#: Different licences of one family have a cosine of up to 0.98, unrelated ones of up to 0.9.
TEXT_THRESHOLD = 0.9
#: All words of a tag agree, but for rounding.
TAG_THRESHOLD = 0.9999

#: By default, a wrapped notice has at most so many lines and characters.
BLOCK_LINES = 6
BLOCK_CHARS = 1000

_SPEAKS_OF_LICENCES = r"(?i)licen[cs]e|copyright|permission is hereby granted|spdx"
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"


def _terms(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def licence_texts() -> list[tuple[str, str]]:
    """Full texts of common licences, by SPDX identifier."""
    files = sorted((resources.files("shopflow.llm") / "licence_texts").iterdir(), key=lambda file: file.name)
    return [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in files]


def licence_tags() -> list[tuple[str, str]]:
    """The SPDX tag of each known licence, in all its forms."""
    known = sorted({name for name, _ in NOTICES + licence_texts()} | set(FURTHER_TAGS))
    forms = lambda name: ("", "-only", "-or-later") if name.startswith(("GPL", "LGPL", "AGPL", "GFDL")) else ("",)
    return [(name, f"SPDX-License-Identifier: {name}{form}") for name in known for form in forms(name)]


#: A section is known by its file, the file's text, its first line and its number of lines; a whole file has 0 lines.
_SECTION = ["path", "version", "line", "lines"]


def section_terms(files: DataFrame, block_lines: int = BLOCK_LINES, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(path, version, line, lines, term, n): words of lines and blocks of lines that speak of licences, and of whole licence files."""
    spoken = files.where(F.col("text").rlike(_SPEAKS_OF_LICENCES)).select("path", F.xxhash64("text").alias("version"), "text")
    has_words = lambda line: line.rlike(r"[\p{L}\p{N}]")
    following = F.transform("all", lambda _, at: F.slice("all", at + 1, block_lines))
    starts = (spoken.select("path", "version", F.split("text", "\n").alias("all")).select("path", "version", F.posexplode(following).alias("line", "next"))
              .where(has_words(F.get("next", F.lit(0))) & F.array_join("next", "\n").rlike(_SPEAKS_OF_LICENCES)))
    ends = F.filter(F.sequence(F.lit(1), F.size("next")), lambda n: has_words(F.get("next", n - 1)))
    blocks = (starts.select("path", "version", "line", "next", F.explode(ends).alias("lines"))
              .select(*_SECTION, F.array_join(F.slice("next", 1, F.col("lines")), "\n").alias("text"))
              .where(((F.col("lines") == 1) | (F.length("text") <= block_chars)) & F.col("text").rlike(_SPEAKS_OF_LICENCES)))
    whole = spoken.where(F.col("path").rlike(_LICENCE_FILE)).select("path", "version", F.lit(0).alias("line"), F.lit(0).alias("lines"), "text")
    words = F.explode(F.split(F.lower("text"), "[^a-z0-9]+")).alias("term")
    return blocks.unionByName(whole).select(*_SECTION, words).where("term != ''").groupBy(*_SECTION, "term").agg(F.count("*").alias("n"))


def noticed(terms: DataFrame, notices: list[tuple[str, str]] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """(path, licence, similarity) of each file's best match; `terms` is a stored table of `section_terms`."""
    spark = terms.sparkSession
    known = sorted({t for _, text in notices for t in _terms(text)})
    # The notices' own vocabulary bounds what is collected here and what is broadcast below.
    counted = terms.where("lines <= 1")
    n_sections = counted.select(*_SECTION).distinct().count()
    seen = dict(counted.join(F.broadcast(spark.createDataFrame([(t,) for t in known], "term string")), "term").groupBy("term").count().collect())
    weight = {t: 1 + math.log((1 + n_sections) / (1 + seen.get(t, 0))) for t in known}
    vectors = []
    for number, (licence, text) in enumerate(notices):
        own = {t: n * weight[t] for t, n in Counter(_terms(text)).items()}
        size = math.sqrt(sum(w * w for w in own.values()))
        vectors += [(number, licence, t, w / size) for t, w in own.items()]
    weights = F.broadcast(spark.createDataFrame(list(weight.items()), "term string, weight double"))
    notice_terms = F.broadcast(spark.createDataFrame(vectors, "notice int, licence string, term string, part double"))

    weighed = terms.join(weights, "term", "left").withColumn("value", F.col("n") * F.coalesce("weight", F.lit(max(weight.values()))))
    # Every section row carries its length to the products, so one grouping gives both.
    rest = F.struct(F.lit(-1).alias("notice"), F.lit("").alias("licence"), (F.col("value") * F.col("value")).alias("sum"))
    sizes = weighed.select(*_SECTION, rest.alias("x")).select(*_SECTION, "x.*")
    products = weighed.join(notice_terms, "term").select(*_SECTION, "notice", "licence", (F.col("value") * F.col("part")).alias("sum"))
    sums = sizes.unionByName(products).groupBy(*_SECTION, "notice", "licence").agg(F.sum("sum").alias("sum"))
    size = F.sqrt(F.max(F.when(F.col("notice") == -1, F.col("sum"))))
    best = F.max(F.when(F.col("notice") >= 0, F.struct("sum", (-F.col("notice")).alias("order"), "licence")))
    per_section = sums.groupBy(*_SECTION).agg(best.alias("best"), size.alias("size"))
    matched = per_section.select("path", (F.col("best.sum") / F.col("size")).alias("similarity"), "best.licence").where(F.col("similarity") >= threshold)
    return matched.groupBy("path").agg(F.max(F.struct("similarity", "licence")).alias("top")).select("path", "top.licence", "top.similarity")


def file_licences(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, threshold: float = THRESHOLD,
                  block_lines: int = BLOCK_LINES, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(path, licence, similarity, origin, licence_dir) of every file; `origin` is own, inherited or none.

    Notices wrapped over more than `block_lines` lines or `block_chars` characters are compared in parts."""
    rows = files.where("path IS NOT NULL").select(F.col("path").cast("string"), F.col("text").cast("string"))
    terms = stored(section_terms(rows, block_lines, block_chars), "licence-terms")
    tagged = terms.where("lines = 1").join(terms.where("lines = 1 AND term = 'spdx'").select(*_SECTION), _SECTION, "left_semi")
    matches = (noticed(terms, notices, threshold)
               .unionByName(noticed(terms.where("lines = 0"), licence_texts(), TEXT_THRESHOLD))
               .unionByName(noticed(stored(tagged, "licence-tags"), licence_tags(), TAG_THRESHOLD)))
    own = stored(matches.groupBy("path").agg(F.max(F.struct("similarity", "licence")).alias("top")).select("path", "top.licence", "top.similarity"), "own-licences")
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    paths = stored(rows.select("path").distinct().join(own, "path", "left").withColumn("dir", directory), "file-paths")

    granted = (paths.where(F.col("path").rlike(_LICENCE_FILE) & F.col("licence").isNotNull())
               .groupBy("dir").agg(F.min(F.struct((-F.col("similarity")).alias("s"), "licence")).alias("top"))
               .select(F.col("dir").alias("licence_dir"), F.col("top.licence").alias("inherited")))
    # A directory's ancestors are the beginnings of its path; the longest one with a licence file is the nearest.
    steps = F.split("dir", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = stored(paths.select("dir").distinct().select("dir", F.explode(F.array_distinct(ancestors)).alias("licence_dir"))
                     .join(granted, "licence_dir").groupBy("dir")
                     .agg(F.max(F.struct(F.length("licence_dir").alias("depth"), "licence_dir", "inherited")).alias("top"))
                     .select("dir", "top.licence_dir", "top.inherited"), "inherited-licences")
    has_own = F.col("licence").isNotNull()
    return paths.join(nearest, "dir", "left").select(
        "path", F.coalesce("licence", "inherited").alias("licence"), "similarity",
        F.when(has_own, "own").when(F.col("inherited").isNotNull(), "inherited").otherwise("none").alias("origin"),
        F.when(~has_own, F.col("licence_dir")).alias("licence_dir"))
