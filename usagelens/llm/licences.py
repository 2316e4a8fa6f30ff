"""Licence scans: TF-IDF similarity to licence templates, inherited along directories.

Statements are found anywhere in a text: every line that names a licensing term, alone and with
the lines around it, is compared with the notices, standard headers, titles and grants of
well-known licences. SPDX tags are taken at their word. A file without a statement of its own
takes the licence of the nearest directory above it that holds a licence file. Everything runs as
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One notice by which each licence is often declared.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without "
                    "modification, are permitted under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0, the Creative Commons Attribution 4.0 "
                 "International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0, the Creative Commons "
                    "Attribution-NonCommercial 4.0 International License.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0, the Creative Commons Attribution-ShareAlike "
                    "4.0 International License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, "
               "v. 2.0.",
    "Proprietary": "Copyright. All rights reserved. No part may be reproduced without permission.",
}

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {name} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version.")
GNU_LICENCES = {
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
}
MIT_GRANT = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software '
    'and associated documentation files (the "Software"), to deal in the Software without '
    'restriction, including without limitation the rights to use, copy, modify, merge, publish, '
    'distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the '
    'Software is furnished to do so, subject to the following conditions:')
MIT_REST = (
    'The above copyright notice and this permission notice shall be included in all copies or '
    'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY '
    'KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, '
    'FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR '
    'COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF '
    'CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE '
    'OR OTHER DEALINGS IN THE SOFTWARE.')
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: Redistributions of source code must retain the "
    "above copyright notice, this list of conditions and the following disclaimer. Redistributions "
    "in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.")
BSD_THIRD = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission.")
BSD_REST = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR '
    'IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND '
    'FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR '
    'CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL '
    'DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, '
    'DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER '
    'IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT '
    'OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.')
# Licence and text: standard headers, and the titles or whole texts of licence files.
TEMPLATES = [
    *NOTICES.items(),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use '
                   "this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", MIT_GRANT),
    ("MIT", f"{MIT_GRANT} {MIT_REST}"),
    ("BSD-2-Clause", f"{BSD_GRANT} {BSD_REST}"),
    ("BSD-3-Clause", f"{BSD_GRANT} {BSD_THIRD}"),
    ("BSD-3-Clause", f"{BSD_GRANT} {BSD_THIRD} {BSD_REST}"),
    ("BSD-3-Clause", BSD_THIRD),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
             "without fee is hereby granted."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event "
             "will the authors be held liable for any damages arising from the use of this software. "
             "Permission is granted to anyone to use this software for any purpose, including "
             "commercial applications, and to alter it and redistribute it freely, subject to the "
             "following restrictions:"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
                "If a copy of the MPL was not distributed with this file, You can obtain one at "
                "http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    *((f"CC-{code}-4.0", f"Creative Commons {name} 4.0 International Public License")
      for code, name in (("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"),
                         ("BY-SA", "Attribution-ShareAlike"))),
    *((licence, text.format(name=name, version=version))
      for licence, (name, version, _) in GNU_LICENCES.items()
      for text in (GNU_HEADER, "This work is licensed under the GNU {name}, version {version}.")),
    *((licence, f"GNU {name} Version {version}, {date}")
      for licence, (name, version, date) in GNU_LICENCES.items()),
]
LICENCES = len({licence for licence, _ in TEMPLATES})
SPDX_ID = r"\(*\w+(?:[.-]\w+)*\+?\)*"
SPDX_TAG = rf"(?i:SPDX-License-Identifier):\s*({SPDX_ID}(?:\s+(?:AND|OR|WITH)\s+{SPDX_ID})*)"
# A line without any of these is no licence statement.
TERMS = r"(?i)licen[cs]e|copyright|copyleft|redistribut|creative commons|\bcc[ -]by\b|rights reserved|permission (is|to use)"
LEAST_SIMILARITY = 0.5
WRAPPED = 200  # characters; longer lines are whole paragraphs and are not joined with others
SPANS = (3, 8, 24)  # lines that are compared together
LICENCE_FILES = r"(?i)(licen[cs]e|copying|notice)(\.[a-z]+)?$"


def terms(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def template_weights(files: DataFrame) -> DataFrame:
    """Normalised TF-IDF weight of each term of each template; some thousand rows."""
    spark = files.sparkSession
    words = (spark.createDataFrame([(i, *t) for i, t in enumerate(TEMPLATES)],
                                   "template int, licence string, notice string")
             .select("template", "licence", F.explode(terms(F.col("notice"))).alias("term"))
             .groupBy("template", "licence", "term").agg(F.count("*").alias("tf")))
    idf = words.groupBy("term").agg(
        (F.log(F.lit(LICENCES) / F.count_distinct("licence")) + 1).alias("idf"))
    weights = words.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = weights.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weights.join(norms, "template").select(
        "template", "licence", "term", "idf", (F.col("weight") / F.col("norm")).alias("weight"))


def passages(texts: DataFrame) -> DataFrame:
    """Every line that names a licensing term, alone and in spans of wrapped lines around it."""
    lines = F.filter(F.split("text", r"\r?\n|\r"), lambda x: x.rlike("[A-Za-z0-9]"))

    def around(i: Column) -> Column:
        spans = [F.array_join(F.filter(
            F.slice("lines", F.greatest(i - before, F.lit(0)) + 1, F.lit(n)),
            lambda x: F.length(x) <= WRAPPED), "\n") for n in SPANS for before in (0, n // 2, n - 1)]
        return F.array(F.get("lines", i), *spans)

    named = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("lines", i).rlike(TERMS)
                     & ~F.get("lines", i).rlike(SPDX_TAG))
    return texts.select("path", lines.alias("lines")).where(F.size("lines") > 0).select(
        "path", F.explode(F.array_distinct(F.flatten(F.transform(named, around)))).alias("line"))


def tags(texts: DataFrame) -> DataFrame:
    """The licence expression of every SPDX tag; "only" and "or later" do not count."""
    stated = F.explode(F.regexp_extract_all("text", F.lit(SPDX_TAG), F.lit(1)))
    plain = F.regexp_replace("stated", r"(?i)(-only|-or-later|\+)(?![\w.-])", "")
    usual = F.create_map(*[F.lit(x) for name in sorted({licence for licence, _ in TEMPLATES})
                           for x in (name.lower(), name)])
    return texts.select("path", stated.alias("stated")).select(
        "path", F.struct(F.coalesce(F.try_element_at(usual, F.lower(plain)), plain).alias("licence"),
                         F.lit(1.0).alias("similarity")).alias("best"))


def statements(files: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """The best-matching licence of every file (path, text) that states one: path, licence, similarity.

    Terms that no template has get the weight of the rarest ones. Ties take the alphabetically
    first licence.
    """
    templates = template_weights(files)
    texts = files.where(F.col("text").rlike(TERMS))
    lines = passages(texts)
    # Equal notices repeat in many files: each is compared once.
    words = (lines.select("line").distinct()
             .select("line", F.explode(terms(F.col("line"))).alias("term"))
             .groupBy("line", "term").agg(F.count("*").alias("tf")))
    known = F.broadcast(templates.select("term", "idf").distinct())  # the templates' own terms
    rarest = F.log(F.lit(LICENCES)) + 1
    weighted = words.join(known, "term", "left").select(
        "line", "term", (F.col("tf") * F.coalesce("idf", rarest)).alias("w"))
    norms = weighted.groupBy("line").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    best = (weighted.join(F.broadcast(templates.drop("idf")), "term")
            .groupBy("line", "template", "licence").agg(F.sum(F.col("w") * F.col("weight")).alias("dot"))
            .join(norms, "line")
            .select("line", "licence", (F.col("dot") / F.col("norm")).alias("similarity"))
            .where(F.col("similarity") >= least)
            .groupBy("line").agg(first_by_similarity()))
    return (lines.join(best, "line").select("path", "best").union(tags(texts)).select("path", "best.*")
            .groupBy("path").agg(first_by_similarity()).select("path", "best.*"))


def first_by_similarity() -> Column:
    """The licence of highest similarity, then the alphabetically first, as ``best``."""
    return F.min_by(F.struct("licence", "similarity"),
                    F.struct(-F.round("similarity", 9), F.col("licence"))).alias("best")


def scan(files: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """The licence of every file of ``files`` (path, text).

    Returns ``path``, ``licence``, ``similarity`` and ``stated_in``: the file itself, or the
    licence file in the nearest directory above it; all NULL where neither states a licence. A
    NULL text states nothing; a NULL path stays and inherits nothing. A path that occurs several
    times has one result per row. Several licence files of a directory: the best match counts.
    """
    rows = files.select(F.col("path").cast("string").alias("path"),
                        F.col("text").cast("string").alias("text"))
    own = statements(rows, least)
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    from_files = (own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILES))
                  .groupBy(folder.alias("folder")).agg(F.min_by(
                      F.struct("licence", "similarity", F.col("path").alias("stated_in")),
                      F.struct(-F.round("similarity", 9), F.col("licence"), F.col("path")))
                      .alias("inherited")))
    # Each directory, not each file, looks for the nearest one above it.
    folders = rows.where("path IS NOT NULL").select(folder.alias("of")).distinct()
    parts = F.split("of", "/")
    above = folders.select("of", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)),
        lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/")
                           .alias("folder")))).alias("up")).select("of", "up.*").distinct()
    nearest = (above.join(from_files, "folder")
               .groupBy("of").agg(F.max_by("inherited", "depth").alias("inherited")))
    stated = own.select("path", F.struct("licence", "similarity", F.col("path").alias("stated_in"))
                        .alias("own"))
    return (rows.select("path", folder.alias("of")).join(stated, "path", "left")
            .join(nearest, "of", "left")
            .select("path", F.coalesce("own", "inherited").alias("found"))
            .select("path", "found.*"))
