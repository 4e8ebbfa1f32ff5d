"""Find the licence of every file of a source tree.

An SPDX line names the licence itself. The whole of a licence file, the comment that
opens any other file, and every paragraph are compared with the full licence texts
and the usual headers by TF-IDF cosine; every line is compared with short notices.
Only lines with a telling word of a notice can reach the threshold, so only these
are compared. A file without a licence of its own inherits that of the licence file
in the nearest directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices and titles by which public licences are declared in one line.
NOTICES = {
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.", "GNU Affero General Public License"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style 3-clause license.", "BSD 3-Clause License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "GPL-1.0-or-later": ["GNU General Public License"],  # any version may be chosen where none is named
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "ISC": ["ISC License"],
    "MIT": ["Released under the MIT License.", "MIT License", "The MIT License (MIT)"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"],
}
GNU = "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
GNU_ONLY = "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public License version {2} as published by the Free Software Foundation."
GNU_REST = " This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General Public License for more details. You should have received a copy of the GNU {1}General Public License along with this {0}. If not, see <https://www.gnu.org/licenses/>."
APACHE = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'
#: Titles and headers of several lines: each as one paragraph, and as a whole.
HEADERS = {
    "AGPL-3.0": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", *(form.format("program", "Affero ", 3) for form in (GNU, GNU + GNU_REST, GNU_ONLY))],
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        APACHE,
        APACHE + ' http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.',
    ],
    "GPL-2.0": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991", *(form.format("program", "", 2) for form in (GNU, GNU + GNU_REST, GNU_ONLY))],
    "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", *(form.format("program", "", 3) for form in (GNU, GNU + GNU_REST, GNU_ONLY))],
    "LGPL-2.1": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", *(form.format("library", "Lesser ", 2.1) for form in (GNU, GNU + GNU_REST, GNU_ONLY))],
    "LGPL-3.0": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", *(form.format("library", "Lesser ", 3) for form in (GNU, GNU + GNU_REST, GNU_ONLY))],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
}
THRESHOLD = 0.75
#: Digits of a score; further ones depend on the order in which its terms were added up, and would decide between equals.
DIGITS = 12
#: Words too common to single out a line, where a notice has enough others.
COMMON = {"a", "and", "by", "in", "is", "of", "the", "this", "to", "under", "use"}
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-][^/]*)?$"
#: What every full text and header speaks of.
SPEAKS = r"(?i)licen[cs]e|permission|redistribut|public domain"
SPDX = r"(?m)^[^\p{L}\p{N}\n]*SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?:[ \t()]+(?:AND|OR|WITH)[ \t(]+[\w.+-]+)*)"
#: The comment at the start of a file, and what parts paragraphs: lines without a letter or digit.
OPENING = r"\A(?:[ \t]*(?:#|//|/\*|\*|;|--|%|<!--|\"\"\"|\r?\n)[^\n]*\n?)++"
BLANKS = r"\n(?:[^\p{L}\p{N}\n]*\n)+"
SIGNS = r"[^\p{L}\p{N}]+"


def terms(text: str) -> Counter:
    return Counter(w for w in re.split(r"[\W_]+", text.lower()) if w)


def full_texts() -> dict[str, list[str]]:
    """The headers, and the licence texts that come with this package."""
    found = {name: list(texts) for name, texts in HEADERS.items()}
    for file in sorted(resources("retailflow.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        if file.name.endswith(".txt"):
            found.setdefault(file.name[:-4], []).append(file.read_text(encoding="utf-8"))
    return found


class Notices:
    """TF-IDF weights of the notices' terms; a term of no notice weighs as much as the rarest.

    A term's count weighs by its logarithm, so that a long text's most common words don't outweigh all others.
    """

    def __init__(self, notices: dict[str, str | list[str]], threshold: float):
        counts = [(name, terms(text)) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]
        spread = Counter(t for _, c in counts for t in c)
        self.other = math.log(1 + len(counts)) + 1
        self.idf = {t: math.log((1 + len(counts)) / (1 + n)) + 1 for t, n in spread.items()}
        self.weights, self.telling = [], set()
        for number, (name, count) in enumerate(counts):
            own = {t: (1 + math.log(n)) * self.idf[t] for t, n in count.items()}
            norm = math.sqrt(sum(w * w for w in own.values())) or 1.0
            self.weights += [(number, name, t, w / norm) for t, w in own.items()]
            # Without the terms left over, a line's cosine stays below the threshold.
            left = 0.0
            for t in sorted(own, key=lambda t: (t not in COMMON, len(t), t)):
                left += (own[t] / norm) ** 2
                if left >= threshold**2:
                    self.telling.add(t)


def folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def likest(parts: DataFrame, notices: Notices, threshold: float) -> DataFrame:
    """`path, license, score` of each notice that a `part` is like; `line` tells a path's parts apart.

    Parts are moved once, as text: all terms of a part are then in one task, where they are counted and compared.
    """
    spark = parts.sparkSession
    known = F.broadcast(spark.createDataFrame(list(notices.idf.items()), "term string, idf double"))
    weights = F.broadcast(spark.createDataFrame(notices.weights, "number int, license string, term string, weight double"))
    together = parts.select("path", "line", "part").repartition("path", "line")
    counted = together.select("path", "line", F.explode(F.split(F.lower("part"), SIGNS)).alias("term")).where("term <> ''").groupBy("path", "line", "term").count()
    valued = counted.join(known, "term", "left").select("path", "line", "term", ((1 + F.log("count")) * F.coalesce("idf", F.lit(notices.other))).alias("value"))
    norms = valued.groupBy("path", "line").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    products = valued.join(weights, "term").groupBy("path", "line", "number", "license").agg(F.sum(F.col("value") * F.col("weight")).alias("product"))
    return products.join(norms, ["path", "line"]).select("path", "license", F.least(F.round(F.col("product") / F.col("norm"), DIGITS), F.lit(1.0)).alias("score")).where(F.col("score") >= threshold)


def declared(files: DataFrame, notices: Notices, threshold: float) -> DataFrame:
    """`path, license, score`: what an SPDX line names, else the likest full text or header, else the likest notice."""
    whole = F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE)
    telling = rf"(?i)(?<![\p{{L}}\p{{N}}])({'|'.join(sorted(notices.telling))})(?![\p{{L}}\p{{N}}])"
    lines = F.split("text", "\n")
    short = files.where(F.col("text").rlike(telling)).select("path", F.posexplode(F.when(whole, F.concat(lines, F.array("text"))).otherwise(lines)).alias("line", "part")).where(F.col("part").rlike(telling))

    speaking = files.where(F.col("text").rlike(SPEAKS))
    block = F.when(whole, F.col("text")).otherwise(F.regexp_extract("text", OPENING, 0))
    long = speaking.select("path", F.posexplode(F.concat(F.array(block), F.split("text", BLANKS))).alias("line", "part")).where(F.col("part").rlike(SPEAKS))

    named = speaking.select("path", F.regexp_extract("text", SPDX, 1).alias("license"), F.lit(1.0).alias("score")).where("license <> ''")
    found = [named, likest(long, Notices(full_texts(), threshold), threshold), likest(short, notices, threshold)]
    ranked = [f.select("path", F.struct(F.lit(-n).alias("rank"), "score", "license").alias("found")) for n, f in enumerate(found)]
    best = ranked[0].union(ranked[1]).union(ranked[2]).groupBy("path").agg(F.max("found").alias("best"))
    return best.select("path", "best.license", "best.score")


def scan_licenses(files: DataFrame, notices: dict[str, str | list[str]] | None = None, threshold: float = THRESHOLD, path: str = "path", text: str = "text") -> DataFrame:
    """Add `license`, `license_score` and `license_from` to each file; columns of these names are replaced.

    license_from: the file that declares the licence: itself, or the licence file of
    the nearest directory at or above its own; null if there is none. Of several
    licence files in a directory the surest counts, then the first by path. A null
    text declares nothing; a file with a null path has no licence. Rows of one path
    share the surest licence found in any of them. `notices` replaces the short ones.
    """
    own = Notices(notices or NOTICES, threshold)
    given = files.select(F.col(path).alias("path"), F.col(text).alias("text")).where("path is not null")
    found = declared(given, own, threshold)

    # Licence files are told apart within the aggregate, by folders that are never null: a filter would have all files compared a second time.
    licence_file = F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE)
    surest = F.min(F.when(licence_file, F.struct((-F.col("score")).alias("unsure"), "path", "license", "score"))).alias("best")
    of_folder = found.groupBy(folder(F.coalesce("path", F.lit(""))).alias("above")).agg(surest).where("best is not null").select("above", "best.license", "best.score", "best.path")
    folders = given.select(folder(F.col("path")).alias("folder")).distinct()
    names = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, F.lit(1), n), "/"))
    nearest = folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(of_folder, "above")
    inherited = nearest.groupBy("folder").agg(F.max_by(F.struct("license", "score", "path"), F.length("above")).alias("_inherited"))

    source = files.drop("license", "license_score", "license_from")
    # The file's own columns travel as one, so that none can clash with those of the joins.
    rows = source.select(F.struct("*").alias("file"), F.col(path).alias("path"))
    declares = found.select("path", F.struct("license", "score", "path").alias("own"))
    joined = rows.join(declares, "path", "left").withColumn("folder", folder(F.col("path"))).join(inherited, "folder", "left")
    best = F.coalesce("own", "_inherited")
    return joined.select("file.*", best["license"].alias("license"), best["score"].alias("license_score"), best["path"].alias("license_from"))
