"""Licences of files: their own statements first, else those of the nearest directory above.

Every text that shares a telling phrase with a licence is compared with full
licence texts, usual header notices and one-line statements by the cosine of
sparse TF-IDF vectors: as a whole, by its comment blocks and paragraphs (lines
joined, so wrapping doesn't matter), and line by line.  A file without a
statement of its own takes the licence of the nearest ancestor directory that
holds a licence file.  Everything is DataFrame operations.

The full texts are in the folder ``licence_texts``.  Those of AGPL-3.0,
CC-BY-4.0 and CC-BY-NC-4.0 are put together from their sister licences for
comparison; they are not the official wording.
"""

from __future__ import annotations

from importlib.resources import files as package_files
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.store import save

# One-line statements of common licences.
STATEMENTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Proprietary", "All rights reserved."),
    # Notices that leave the terms to a licence file.
    ("MIT", "Licensed under the MIT License. See LICENSE file in the project root for full license information."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("Apache-2.0", "Use of this source code is governed by the Apache 2.0 license that can be found in the LICENSE file."),
]
# Identifiers that a standard line names, for licences whose identifier has other forms; the rest are named as here.
IDENTIFIERS = {name: [name, f"{name}-only", f"{name}-or-later", f"{name}+"] for name in ("GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "GFDL-1.2", "GFDL-1.3")}
# Notices at the head of source files, as their licences word them.
MPL = ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
       "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.")
APACHE = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
          "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
          'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
          "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
          "governing permissions and limitations under the License.")
GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} General Public License as "
       "published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.",
       "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
       "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} General Public License for more details. You should have "
       "received a copy of the GNU {0} General Public License along with this program. If not, see <https://www.gnu.org/licenses/>.")
GNU_LICENCES = [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser", "2.1"), ("LGPL-3.0", "Lesser", "3"), ("AGPL-3.0", "Affero", "3")]
HEADERS = [("MPL-2.0", MPL), ("Apache-2.0", APACHE[0]), ("Apache-2.0", " ".join(APACHE))]
HEADERS += [(name, text.format(kind, version)) for name, kind, version in GNU_LICENCES for text in (GNU[0], " ".join(GNU))]

# Phrases that point to a licence; a passage without any is not compared.
TELLING = r"(?i)\b(licen[sc]ed?|rights\W+reserved|redistributions?|hereby\W+granted|public\W+domain)\b"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)[^/]*$"


def templates() -> list[tuple[str, str]]:
    """Licence and text of everything that passages are compared with."""
    texts = [f for f in package_files("starloom.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    names = sorted({f.name.removesuffix(".txt") for f in texts})
    identifiers = [(name, f"SPDX-License-Identifier: {x}") for name in names for x in IDENTIFIERS.get(name, [name])]
    return [*STATEMENTS, *identifiers, *HEADERS, *[(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in sorted(texts, key=lambda f: f.name)]]


def terms(text: Column) -> Column:
    """Lower-case words and numbers; comment marks and line breaks only separate them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.+-]+|[.](?=\s|$)"), lambda w: F.translate(w, ".+-", "") != "")


def passages(text: Column) -> Column:
    """What is compared: (joined, passage) of the text, its comment blocks and paragraphs, and its single lines."""
    blocks = F.concat(F.array(text), F.regexp_extract_all(text, F.lit(r"(?s)(/\*.*?\*/)"), F.lit(1)), F.split(text, r"\n[^\p{L}\p{N}]*\n"))
    several = F.filter(F.array_distinct(blocks), lambda p: p.contains("\n") & p.rlike(TELLING))
    lines = F.filter(F.split(text, r"\r?\n"), lambda p: p.rlike(TELLING))
    pair = lambda joined: lambda p: F.struct(F.lit(joined).alias("joined"), p.alias("passage"))
    return F.concat(F.transform(several, pair(True)), F.transform(lines, pair(False)))


def _weights(found: DataFrame, key: list[str], rarity: DataFrame, n_templates: int) -> DataFrame:
    """TF-IDF vectors: ``key``, ``term`` and ``weight``; terms that no template has count as the rarest."""
    counts = found.select(*key, F.explode(terms(F.col("passage"))).alias("term")).groupBy(*key, "term").agg(F.count(F.lit(1)).alias("n"))
    idf = F.coalesce("idf", F.lit(log(1 + n_templates)))
    return counts.join(F.broadcast(rarity), "term", "left").withColumn("weight", (1 + F.log("n")) * idf)


def statements(found: DataFrame, key: str, threshold: float) -> DataFrame:
    """``key``, ``licence`` and ``cosine`` of the best statement in each file that has one.

    ``found`` holds the files' ``passages``.  Of joined passages, the one
    that shares most with its licence wins, so a full text beats a phrase in
    it; without any, the closest line does, the earliest among equals.
    """
    known = templates()
    given = found.sparkSession.createDataFrame([(i, name, text) for i, (name, text) in enumerate(known)], "template int, licence string, passage string")
    words = given.select("template", F.explode(F.array_distinct(terms(F.col("passage")))).alias("term"))
    rarity = save(words.groupBy("term").agg(F.log((1.0 + len(known)) / F.count("template")).alias("idf")), "licence-terms")
    vectors = _weights(given, ["template", "licence"], rarity, len(known))
    sizes = vectors.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("size"))
    vectors = save(vectors.join(sizes, "template").select("licence", "template", "term", (F.col("weight") / F.col("size")).alias("unit")), "licence-vectors")
    each = found.where(F.size("passages") > 0).select(key, F.posexplode("passages").alias("at", "p")).select(key, "at", "p.*")
    own = [key, "at", "joined"]
    weighed = _weights(each, own, rarity, len(known))
    norms = weighed.groupBy(*own).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    dots = weighed.join(F.broadcast(vectors), "term").groupBy(*own, "licence", "template").agg(F.sum(F.col("weight") * F.col("unit")).alias("dot"))
    close = dots.join(norms, own).withColumn("cosine", F.col("dot") / F.col("norm")).where(F.col("cosine") >= threshold)
    rank = F.struct("joined", F.round(F.when(F.col("joined"), F.col("dot")).otherwise(F.col("cosine")), 9).alias("close"), (-F.col("at")).alias("at"), "licence", "cosine")
    return close.groupBy(key).agg(F.max(rank).alias("best")).select(key, "best.licence", "best.cosine")


def scan(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text", threshold: float = 0.6) -> DataFrame:
    """``id_col``, ``path``, ``licence``, ``cosine`` and ``inherited_from`` of every file.

    A file's own statement wins, the earliest line among equals.  Otherwise
    the licence file in its directory, or the nearest one above, decides, and
    ``inherited_from`` names that directory ('' is the root).  Files without
    either, and null texts or paths without a statement, have nulls.  Ids
    may be null or repeated; an empty table stays empty.
    """
    found = F.when(F.col(text_col).rlike(TELLING), passages(F.col(text_col))).alias("passages")
    keyed = save(files.select(F.monotonically_increasing_id().alias("_key"), id_col, F.col(path_col).alias("path"), found), "licence-passages")
    own = save(statements(keyed, "_key", threshold), "licence-statements")
    named = keyed.drop("passages").join(own, "_key", "left")
    folder = F.regexp_replace(F.coalesce("path", F.lit("")), "/?[^/]*$", "")
    licensed = (named.where(F.col("path").rlike(LICENCE_FILE) & F.col("licence").isNotNull())
                .groupBy(folder.alias("folder")).agg(F.min(F.struct("path", "licence")).alias("file")).select("folder", F.col("file.licence").alias("given")))
    # Directories are few next to files, so ancestors are looked up once per directory.
    folders = named.where("licence IS NULL AND path IS NOT NULL").select(folder.alias("start")).distinct()
    parts = F.split("start", "/")
    above = F.when(F.col("start") == "", F.array(F.lit(""))).otherwise(
        F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))))
    nearest = (folders.select("start", F.explode(above).alias("folder")).join(licensed, "folder")
               .groupBy("start").agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "given")).alias("up"))
               .select("start", F.col("up.folder").alias("inherited_from"), F.col("up.given").alias("given")))
    missing = F.col("licence").isNull() & F.col("path").isNotNull()
    joined = named.withColumn("start", F.when(missing, folder)).join(nearest, "start", "left")
    return joined.select(id_col, "path", F.coalesce("licence", "given").alias("licence"), "cosine", "inherited_from")
