"""Licences of files, from their notices, their licence files and the folders above them.

The comment at the head of a file, its paragraphs and lines that speak of
licensing, and whole licence files are compared with the wording of known
licences by the cosine of their TF-IDF vectors. Files without a notice of
their own take the licence of the nearest folder above them that holds a
licence file.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.llm.storage import stored

#: Licences by SPDX identifier, with the names that notices give them.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "ISC": ["ISC License"],
    "Unlicense": ["Unlicense"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"],
}
GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
GNU_VERSIONS = ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
NAMES |= {
    f"CC-{kind}-{version}": [f"CC {kind} {version}", f"Creative Commons {name} {version} International License"]
    for kind, name in CREATIVE_COMMONS.items() for version in ("3.0", "4.0")
}
NAMES |= {name: [f"{GNU[name.split('-')[0]]}, version {name.split('-')[1].removesuffix('.0')}"] for name in GNU_VERSIONS}

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
#: Longer wordings: the notices for file headers and the grants of short licences.
WORDINGS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "BSD-2-Clause": [BSD_CONDITIONS],
    "BSD-3-Clause": [
        f"{BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission",
    ],
}
WORDINGS |= {
    name: [
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {GNU[name.split('-')[0]]} "
        f"as published by the Free Software Foundation, either version {name.split('-')[1].removesuffix('.0')} of the License, or any later version"
    ]
    for name in GNU_VERSIONS
}
CUE = r"(?i)licen[sc]|copyright|spdx|permission|redistribut|public domain"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)"
COMMENT = r"^\s*(#|//|/?\*|--|;|%|<!--|$)"
LIKE = 0.6
TERM = r"[a-z]+|[0-9]+"


def template_terms() -> list[tuple[str, int, str, int]]:
    """``license, template, term, n`` of every known wording."""
    notices = ["SPDX-License-Identifier: {0}", "{1}", "Licensed under the {1}", "Released under the {1}", "This work is licensed under the {1}"]
    texts = [(name, notice.format(name, title)) for name, titles in NAMES.items() for title in titles for notice in notices]
    texts += [(name, text) for name, some in WORDINGS.items() for text in some]
    return [
        (name, number, term, n)
        for number, (name, text) in enumerate(dict.fromkeys(texts))
        for term, n in Counter(re.findall(TERM, text.lower())).items()
    ]


def notice_passages(files: DataFrame) -> DataFrame:
    """``file, words``: the passages of each file that may state its licence, as their terms in order."""
    lines = F.split("text", "\n")
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(COMMENT)), True)
    header = F.array_join(F.when(code == 0, lines).otherwise(F.slice(lines, 1, F.greatest(code - 1, F.lit(0)).cast("int"))), "\n")
    paragraphs = F.split("text", r"\n[^A-Za-z0-9\n]*\n")
    whole = F.when(F.col("name").rlike(LICENSE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    cued = F.filter(F.concat(F.array(header), paragraphs, lines), lambda passage: passage.rlike(CUE))
    passages = files.where(F.col("text").rlike(CUE) | F.col("name").rlike(LICENSE_FILE)).select(
        "file", F.explode(F.array_distinct(F.concat(cued, whole))).alias("passage")
    )
    words = F.array_join(F.regexp_extract_all(F.lower("passage"), F.lit(TERM), 0), " ")
    return passages.select("file", words.alias("words")).where("words <> ''")


def noticed_licenses(files: DataFrame) -> DataFrame:
    """``file, license, score``: the most similar wording of each file that has a notice like one.

    Each passage is compared once, however many files hold it. Terms weigh less
    the more passages of all files have them. Passages whose terms are mostly
    foreign to all wordings can't reach the least cosine and are left out early.
    """
    spark = files.sparkSession
    passages = stored(notice_passages(files).withColumn("key", F.sha2("words", 256)), "notice-passages")
    total = passages.count()
    texts = passages.groupBy("key").agg(F.first("words").alias("words"), F.count("*").alias("files"))
    texts = stored(texts.withColumn("passage", F.monotonically_increasing_id()), "notice-texts")
    terms = texts.select("passage", "files", F.explode(F.split("words", " ")).alias("term"))
    terms = terms.groupBy("passage", "files", "term").agg(F.count("*").alias("n"))

    def idf(found: Column) -> Column:
        return F.log(F.lit(1.0 + total) / (1 + found)) + 1

    rarity = stored(terms.groupBy("term").agg(idf(F.sum("files")).alias("idf")), "notice-rarity")
    weight = F.col("n") * F.coalesce("idf", idf(F.lit(0)))
    templates = spark.createDataFrame(template_terms(), "license string, template int, term string, n int")
    length = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    templates = templates.join(rarity, "term", "left").select("license", "template", "term", (weight / length).alias("weight"))

    known = F.broadcast(templates.select("term").distinct().withColumn("known", F.lit(True)))
    weighed = terms.join(rarity, "term").join(known, "term", "left").select("passage", "term", "known", weight.alias("value"))
    square = F.col("value") * F.col("value")
    vectors = weighed.groupBy("passage").agg(
        F.sqrt(F.sum(square)).alias("norm"), F.sqrt(F.sum(F.when(F.col("known"), square))).alias("shared"),
        F.collect_list(F.when(F.col("known"), F.struct("term", "value"))).alias("terms"),
    ).where(F.col("shared") >= 0.99 * LIKE * F.col("norm"))
    products = vectors.select("passage", "norm", F.inline("terms")).join(F.broadcast(templates), "term")
    products = products.groupBy("passage", "license", "template").agg(
        (F.sum(F.col("value") * F.col("weight")) / F.first("norm")).alias("score")
    )
    likest = products.where(F.col("score") >= LIKE).groupBy("passage").agg(F.max(F.struct("score", "license")).alias("best"))
    likest = texts.select("key", "passage").join(likest, "passage")
    best = passages.select("file", "key").join(likest, "key").groupBy("file").agg(F.max("best").alias("best"))
    return best.select("file", "best.license", "best.score")


def licensed_files(files: DataFrame) -> DataFrame:
    """The licence of every file and where it comes from.

    Reads ``path`` (parts separated by slashes) and ``text``; other columns are
    ignored. Returns one row for each input row: ``path, license, score, origin,
    license_path``. The origin is ``notice`` (the file's own wording) or
    ``folder`` (the licence file of the nearest folder above; of several there
    the most similar, then the first by path). Without either, or without a
    path, the licence is null. Whole texts are searched; a null text has no notice.
    """
    rows = files.select("path", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("name", F.coalesce(F.substring_index("path", "/", -1), F.lit("")))
    folder = F.when(F.instr("path", "/") > 0, F.regexp_extract("path", "^(.*)/[^/]*$", 1)).otherwise("")
    rows = rows.withColumn("folder", F.when(F.col("path").isNotNull(), folder))
    found = noticed_licenses(rows.withColumn("file", F.struct("path", F.xxhash64("text").alias("hash"))))
    names = rows.select("path", "name", "folder", F.struct("path", F.xxhash64("text").alias("hash")).alias("file"))
    own = stored(names.join(found, "file", "left").drop("file"), "noticed-licenses")

    # Licence files by folder, one each; then each folder's own ancestors, nearest first.
    holders = own.where(F.col("license").isNotNull() & F.col("name").rlike(LICENSE_FILE)).groupBy("folder").agg(
        F.min(F.struct((-F.col("score")).alias("rank"), "path", "license")).alias("file")
    )
    folders = own.where("folder is not null and license is null").select("folder").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    above = folders.select("folder", F.posexplode(above).alias("depth", "ancestor"))
    nearest = above.join(holders.withColumnRenamed("folder", "ancestor"), "ancestor").groupBy("folder").agg(
        F.max(F.struct("depth", "file")).alias("nearest")
    )
    nearest = nearest.select("folder", F.col("nearest.file").alias("from"))
    by_folder = F.col("license").isNull() & F.col("from").isNotNull()
    return own.join(nearest, "folder", "left").select(
        "path",
        F.coalesce("license", "from.license").alias("license"),
        F.coalesce("score", -F.col("from.rank")).alias("score"),
        F.when(by_folder, "folder").when(F.col("license").isNotNull(), "notice").alias("origin"),
        F.when(by_folder, F.col("from.path")).when(F.col("license").isNotNull(), F.col("path")).alias("license_path"),
    )
