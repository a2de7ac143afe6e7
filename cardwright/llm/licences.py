"""Find the licence of every file of a source tree, from its own text or from the nearest licence file above it.

Lines and paragraphs that speak of licensing are compared with known licence notices by the cosine of their TF-IDF
vectors. A file without a notice takes the licence of the closest directory, going up, that has a licence file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.llm.saved import new_folder, saved

#: Notices by which files usually declare common licences.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, the Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0, the Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0, the Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("proprietary", "All rights reserved."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
#: A passage has one of these, or the first words of a template without them, or it can't be a notice.
SIGNALS = r"(?i)licen[cs]e|redistribut|public domain|permission is|free software"
LICENCE_FILES = r"(?i)(?:^|/)(?:licen[cs]es?|copying|unlicense)(?:[-._][^/]*)?$"


def notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(NOTICES), "licence string, notice string")


def scan_licences(files: DataFrame, templates: DataFrame | None = None, least_cosine: float = 0.6) -> DataFrame:
    """(path, licence, cosine, origin) for every row of ``files`` (path, text).

    origin is ``own`` if the file has a notice, ``inherited`` if the licence comes from a licence file in the same or the
    nearest higher directory, else null, with a null licence. ``templates`` (licence, notice) is a table of a few
    hundred rows at most. Of equally similar notices the first licence by name counts. Null and empty texts have no notice. A
    null path inherits nothing. Word weights come from all distinct passages, so copies of a notice count once.
    """
    templates = notices(files.sparkSession) if templates is None else templates
    signals = _signals(templates)
    pieces = F.concat(F.split("text", "\n"), F.split("text", r"\n\s*\n"))
    passages = saved(files.where(F.col("text").rlike(signals))
                     .select("path", F.explode(F.array_distinct(F.filter(pieces, lambda p: p.rlike(signals)))).alias("passage"))
                     .select("path", "passage", F.sha2("passage", 256).alias("key")), new_folder(files, "notices"))
    best = _best_notices(passages.groupBy("key").agg(F.min("passage").alias("passage")), templates) \
        .where(F.col("cosine") >= least_cosine)
    own = passages.join(best, "key").groupBy("path") \
        .agg(F.min(F.struct((-F.col("cosine")).alias("distance"), "licence")).alias("best")) \
        .select("path", (-F.col("best.distance")).alias("cosine"), "best.licence")

    directory = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    granted = own.where(F.col("path").rlike(LICENCE_FILES)) \
        .groupBy(directory.alias("above")).agg(F.min_by("licence", F.struct(-F.col("cosine"), "licence")).alias("inherited"))
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above")))
    nearest = files.where("path is not null").select(directory.alias("directory")).distinct() \
        .select("directory", F.explode(above).alias("step")).select("directory", "step.*") \
        .join(granted, "above").groupBy("directory").agg(F.max_by("inherited", "depth").alias("inherited"))
    return files.select("path", directory.alias("directory")) \
        .join(own, "path", "left").join(nearest, "directory", "left") \
        .select("path", F.coalesce("licence", "inherited").alias("licence"), "cosine",
                F.when(F.col("licence").isNotNull(), "own").when(F.col("inherited").isNotNull(), "inherited").alias("origin"))


def _signals(templates: DataFrame) -> str:
    rest = templates.where(~F.col("notice").rlike(SIGNALS)).select("notice").distinct().orderBy("notice").collect()  # a few hundred at most
    openings = [re.findall(r"\w+", row.notice)[:3] for row in rest]
    return "|".join([SIGNALS, *(r"\b" + r"\W+".join(words) + r"\b" for words in openings if words)])


def _best_notices(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """(key, licence, cosine) of the notice most like each distinct passage (key, passage)."""
    terms = _terms(passages, "key", "passage")
    known = _terms(templates.withColumn("template", F.struct("licence", "notice")), "template", "notice")
    total = passages.count()
    rarity = terms.groupBy("word").agg(F.count("*").alias("holders"))

    def weighted(words: DataFrame) -> DataFrame:
        share = (1 + total) / (1 + F.coalesce("holders", F.lit(0)))
        return words.join(rarity, "word", "left").withColumn("weight", F.col("times") * (1 + F.log(share)))

    own, theirs = weighted(terms), weighted(known)
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length")
    lengths = own.groupBy("key").agg(length)
    their_lengths = theirs.groupBy("template").agg(length.alias("their_length"))
    # Templates have a few thousand words at most.
    shared = own.join(F.broadcast(theirs.select("template", "word", F.col("weight").alias("their_weight"))), "word") \
        .groupBy("key", "template").agg(F.sum(F.col("weight") * F.col("their_weight")).alias("product"))
    return shared.join(F.broadcast(their_lengths), "template").join(lengths, "key") \
        .withColumn("cosine", F.round(F.col("product") / F.col("length") / F.col("their_length"), 9)) \
        .groupBy("key").agg(F.min(F.struct(-F.col("cosine"), "template.licence", "cosine")).alias("best")) \
        .select("key", "best.licence", "best.cosine")


def _terms(texts: DataFrame, key: str, text: str) -> DataFrame:
    """(key, word, times): lower-case words and version numbers of each text."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:\.[0-9]+)*"), F.lit(0))
    return texts.select(key, F.explode(words).alias("word")).groupBy(key, "word").agg(F.count("*").alias("times"))
