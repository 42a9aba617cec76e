"""Licence notices in texts: named phrases and near-verbatim notices.

Notices are found by an exact set-similarity join. Texts are cut into
overlapping blocks of words, and a block matches a template that has at least
the threshold's share of its words in it. Words are ordered from rare to
common over the whole corpus. A matching block must hold one of the first
few words of its template in this order, so only blocks with such a word meet
the template, and length and position rule out most of these.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import join_rows, stage, words

# Names of licences as texts spell them out, with the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening or granting sentences of common licences, as published with them.
NOTICES = {
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "cc-by": """This work is licensed under a Creative Commons Attribution 4.0 International License. To view a copy of
        this license, visit""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software""",
}
CONTAINMENT = 0.8


def _word_set(text: str) -> list[str]:
    return sorted(set(re.findall(r"[a-z0-9]+", text.lower())))


def _places(phrase: str) -> Column:
    """Word positions, from 0, at which the phrase's words stand in the array ``words``."""
    parts = phrase.split(" ")
    starts = F.filter(
        F.sequence(F.lit(0), F.size("words") - 1),
        lambda i: (F.get("words", i) == parts[0]) & (F.array_join(F.slice("words", i + 1, len(parts)), " ") == phrase))
    # Few texts name a licence; the others are not searched place by place.
    return F.when(F.forall(F.array(*map(F.lit, parts)), lambda w: F.array_contains("words", w)), starts).otherwise(
        F.array().cast("array<int>"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Licences of every document row.

    Returns ``doc_id``, ``n_words``, ``places`` (word positions of all
    phrases, in order), ``base_labels`` (labels of the phrases), ``labels``
    (those of matching notices too; both sorted arrays) and ``score``: 1 with a
    phrase, else the largest share of a matching notice's words, else 0. A
    null or empty text has no words. Rows of equal id and text get equal results.
    """
    templates = {label: _word_set(text) for label, text in notices.items()}
    vocabulary = sorted(set().union(*templates.values()))
    reach = 2 * max(len(text.split()) for text in notices.values())  # a notice fits in one block
    needed = {label: -int(-containment * len(t) // 1) for label, t in templates.items()}

    read = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words"))
    # Words outside the templates can't add to an overlap, so blocks drop them.
    blocks = F.filter(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(reach // 2)),
        lambda i: F.array_intersect(F.slice("words", i, reach), F.array(*map(F.lit, vocabulary)))),
        lambda block: F.size(block) >= min(needed.values()))
    scanned = stage(read.select(
        "doc_id", "text_key", F.size("words").cast("long").alias("n_words"),
        F.array(*[F.struct(F.lit(label).alias("label"), _places(phrase).alias("at"))
                  for phrase, label in phrases.items()]).alias("found"), blocks.alias("blocks")))

    blocks = scanned.select("doc_id", "text_key", F.explode("blocks").alias("block"))
    # At most one row for each template word.
    counts = {r.word: r["count"] for r in
              blocks.select(F.explode("block").alias("word")).groupBy("word").count().collect()}
    order = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    ranks = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    sorted_templates = {label: sorted(order[w] for w in t) for label, t in templates.items()}
    prefixes = [(rank, label, i, len(t), needed[label], t) for label, t in sorted_templates.items()
                for i, rank in enumerate(t[:len(t) - needed[label] + 1])]
    prefixes = docs.sparkSession.createDataFrame(
        prefixes, "rank int, label string, place int, size int, needed int, template array<int>")

    ranked = blocks.select("doc_id", "text_key", F.array_sort(F.transform("block", lambda w: F.get(
        F.array(ranks[w]), F.lit(0)))).alias("block"))
    overlap = F.size(F.array_intersect("block", "template"))
    matches = (ranked.select("doc_id", "text_key", "block", F.posexplode("block").alias("at", "rank"))
               .join(F.broadcast(prefixes), "rank")  # a few hundred rows, fixed by the templates
               .where((F.size("block") >= F.col("needed"))
                      & (F.least(F.size("block") - F.col("at"), F.col("size") - F.col("place")) + F.least(
                          "at", "place") >= F.col("needed")))
               .withColumn("overlap", overlap).where("overlap >= needed")
               .groupBy("doc_id", "text_key")
               .agg(F.collect_set("label").alias("matched"), F.max(F.col("overlap") / F.col("size")).alias("share")))

    places = F.array_sort(F.flatten(F.transform("found", lambda f: f["at"])))
    base = F.array_sort(F.array_distinct(F.transform(
        F.filter("found", lambda f: F.size(f["at"]) > 0), lambda f: f["label"])))
    return join_rows(scanned, matches, "left").select(
        "doc_id", "n_words", places.alias("places"), base.alias("base_labels"),
        F.array_sort(F.array_union(base, F.coalesce("matched", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
