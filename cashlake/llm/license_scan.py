"""License names and notices in texts, found by diagonal voting.

Every pair of neighbouring words of a text is joined, by its hash, with the places where license
templates have that pair. Place in the text less place in the template is a diagonal: a template
that stands in the text word for word puts all its votes on one. A word added or left out moves the
rest to a neighbouring diagonal, so for longer templates these are merged. What remains is checked:
names must be there in full, notices to a large part and without much between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Names whose every place counts, and their labels.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: How license notices read, by label. Only the first 64 words of one would count.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "apache": "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
              "http://www.apache.org/licenses/LICENSE-2.0",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation",
    "lgpl": "redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "unlicense": "This is free and unencumbered software released into the public domain",
}
#: Pairs of two such words don't vote: they stand everywhere.
COMMON_WORDS = ("a", "and", "any", "are", "for", "in", "is", "it", "of", "or", "that", "the", "this", "to", "with", "you")
#: Part of a notice's pairs that must be found, and how much longer than it the place may be.
LEAST_PART = 0.7
MOST_STRETCH = 1.25
#: Diagonals of a notice merge over a gap of its length through this. Names are too short for one.
LENGTH_PER_GAP = 8

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: All other ASCII characters but digits and lower-case letters; they stand between words.
_BETWEEN = "".join(map(chr, (*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80))))


def text_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A to Z in lower case."""
    # Splitting at single spaces and dropping what is empty is many times faster than a regular expression.
    spaced = F.translate(F.coalesce(text, F.lit("")), _UPPER + _BETWEEN, _UPPER.lower() + " " * len(_BETWEEN))
    return F.array_remove(F.split(spaced, " "), "")


def _pair_hashes(words: Column) -> Column:
    """A hash of each word with the next one; the last stands alone."""
    return F.transform(words, lambda word, k: F.xxhash64(word, F.get(words, k + 1)))


def _templates(spark: SparkSession) -> DataFrame:
    """One row for each voting pair of a template, and one for the mark in front of each text."""
    texts = [F.struct(F.lit(label).alias("label"), F.lit(text).alias("template"), F.lit(is_name).alias("is_name"))
             for group, is_name in ((NAMES, True), (NOTICES, False))
             for label, text in (((v, k) for k, v in group.items()) if is_name else group.items())]
    words = (spark.range(1).select(F.inline(F.array(*texts)))
             .withColumn("words", text_words(F.col("template"))))
    pairs = (words.select("*", F.posexplode(_pair_hashes(F.col("words"))).alias("at", "pair"))
             .withColumns({"word": F.get("words", "at"), "next_word": F.get("words", F.col("at") + 1)})
             .where(F.col("next_word").isNotNull() & (F.col("at") < 63)
                    & ~(F.col("word").isin(*COMMON_WORDS) & F.col("next_word").isin(*COMMON_WORDS))))
    length = F.size("words")
    pairs = pairs.select("pair", "at", F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at")).alias("vote"),
                         "label", "template", "is_name", length.alias("length"),
                         F.count(F.lit(1)).over(Window.partitionBy("template")).alias("votes_wanted"))
    mark = spark.range(1).select(F.lit(0).cast("long").alias("pair"))
    return pairs.unionByName(mark, allowMissingColumns=True)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``n_words``; ``n_base``, at how many places one of ``NAMES``
    stands; ``first_word`` and ``last_word``, where the first and last of them begin; their
    ``base_labels``; ``labels``, with those of notices as well; and ``score``, the largest part of a
    name or notice that was found, 0 without any.

    Labels are distinct, sorted and joined by commas. Null and empty texts have no words and no
    labels. Repeated rows give as many equal rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), text_words(F.col(text_col)).alias("words"))
    # The mark in front of each text finds a template row of its own, so that no text is lost in the join.
    # Hashes are a column before they become rows, so that the rows don't carry the words along.
    marked = texts.select("id", "text_hash", F.size("words").alias("n_words"),
                          F.concat(F.array(F.lit(0).cast("long")), _pair_hashes(F.col("words"))).alias("pairs"))
    # In outer form, as the other one infers a filter that splits the text again for every pair.
    pairs = marked.select("id", "text_hash", "n_words", F.posexplode_outer("pairs").alias("place", "text_pair"))
    votes = (pairs.join(F.broadcast(_templates(docs.sparkSession)), F.col("text_pair") == F.col("pair"))
             .select("id", "text_hash", "n_words", "template", "label", "is_name", "length", "votes_wanted",
                     (F.col("place") - 1 - F.col("at")).alias("diagonal"), (F.col("place") - 1).alias("place"), "vote"))
    text = ["id", "text_hash", "n_words"]
    template = ["template", "label", "is_name", "length", "votes_wanted"]
    # One exchange serves all steps below, as each groups by the text.
    diagonals = (votes.repartition("id", "text_hash", "n_words").groupBy(*text, *template, "diagonal")
                 .agg(F.bit_or("vote").alias("votes"), F.min("place").alias("start"), F.max("place").alias("end"),
                      F.count(F.lit(1)).alias("rows")))
    along = Window.partitionBy(*text, "template").orderBy("diagonal")
    gap = F.when(F.col("is_name"), 0).otherwise((F.col("length") / LENGTH_PER_GAP).cast("int"))
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > gap, F.lit(True))
    spans = (diagonals.withColumn("apart", apart.cast("int"))
             .withColumn("span", F.sum("apart").over(along))
             .groupBy(*text, *template, "span")
             .agg(F.bit_or("votes").alias("votes"), F.min("start").alias("start"), F.max("end").alias("end"),
                  F.max("rows").alias("rows")))
    part = F.bit_count("votes") / F.col("votes_wanted")
    is_name = F.col("is_name") & (part == 1)
    is_notice = ~F.col("is_name") & (part >= LEAST_PART) & (F.col("end") - F.col("start") <= F.col("length") * MOST_STRETCH)
    found = spans.select("*", part.alias("part"), is_name.alias("name_found"), (is_name | is_notice).alias("found"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    result = found.groupBy(*text).agg(
        F.count_if("name_found").alias("n_base"),
        F.min(F.when(F.col("name_found"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("name_found"), F.col("start"))).cast("long").alias("last_word"),
        joined(F.when(F.col("name_found"), F.col("label"))).alias("base_labels"),
        joined(F.when(F.col("found"), F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(F.col("found"), F.col("part"))), F.lit(0.0)).alias("score"),
        F.max(F.when(F.col("template").isNull(), F.col("rows"))).alias("rows"))
    return result.select(
        F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word",
        "base_labels", "labels", "score", F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))).alias("_row")).drop("_row")
