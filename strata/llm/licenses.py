"""License scan: notices and short mentions found in texts by voting along diagonals.

Every run of words in a text is joined to the places where a license template has
the same words.  A match at word ``p`` of the text and ``t`` of the template votes
for the diagonal ``p - t``; a whole copy puts all its votes on one diagonal, and a
word added or lost moves the rest to a neighbouring one.  Neighbouring diagonals are
therefore merged into one span, which counts once its matching words cover enough of
the template.  The words themselves are compared, not only their hashes, so a span
needs no second look at the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import UPPER, table

# Bytes between words: everything in ASCII but digits and letters.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Short mentions, found only word for word.
MENTIONS = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Openings of the notices that projects put into their files, and names of licenses without a notice.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-sa", "CC BY-SA"),
]

# Words compared at once: two for mentions, four for notices.
MENTION_GRAM, NOTICE_GRAM = 2, 4
# Templates of fewer words are mentions.
NOTICE_WORDS = 8
# Share of a template's words that a span must match.
COVERAGE = 0.8


def license_words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, BREAKS), "")


def word_runs(words: Column, n: Column, least: Column) -> Column:
    """The ``n`` words from each place on, joined by blanks; at the end of the text down to ``least`` words."""
    def of(tokens: Column) -> Column:
        last = F.greatest(F.size(tokens) - least, F.lit(-1))
        return F.when(last >= 0, F.transform(
            F.sequence(F.lit(0), last), lambda i: F.array_join(F.slice(tokens, i + 1, n), " "))
        ).otherwise(F.array().cast("array<string>"))
    # The one-element array makes Spark split the text once instead of once per use.
    return F.flatten(F.transform(F.array(words), of))


def template_places(spark: SparkSession, mentions: dict[str, str], notices: list[tuple[str, str]]) -> DataFrame:
    """Every word run of every template with its place, one row each."""
    listed = [(label, text, True) for text, label in mentions.items()] + [(label, text, False) for label, text in notices]
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(base).alias("base"),
                              license_words(F.lit(text)).alias("words")) for i, (label, text, base) in enumerate(listed)])
    templates = spark.range(1).select(F.inline(rows)).withColumn("length", F.size("words"))
    gram = F.when(F.col("length") < NOTICE_WORDS, MENTION_GRAM).otherwise(NOTICE_GRAM)
    return templates.withColumn("gram", gram).select(
        "template", "label", "base", "length", "gram", F.posexplode(word_runs(F.col("words"), F.col("gram"), F.col("gram"))).alias("place", "run"))


def license_spans(documents: DataFrame, mentions: dict[str, str] = MENTIONS, notices: list[tuple[str, str]] = NOTICES,
                  coverage: float = COVERAGE) -> DataFrame:
    """Spans of the texts that hold a license mention or notice: doc_id, text_hash, label, base, first and last word, covered share.

    Words count from 0.  Repeated rows of a document give each span once.
    """
    places = template_places(documents.sparkSession, mentions, notices).select(
        "*", F.xxhash64(F.substring_index("run", " ", MENTION_GRAM)).alias("run_hash"))
    runs = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(
        word_runs(license_words(F.col("text")), F.lit(NOTICE_GRAM), F.lit(MENTION_GRAM))).alias("word", "words"))
    same = ((F.xxhash64(F.substring_index("words", " ", MENTION_GRAM)) == F.col("run_hash"))
            & F.startswith(F.concat("words", F.lit(" ")), F.concat("run", F.lit(" "))))
    # The templates are a fixed list, so their side of the join is small whatever the corpus.
    votes = runs.join(F.broadcast(places), same).withColumn("diagonal", F.col("word") - F.col("place"))
    template = ["doc_id", "text_hash", "template", "label", "base", "length", "gram"]
    diagonals = votes.groupBy(*template, "diagonal").agg(F.collect_set("place").alias("places"))
    by_diagonal = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    # As many words as a span may lack can also shift it.
    slack = F.floor(F.col("length") * F.lit(1 - coverage) + F.lit(1e-9))
    begins = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > slack, F.lit(True))
    numbered = diagonals.withColumn("begins", begins.cast("int")).withColumn("span", F.sum("begins").over(by_diagonal))
    matched = F.transform("places", lambda t: F.sequence(t, t + F.col("gram") - 1))
    spans = numbered.groupBy(*template, "span").agg(
        F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
        F.max(F.col("diagonal") + F.array_max("places") + F.col("gram") - 1).alias("last_word"),
        F.size(F.array_distinct(F.flatten(F.flatten(F.collect_list(matched))))).alias("covered"))
    share = F.col("covered") / F.col("length")
    return spans.filter((share >= F.lit(coverage - 1e-9)) & ((F.col("length") >= NOTICE_WORDS) | (share == 1))).select(
        "doc_id", "text_hash", "label", "base", "first_word", "last_word", share.alias("covered"))


def label_licenses(documents: DataFrame) -> DataFrame:
    """Per document its words, the places of the short mentions, and the labels of mentions and notices.

    ``score`` is the largest share of a template that the text holds, 0 without any.
    NULL and empty texts have no words and no labels; repeated rows give repeated
    results, an empty table none.  A text is taken whole, whatever its length, and
    columns other than doc_id and text are ignored.
    """
    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    base = F.col("base")
    found = license_spans(documents).groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"), joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("covered").alias("score"))
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(license_words(F.col("text"))).alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return texts.join(found, same, "left").select(
        "doc_id", F.col("n_words").cast("long"), F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"), F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def run_label_licenses(spark: SparkSession, root: str) -> DataFrame:
    return label_licenses(table(spark, root, "documents"))
