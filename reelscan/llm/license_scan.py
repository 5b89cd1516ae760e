"""Finding licences in texts by voting on diagonals.

Every run of a few neighbouring words (a gram) of a text is joined to the places
where it stands in a licence's name, notice or whole text. The difference between
both places is the diagonal: grams of one quotation vote for the same one. Words
that were put in or left out move the rest of a notice to a neighbouring
diagonal, so near diagonals are merged around the one with most votes. The
notice is then aligned with the text there: only grams that follow each other in
both count, and words of the text between them count against it. Where several
notices cover one stretch, the one that explains most words is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelscan.llm.license_texts import WHOLE_TEXTS
from reelscan.llm.tables import keyed_texts, stored
from reelscan.llm.wording import with_words
from reelscan.sources.tables import read_table

# Names of licences, reported wherever their words stand consecutively.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices by which licences are granted, in lower case without punctuation; they may be quoted with small changes.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

# Neighbouring words of a notice that must agree to vote.
GRAM = 4
# Share of the words of a notice, and of the stretch that quotes it, that must agree for it to be reported.
NOTICE_SHARE = 0.7
# Diagonals at most this far from the one with most votes belong to the same quotation.
NEAR_DIAGONALS = 8


def _with_grams(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per word of ``words``: its place from 0, ``w0`` to ``w3``, itself and the words after it, and ``pair``, the hash of the first two."""
    following = [F.slice("words", n + 1, F.size("words")).alias(f"w{n}") for n in range(GRAM)]
    return rows.select(*keep, F.posexplode(F.arrays_zip(*following)).alias("place", "gram")).select(*keep, "place", "gram.*", F.xxhash64("gram.w0", "gram.w1").alias("pair"))


def _template_grams(spark: SparkSession) -> DataFrame:
    """(pair, t0, t1, t2, t3, template, label, phrase, at, length) of every pair of words of a phrase and every gram of a notice.

    ``t0`` to ``t3`` are its words; phrases have no third and fourth.
    """
    texts = [(text, label, True) for text, label in PHRASES.items()] + [(text, label, False) for text, label in (NOTICES | WHOLE_TEXTS).items()]
    rows = [(number, *row) for number, row in enumerate(texts)]
    templates = with_words(spark.createDataFrame(rows, "template int, text string, label string, phrase boolean"))
    grams = _with_grams(templates.withColumn("length", F.size("words")), "template", "label", "phrase", "length")
    return grams.where("w1 IS NOT NULL AND (phrase OR w3 IS NOT NULL)").select(
        "pair",
        F.col("w0").alias("t0"),
        F.col("w1").alias("t1"),
        F.expr("IF(phrase, NULL, w2)").alias("t2"),
        F.expr("IF(phrase, NULL, w3)").alias("t3"),
        "template",
        "label",
        "phrase",
        F.col("place").alias("at"),
        "length",
    )


def _aligned(hits: Column) -> Column:
    """The longest row of hits that follow each other in text and notice: struct (at, place, first, agreeing).

    ``hits`` are structs (place, back, at), in the order of their places, those
    furthest in the notice first. ``first`` is the place where the row starts,
    ``place`` the one of its last gram, and ``agreeing`` counts the words that
    its grams cover.
    """

    def follow(ends: Column, hit: Column) -> Column:
        # ``ends`` holds, for every length, the row of hits that ends earliest in the notice.
        shorter = F.filter(ends, lambda end: end["at"] < hit["at"])
        last = F.get(shorter, F.size(shorter) - 1)
        new = F.least(F.lit(GRAM), hit["at"] - last["at"], hit["place"] - last["place"])
        longer = F.struct(
            hit["at"].alias("at"),
            hit["place"].alias("place"),
            F.coalesce(last["first"], hit["place"]).alias("first"),
            F.when(last.isNull(), GRAM).otherwise(last["agreeing"] + new).alias("agreeing"),
        )
        return F.concat(shorter, F.array(longer), F.slice(ends, F.size(shorter) + 2, F.size(ends)))

    none = F.array().cast("array<struct<at:int,place:int,first:int,agreeing:int>>")
    return F.aggregate(hits, none, follow, lambda ends: F.get(ends, F.size(ends) - 1))


def _quoted_notices(votes: DataFrame) -> DataFrame:
    """(doc_id, text_key, label, share) of the notice that best explains each stretch of a text."""
    of_notice = W.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    near = of_notice.rangeBetween(-NEAR_DIAGONALS, NEAR_DIAGONALS)
    before = of_notice.rangeBetween(-NEAR_DIAGONALS, -1)
    hits = F.transform("found", lambda at: F.struct((F.col("diagonal") + at).alias("place"), (-at).alias("back"), at.alias("at")))
    merged = (
        votes.where("NOT phrase")
        .withColumn("n", F.size("found"))
        .withColumn("hits", hits)
        .select(
            "*",
            F.sum("n").over(near).alias("n_near"),
            F.max("n").over(near).alias("most"),
            F.coalesce(F.max("n").over(before), F.lit(0)).alias("most_before"),
            F.collect_list("hits").over(near).alias("near_hits"),
        )
        .where((F.col("n") == F.col("most")) & (F.col("n") > F.col("most_before")) & (F.col("n_near") * GRAM >= F.col("length") * NOTICE_SHARE))
    )
    aligned = merged.withColumn("row", _aligned(F.array_sort(F.flatten("near_hits"))))
    spans = aligned.select(
        "doc_id",
        "text_key",
        "label",
        F.col("row.agreeing").alias("agreeing"),
        F.col("row.first").alias("start"),
        (F.col("row.place") + GRAM).alias("end"),
        (F.col("row.agreeing") / F.greatest("length", F.col("row.place") + GRAM - F.col("row.first"))).alias("share"),
    ).where(F.col("share") >= NOTICE_SHARE)
    along = W.partitionBy("doc_id", "text_key").orderBy("start", "end", "label", "share")
    reached = F.max("end").over(along.rowsBetween(W.unboundedPreceding, -1))
    apart = F.coalesce((F.col("start") >= reached).cast("int"), F.lit(1))
    stretches = spans.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(along.rowsBetween(W.unboundedPreceding, 0)))
    best = stretches.groupBy("doc_id", "text_key", "stretch").agg(F.max(F.struct("agreeing", "share", "label")).alias("best"))
    return best.select("doc_id", "text_key", "best.label", "best.share")


def scan_licenses(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, places array of long, phrase_labels, labels, score) of every row.

    ``places`` are the first words of all phrases found, ``phrase_labels`` their
    licences and ``labels`` those of notices too, all sorted. ``score`` is the
    largest share found of any reported phrase or notice, else 0.
    ``documents`` needs doc_id and text; other columns are ignored, and a null
    text has no words. Texts of any length are read whole. Repeated rows are
    each reported, with the same result.
    """
    texts = with_words(keyed_texts(documents)).drop("text")
    grams = _with_grams(texts, "doc_id", "text_key")
    same_words = F.expr("w0 = t0 AND w1 = t1 AND (t2 IS NULL OR w2 = t2 AND w3 = t3)")
    hits = grams.join(F.broadcast(_template_grams(documents.sparkSession)), "pair").where(same_words)
    template = ["doc_id", "text_key", "template", "label", "phrase", "length"]
    votes = hits.groupBy(*template, (F.col("place") - F.col("at")).alias("diagonal")).agg(F.collect_set("at").alias("found"))
    votes = stored(votes.where("NOT phrase OR size(found) = length - 1"), "license-votes")

    phrases = votes.where("phrase").select("doc_id", "text_key", "label", "phrase", F.col("diagonal").cast("long").alias("place"), F.lit(1.0).alias("share"))
    notices = _quoted_notices(votes).select("doc_id", "text_key", "label", F.lit(False).alias("phrase"), F.lit(None).cast("long").alias("place"), "share")
    of_text = (
        phrases.unionByName(notices)
        .groupBy(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text"))
        .agg(
            F.sort_array(F.collect_set("place")).alias("places"),
            F.sort_array(F.collect_set(F.when(F.col("phrase"), F.col("label")))).alias("phrase_labels"),
            F.sort_array(F.collect_set("label")).alias("labels"),
            F.max("share").alias("score"),
        )
    )
    counted = texts.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_key") == F.col("in_text"))
    none = F.array().cast("array<string>")
    return counted.join(of_text, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("places", F.array().cast("array<long>")).alias("places"),
        F.coalesce("phrase_labels", none).alias("phrase_labels"),
        F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how often and where licence names stand in it, and the licences that it names or grants."""
    return scan_licenses(read_table(spark, root, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
