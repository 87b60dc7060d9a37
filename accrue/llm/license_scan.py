"""Licences named or quoted in documents, found by votes of word triples on diagonals.

Every run of three words of every document is joined with the places where the licence texts hold
the same run. A quoted text lines up: its words stand at one distance from those of the licence, so
the matches of that distance (a diagonal) are counted. Diagonals that lie next to each other belong
to one quotation with words added or missing. Spans with enough votes are checked word by word.

Phrases must stand in the document as they are; notices may differ in a fifth of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accrue.llm.shared import read_table
from accrue.llm.word_cache import slices
from accrue.llm.word_hashes import shingles, word_hashes

# Words that name a licence outright, and the licence.
PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]
# Opening words of well-known licence notices, and the licence.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("you may not use this file except in compliance with the license you may obtain a copy of the license at", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("licensed under the gnu general public license version 3", "gpl-3"),
    ("under the terms of the gnu general public license as published by the free software foundation either version 3 of the license", "gpl-3"),
    ("under the terms of the gnu general public license as published by the free software foundation either version 2 of the license", "gpl-2"),
    ("under the terms of the gnu lesser general public license as published by the free software foundation", "lgpl"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("licensed under a creative commons attribution noncommercial 4 0 international license", "cc-by-nc"),
    ("licensed under a creative commons attribution sharealike 4 0 international license", "cc-by-sa"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
]
RUN = 3  # words in a run
REACH = 3  # words that a notice may gain or lose between two matches
ALIKE = 0.8
# Everything in ASCII but digits and letters separates words.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
ADDED = "n_words long, licenses array<struct<label: string, exact: boolean, first: long, words: long, share: double>>"
SPANS = pa.list_(pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("first", pa.int64()), ("words", pa.int64()), ("share", pa.float64())]))


def runs_of_words(docs: DataFrame) -> DataFrame:
    """``key``, position and hash of every run of words of ``docs`` (``key``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for part in slices(batch.column("text").to_pylist()):
                hashes, ends = word_hashes(part, table=LETTERS)
                begins = np.r_[0, ends[:-1]]
                counts = np.maximum(ends - begins - RUN + 1, 0)
                own, keys = keys[: len(part)], keys[len(part) :]
                at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                found = shingles(hashes, RUN)[at + np.repeat(begins, counts)] if len(at) else hashes[:0]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own, counts)), pa.array(at), pa.array(found.view(np.int64))], ["key", "at", "run"])

    return docs.mapInArrow(run, "key long, at long, run long")


def candidate_spans(docs: DataFrame, texts: list[list[str]], phrases: int) -> DataFrame:
    """Per ``key`` of ``docs``, the spans that enough runs of a licence text vote for.

    The first ``phrases`` texts must match exactly, so only their full diagonals count.
    """
    rows = []
    for number, words in enumerate(texts):
        hashes = shingles(word_hashes([" ".join(words)])[0], RUN).view(np.int64).tolist()
        exact = number < phrases
        rows += [(run, number, place, 0 if exact else REACH, len(hashes) if exact else max(1, len(hashes) // 4)) for place, run in enumerate(hashes)]
    places = docs.sparkSession.createDataFrame(rows, "run long, number int, place int, reach int, needed int")
    votes = (
        runs_of_words(docs)
        .join(F.broadcast(places), "run")  # a row per run of the licence texts, whatever the documents hold
        .groupBy("key", "number", "reach", "needed", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    along = Window.partitionBy("key", "number").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("reach"), F.lit(True))
    return (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("band", F.sum("apart").over(along))
        .groupBy("key", "number", "band", "needed")
        .agg(F.min("diagonal").alias("low"), F.max("diagonal").alias("high"), F.sum("votes").alias("votes"))
        .where("votes >= needed")
        .groupBy("key")
        .agg(F.collect_list(F.struct("number", "low", "high")).alias("spans"))  # at most the length of one document
    )


def common_words(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence; each bit of ``open_places`` is a word of ``a`` still to be matched."""
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    everything = open_places = (1 << len(a)) - 1
    for word in b:
        hit = open_places & places.get(word, 0)
        open_places = ((open_places + hit) | (open_places - hit)) & everything
    return len(a) - open_places.bit_count()


def verified(words: list[str], spans: list[dict], texts: list[list[str]], labels: list[str], phrases: int) -> list[dict]:
    """The spans that hold against the words; of notices that overlap, the one that fits best stays."""
    found, quoted = [], []
    for span in spans:
        number, low, high = span["number"], span["low"], span["high"]
        wanted, first = texts[number], max(0, low)
        if number < phrases:
            if words[first : first + len(wanted)] == wanted:
                found.append({"label": labels[number], "exact": True, "first": first, "words": len(wanted), "share": 1.0})
            continue
        own = words[first : high + len(wanted)]
        share = common_words(wanted, own) / len(wanted)
        if share >= ALIKE:
            quoted.append({"label": labels[number], "exact": False, "first": first, "words": len(own), "share": share})
    taken_to = {}
    for span in sorted(quoted, key=lambda s: (-s["share"], -s["words"], s["first"])):
        places = range(span["first"], span["first"] + span["words"])
        if not any(p in taken_to for p in places):
            taken_to |= dict.fromkeys(places)
            found.append(span)
    return sorted(found, key=lambda s: (s["first"], s["label"]))


def scan_licenses(
    docs: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``: label, exact phrase or not, first word, length and share found.

    Phrases and notices are lower-case words and a label, at least three words each. A null or empty
    text has no words and no licences; repeated rows each get the same result; rows without an id are
    scanned as well. The two new columns replace columns of the same names, all others stay.
    """
    texts = [text.split() for text, _ in [*phrases, *notices]]
    labels = [label for _, label in [*phrases, *notices]]
    if short := [" ".join(t) for t in texts if len(t) < RUN]:
        raise ValueError(f"licence texts need {RUN} words: {short}")
    exact = len(phrases)
    kept = docs.drop("n_words", "licenses")
    keyed = kept.select(*kept.columns, F.xxhash64(id_col, text_col).alias("__key"))
    spans = candidate_spans(keyed.select(F.col("__key").alias("key"), F.col(text_col).alias("text")), texts, exact)
    joined = keyed.join(spans.withColumnRenamed("key", "__key").withColumnRenamed("spans", "__spans"), "__key", "left").drop("__key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text, own in zip(batch.column(text_col), batch.column("__spans")):
                words = (text.as_py() or "").encode().translate(LETTERS).split()
                counts.append(len(words))
                found.append(verified([w.decode() for w in words], own.as_py(), texts, labels, exact) if own.is_valid else [])
            rows = batch.drop_columns(["__spans"])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(counts, pa.int64()), pa.array(found, SPANS)], [*rows.schema.names, "n_words", "licenses"])

    schema = StructType([*kept.schema, *StructType.fromDDL(ADDED)])
    return joined.mapInArrow(run, schema)


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, the places that name a licence outright, and all licences found."""
    found = scan_licenses(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    named = F.filter("licenses", lambda s: s["exact"])
    starts = F.transform(named, lambda s: s["first"])

    def joined(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
