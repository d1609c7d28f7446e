"""License notices in documents: MinHash bands over overlapping windows, then exact containment.

A text's five-word shingles are cut into overlapping windows of a few sizes, and each window is reduced to its
smallest hash under several permutations, one per band. A notice is represented by all windows of its size, so a
verbatim notice always shares every band of some window with the text, and one with a changed word still shares
some. Notices found this way are confirmed by the share of their shingles that the text holds. Everything is one
projection of built-in expressions; no row leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import scan

SHINGLE_WORDS = 5
#: Window sizes in shingles; windows start every half size. A notice uses the largest size it surely fills.
WINDOW_SIZES = (1, 4, 16)
BANDS = 4
LEAST_CONTAINMENT = 0.8

#: GNU licenses: name, what the notice calls the work, the license's title and its version.
GNU_LICENSES = (
    ("AGPL-3.0", "program", "Affero General", "3"),
    ("GPL-2.0", "program", "General", "2"),
    ("GPL-3.0", "program", "General", "3"),
    ("LGPL-2.1", "library", "Lesser General", "2.1"),
    ("LGPL-3.0", "program", "Lesser General", "3"),
)
CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-SA", "Attribution-ShareAlike"),
)
#: License and the notice that grants it.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.") for code, _ in CREATIVE_COMMONS),
    *((f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {title} 4.0 International License")
      for code, title in CREATIVE_COMMONS),
    *((name, f"This work is licensed under the GNU {title} Public License, version {version}.")
      for name, _, title, version in GNU_LICENSES),
    *((name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {title} Public "
             f"License as published by the Free Software Foundation, either version {version} of the License, or (at your "
             "option) any later version.") for name, work, title, version in GNU_LICENSES),
)


def with_shingles(texts: DataFrame, text: str) -> DataFrame:
    """Add ``__shingles``, the hashes of all runs of five words; case and punctuation do not count."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    hashes = F.col("__hashes")
    count = F.size(hashes) - (SHINGLE_WORDS - 1)
    return (
        texts.withColumn("__words", words)
        .withColumn("__hashes", F.transform("__words", lambda word: F.xxhash64(word))).drop("__words")
        .withColumn("__shingles", F.when(count > 0, F.transform(
            F.sequence(F.lit(0), count - 1), lambda i: F.xxhash64(*[F.get(hashes, i + step) for step in range(SHINGLE_WORDS)])
        )).otherwise(F.array().cast("array<bigint>"))).drop("__hashes")
    )


def band_keys(shingles: Column, size: int, stride: int) -> Column:
    """One key per band of every window of ``size`` shingles; a text shorter than a window has none."""
    if size == 1:
        return shingles
    starts = F.when(F.size(shingles) >= size, F.sequence(F.lit(0), F.size(shingles) - size, F.lit(stride))).otherwise(
        F.array().cast("array<int>")
    )

    def smallest(band: int) -> Column:
        # The permuted hashes are bound once per text, as the only element of an array.
        return F.flatten(F.transform(
            F.array(F.transform(shingles, lambda one: F.xxhash64(one, F.lit(band)))),
            lambda permuted: F.transform(starts, lambda at: F.least(*[F.get(permuted, at + step) for step in range(size)])),
        ))

    return F.concat(*[smallest(band) for band in range(BANDS)])


def _notice_keys(spark: SparkSession, notices: tuple[tuple[str, str], ...]) -> list[tuple[str, int, list[int], list[int]]]:
    """License, window size, band keys and shingles of each notice."""
    table = with_shingles(spark.createDataFrame(list(notices), "license string, notice string"), "notice")
    keys = [band_keys(F.col("__shingles"), size, 1).alias(f"keys_{size}") for size in WINDOW_SIZES]
    found = []
    for row in table.select("license", F.array_distinct("__shingles").alias("shingles"), F.size("__shingles").alias("n"), *keys).collect():
        size = max(size for size in WINDOW_SIZES if size == 1 or row["n"] >= size + size // 2 - 1)
        found.append((row["license"], size, sorted(set(row[f"keys_{size}"])), row["shingles"]))
    return found


def scan_licenses(documents: DataFrame, text: str, notices: tuple[tuple[str, str], ...] = NOTICES,
                  least: float = LEAST_CONTAINMENT) -> DataFrame:
    """Add ``licenses``: name and containment of every notice of which a text holds at least the share ``least``.

    Related notices share most of their words. One is left out if another, which the text holds to a larger share,
    accounts for all of its shingles found there.
    A notice needs at least five words. Texts without notices, and null or empty ones, get an empty array. The
    column is replaced if it exists. The notices are literals of the plan, so their number should stay in the hundreds.
    """
    known = [notice for notice in _notice_keys(documents.sparkSession, notices) if notice[3]]
    shingles = F.col("__shingles")
    hits = []
    for size in WINDOW_SIZES:
        wanted = sorted({key for _, own, keys, _ in known if own == size for key in keys})
        if wanted:
            hits.append(F.filter(band_keys(shingles, size, max(1, size // 2)), lambda key: key.isin(wanted)))
    found = F.array_distinct(F.concat(*hits)) if hits else F.array().cast("array<bigint>")
    held = F.array_compact(F.array(*[
        F.when(
            F.arrays_overlap("__found", F.lit(keys)) & (F.size(F.array_intersect(shingles, F.lit(own))) >= least * len(own)),
            F.struct(
                F.lit(name).alias("license"), (F.size(F.array_intersect(shingles, F.lit(own))) / len(own)).alias("containment"),
                F.array_intersect(shingles, F.lit(own)).alias("held"),
            ),
        )
        for name, _, keys, own in known
    ]))
    none = F.array().cast("array<struct<license:string,containment:double,held:array<bigint>>>")
    best = F.filter("__held", lambda one: ~F.exists("__held", lambda other: (
        (other["containment"] > one["containment"]) & (F.size(F.array_except(one["held"], other["held"])) == 0)
    )))
    return (
        with_shingles(documents.drop("licenses"), text).withColumn("__found", found)
        # The one-element explode keeps later filters from computing the scan again for their own use.
        .withColumn("__held", F.explode(F.array(F.when(F.size("__found") > 0, held).otherwise(none))))
        .withColumn("licenses", F.transform(best, lambda one: F.struct(one["license"].alias("license"), one["containment"].alias("containment"))))
        .drop("__shingles", "__found", "__held")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices that every document holds, to keep or drop text by its terms."""
    documents = scan(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(documents, "text").select("doc_id", F.size("licenses").alias("n_licenses"), "licenses")
