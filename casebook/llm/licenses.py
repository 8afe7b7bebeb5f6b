"""License notices in texts, found by diagonal voting.

Every run of k words of a text is hashed and joined to the places where the same
run stands in a notice. A match votes for its diagonal: place in the text minus
place in the notice. A notice that is present puts its votes on one diagonal, or
on a few neighbouring ones where words were added or left out. The span that they mark
is then verified word by word: what counts are the notice's words that stand in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.sqlexpr import let, lit

#: Phrases that name a license, with its label. Every place of one counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Wording of common notices, with the label of the license and version.
NOTICES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license version 2 0": "apache-2.0",
    "cc by 4 0": "cc-by-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "cc by nd 4 0": "cc-by-nd-4.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
    " public license as published by the free software foundation": "gpl",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that"
    " the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following"
    " disclaimer": "bsd",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed"
    " on an as is basis without warranties or conditions of any kind either express or implied": "apache",
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied"
    " warranty of merchantability or fitness for a particular purpose see the gnu general public license for more"
    " details": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
}

#: Characters between words: ASCII other than digits and lower-case letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LONGEST_RUN = 4


def _words(text: str) -> str:
    return f"array_remove(split(translate(coalesce({text}, ''), '{_UPPER}', '{_LOWER}'), {lit(_BETWEEN)}), '')"


def _runs(hashes: str, k: int) -> str:
    """SQL text: (hash, place) of every run of k words, from the words' hashes."""
    more = ", ".join(f"get({hashes}, p + {j})" for j in range(1, k))
    return (f"transform(slice({hashes}, 1, greatest(size({hashes}) - {k - 1}, 0)), "
            f"(h, p) -> named_struct('run', xxhash64(h{', ' + more if more else ''}, {k}), 'place', p))")


def _template_places(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> tuple[DataFrame, set[int]]:
    rows = [(i, text.split(), label, i < len(phrases))
            for i, (text, label) in enumerate([*phrases.items(), *notices.items()])]
    if not rows:
        return spark.createDataFrame([], "run long, tplace int, template int, label string, phrase boolean, k int, n int"), set()
    sizes = {min(_LONGEST_RUN, len(words)) for _, words, _, _ in rows}
    t = spark.createDataFrame(rows, "template int, words array<string>, label string, phrase boolean")
    every = None
    for k in sorted(sizes):
        part = t.filter(F.least(F.size("words"), F.lit(_LONGEST_RUN)) == k).select(
            "template", "label", "phrase", F.lit(k).alias("k"), F.size("words").alias("n"),
            F.expr(f"inline({let('transform(words, w -> xxhash64(w))', 'hs', _runs('hs', k))})"))
        every = part if every is None else every.union(part)
    return every.withColumnRenamed("place", "tplace"), sizes


def license_scan(docs: DataFrame, *, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                 least_cover: float = 0.9, slack: int = 3,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan every whole text for license phrases and notices.

    One row per input row: doc_id, n_words, n_base (places where a phrase stands
    word by word), first_word and last_word (the smallest and greatest of them,
    from 0, null if none), base_labels, labels (also of notices of which at least
    `least_cover` of the words stand in the text on diagonals up to `slack` words apart) and
    score, the greatest cover of any phrase or notice. Labels are distinct, sorted
    and joined by commas. A null text is empty and has no words; repeated rows get
    a result each, and an empty table gives none. Templates are parameters, so the
    broadcast of their places has the size of a word list."""
    places, sizes = _template_places(docs.sparkSession, phrases, notices)
    # One more element carries the number of words, so that a text without any
    # match is not lost in the join; its place in the join is template -1.
    count = "array(named_struct('run', CAST(NULL AS BIGINT), 'place', size(hs)))"
    runs = ", ".join([count, *(_runs("hs", k) for k in sorted(sizes))])
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).alias("text"))
    rows = texts.select("row", "doc_id", F.expr(
        f"inline({let(f'transform({_words('text')}, w -> xxhash64(w))', 'hs', f'concat({runs})')})"))
    own = docs.sparkSession.range(1).select(
        F.lit(-1).alias("template"), F.lit("").alias("label"), F.lit(False).alias("phrase"), F.lit(1).alias("k"), F.lit(1).alias("n"),
        F.lit(None).cast("long").alias("run"), F.lit(0).alias("tplace"))
    votes = (rows.join(F.broadcast(places.unionByName(own)).withColumnRenamed("run", "trun"),
                       F.col("run").eqNullSafe(F.col("trun")))
             # All later steps work within one text.
             .repartition("row")
             .groupBy("row", "doc_id", "template", "label", "phrase", "k", "n",
                      (F.col("place") - F.col("tplace")).cast("long").alias("diagonal"))
             .agg(F.collect_set("tplace").alias("tplaces")))
    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(0, slack)
    # A phrase stands on one diagonal; a notice's runs may lie on neighbouring ones.
    matched = F.when(F.col("phrase"), F.col("tplaces")).otherwise(F.flatten(F.collect_list("tplaces").over(near)))
    words = F.expr("size(array_distinct(flatten(transform(array_distinct(matched), t -> sequence(t, t + k - 1)))))")
    votes = votes.withColumn("matched", matched)
    cover = F.when(F.col("template") >= 0, words / F.col("n"))
    found = votes.withColumn("cover", cover)
    base = F.col("phrase") & (F.col("cover") == 1)
    joined = lambda on: F.array_join(F.array_sort(F.collect_set(F.when(on, F.col("label")))), ",")
    return (found.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("template") < 0, F.col("diagonal"))).alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("diagonal"))).alias("first_word"),
        F.max(F.when(base, F.col("diagonal"))).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(base | (~F.col("phrase") & (F.col("cover") >= least_cover))).alias("labels"),
        F.coalesce(F.max("cover"), F.lit(0.0)).alias("score")).drop("row"))
