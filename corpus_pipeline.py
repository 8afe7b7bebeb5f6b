"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, and its result is written before the
next one starts, so a run can be resumed from any stage. All stages but the last
return the columns of `documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.exact_dedup import exact_duplicates
from casebook.llm.language import UNKNOWN, fit_language_model, language_of
from casebook.llm.near_join import near_duplicates
from casebook.llm.packing import pack_documents
from casebook.llm.pieces import model_text
from casebook.llm.quality import fit_quality_model, quality_of
from casebook.llm.queries import BYTE_BPE, END_ID, held_out
from casebook.session import checkpoint_root, stored
from casebook.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that can be told about as surely as those of labelled
    texts; all documents with a letter, if no text has a label to learn from."""
    model = fit_language_model(docs.filter(~held_out(4, 2)))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_of(F.col("text"), model))
    sure = (F.col("_found.lang_pred") != UNKNOWN) & (F.col("_found.score") >= model.usual)
    return found.filter(sure).drop("_found")


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model takes for good text."""
    test = held_out(3, 1)
    model = fit_quality_model(docs.filter(~test), spark.read.parquet(table_path(root, "labels")).filter(~test))
    return docs.filter(quality_of(F.col("text"), model) >= 0.5)


#: Rows a file may have, as a power of two.
ROW_BITS = 40


def numbered(docs: DataFrame) -> DataFrame:
    """`docs` with a number `_row` for each row, as ids can be null or repeated.

    A row read from a file is known by that file and its place in it, so no text is
    written again. Numbers must not change between two uses, so rows that come from no
    file are written with theirs."""
    if not docs.inputFiles():
        return stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    # As many rows as there are files, whose names Spark's driver holds anyway.
    names = [r[0] for r in docs.select("_metadata.file_path").distinct().collect()]
    files = docs.sparkSession.createDataFrame(list(enumerate(sorted(names))), "_number long, _file string")
    place = F.shiftleft("_number", ROW_BITS) + F.col("_place")
    return (docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
            .join(F.broadcast(files), "_file").withColumn("_row", place).drop("_file", "_number", "_place"))


def without(rows: DataFrame, lost: DataFrame) -> DataFrame:
    """The numbered `rows` but for those in `lost`. What goes is little beside the
    texts that stay, so it is joined on its own: while it is small, no text moves."""
    return rows.join(stored(lost), "_row", "left_anti").drop("_row")


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each text: the longest, then the one with the smallest id."""
    rows = numbered(docs)
    return without(rows, exact_duplicates(rows, row_col="_row").filter("NOT kept").select(F.col("row").alias("_row")))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each class of near duplicates: the one with the smallest id."""
    rows = numbered(docs)
    classes = stored(near_duplicates(rows, id_col="_row").filter("class_size > 1")
                     .select(F.col("doc_id").alias("_row"), "class_id"))
    members = classes.join(rows.select("_row", "doc_id"), "_row")
    place = F.struct(F.isnull("doc_id").alias("without"), "doc_id", "_row")
    first = members.groupBy("class_id").agg(F.min(place)["_row"].alias("_row"))
    return without(rows, classes.join(first, "_row", "left_anti").select("_row"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the documents in sequences of 1024 tokens."""
    return pack_documents(docs, model_text(None, BYTE_BPE), end_id=END_ID)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_near_duplicates),
    ("packing", packed),
]


#: Documents that go to a Python worker at once; they are whole texts.
TEXTS_A_BATCH = 1000


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table `documents` below `root`; the results of the
    stages go to a new folder beside the checkpoints."""
    docs = spark.read.parquet(table_path(root, "documents"))
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), TEXTS_A_BATCH) if int(before) > 0 else TEXTS_A_BATCH)
    try:
        for number, (_, stage) in enumerate(STAGES):
            path = f"{folder}/{number}"
            stage(spark, docs, root).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return docs
