"""Reports of the text operators as f(spark, root, ...).

`root` holds the tables `documents`, `labels` and `embeddings`. Tokenizer files
come from `tokenizers`, a folder that defaults to TOKENIZER_DIR.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.chat import chat_digests, format_chats
from casebook.llm.exact_dedup import exact_duplicates
from casebook.llm.language import fit_language_model, identify_languages
from casebook.llm.licenses import license_scan
from casebook.llm.near_join import near_duplicates
from casebook.llm.packing import pack_documents
from casebook.llm.piece_bpe import encode_and_decode
from casebook.llm.pieces import model_text
from casebook.llm.quality import fit_quality_model, score_quality
from casebook.llm.ranked_search import ranked_search
from casebook.llm.shards import assign_shards
from casebook.llm.token_files import read_token_files, write_token_files
from casebook.llm.vector_search import exact_top_k
from casebook.llm.whitening import whiten
from casebook.session import checkpoint_root, stored
from casebook.sources.tables import table_path

BYTE_BPE, BYTE_BPE_RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
VOCABULARY = 50_257
#: Closes every document in token files and packed sequences.
END_ID = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: by a checksum of its id, so that
    every run and every model of a kind agrees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, from a model that learned on two of three folds."""
    docs, test = _table(spark, root, "documents"), held_out(3, 1)
    model = fit_quality_model(docs.filter(~test), _table(spark, root, "labels").filter(~test))
    return score_quality(docs, model).select("doc_id", test.alias("held_out"), "score", "predicted")


def _stepped_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Finite embeddings with their components in whole steps of 1/256."""
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < 'Infinity')"
    return _table(spark, root, "embeddings").filter(finite).select(
        "vec_id", F.expr("transform(embedding, x -> CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT))").alias("vector"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest of all embeddings for every 50th, by exact inner product of
    components in steps of 1/256."""
    return exact_top_k(_stepped_embeddings(spark, root), F.col("vec_id") % 50 == 0, 5)


def token_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens of every document and digests of its ids and of the bytes
    they decode to, to compare tokenizer builds."""
    coded = encode_and_decode(_table(spark, root, "documents"), model_text(tokenizers, BYTE_BPE_RANKS))
    return coded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which of all documents with the same text stays."""
    return exact_duplicates(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """All documents in shards of near equal size."""
    return assign_shards(_table(spark, root, "documents"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_file_documents(spark: SparkSession, root: str, tokenizers: str | None = None,
                         path: str | None = None) -> DataFrame:
    """Write the token files of all documents (to a new folder beside the
    checkpoints, unless `path` is given), read them back and list where each
    document stands in them."""
    path = path or f"{checkpoint_root(spark)}/token-files-{uuid.uuid4()}"
    write_token_files(_table(spark, root, "documents"), path, model_text(tokenizers, BYTE_BPE),
                      vocab=VOCABULARY, end_id=END_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return near_duplicates(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, from a model that learned on three of four folds."""
    docs, test = _table(spark, root, "documents"), held_out(4, 2)
    return identify_languages(docs, fit_language_model(docs.filter(~test))).select(
        "doc_id", test.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(_table(spark, root, "documents"), model_text(tokenizers, BYTE_BPE), end_id=END_ID)


def formatted_conversations(turns: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Format all conversations, store them, and list what the stored ids say."""
    model = model_text(tokenizers, BYTE_BPE)
    return chat_digests(stored(format_chats(turns, model)), model)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best, to look for leaked items."""
    return ranked_search(_table(spark, root, "documents"), _table(spark, root, "benchmark"), 20)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four main components of every embedding, uncorrelated and of variance 1."""
    return whiten(_stepped_embeddings(spark, root), 4)
