"""The corpus operators as jobs over the landing tables: each reads whole tables below ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.llm import (
    byte_pairs, cover_tree, language, licenses, packing, pieces, quality, search, sharding, simhash, token_files, tokens, urls)
from recaudo.llm.storage import shared_folder, stored

URL_RULES = [urls.Rule("block", "net/"), urls.Rule("allow", "example.net/en/"), urls.Rule("block", "example.com/de/"),
             urls.Rule("allow", "org/fr/")]
#: A host is blocked when surely more than a quarter of its pages are bad.
MOST_BAD = 0.25
SHARDS = 8
LEAST_COSINE = 0.95
SEQUENCE_TOKENS = 4096
SIMHASH_WORDS = 4
SIMHASH_BITS = 4


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def packed_documents(documents: DataFrame) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    The ids themselves are reduced to their checksum; ``packing.sequences`` builds the sequences
    from pieces that keep them.
    """
    pieces = tokens.token_pieces(documents, SEQUENCE_TOKENS)
    digests = stored(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces")
    return packing.pack(digests, SEQUENCE_TOKENS, ["doc_id", "start"])


def pack_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return packed_documents(read(spark, root, "documents"))


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and list what a reader finds in them."""
    path = shared_folder(spark, "token-files")
    token_files.write_token_files(read(spark, root, "documents"), path)
    found = token_files.read_token_files(spark, path).select(
        "position", "doc_id", F.col("n_tokens").cast("long"), F.crc32("ids").alias("ids_crc32"))
    return found.join(token_files.read_starts(spark, path), "position").select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Measure all documents, and keep those that the standing policy passes."""
    entries = quality.ledger(read(spark, root, "documents"))
    failed = ~quality.passes(quality.BASE)
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & quality.passes(quality.STANDARD)).alias("kept"), F.col("failed").alias("failed_rules"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are close."""
    found = simhash.near_duplicates(read(spark, root, "documents"), SIMHASH_WORDS, SIMHASH_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents to eight shards of near equal bytes, alike in language and length within a shard."""
    placed = sharding.shard_documents(read(spark, root, "documents"), SHARDS, ["lang", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """Find the licence notices in all documents."""
    return licenses.find_notices(read(spark, root, "documents"))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """host and bad of each page.

    A page is bad if its address names an unwanted kind of page or its visible text fails the standing
    quality policy. Without either sign and without text it is null.
    """
    seen = F.regexp_replace(F.regexp_replace("html", r"(?s)<(script|style|nav|footer)\b.*?</\1>", " "), r"<[^>]*>", " ")
    text = F.regexp_replace(seen, "&[a-z]+;", " ")
    host, path = urls.url_parts(F.col("url"))
    page = F.struct(host.alias("host"), urls.names_unwanted(host, path).alias("unwanted"))
    entries = quality.ledger(pages.select(page.alias("doc_id"), text.alias("text")))
    poor = F.when(F.col("n_words") > 0, ~quality.passes(quality.STANDARD))
    return entries.select("doc_id.host", F.when(F.col("doc_id.unwanted"), True).otherwise(poor).alias("bad"))


def urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the standing rules, else by what its host's pages are like."""
    pages = read(spark, root, "pages")
    return urls.judge(pages, page_outcomes(pages), URL_RULES, MOST_BAD)


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents; one in five is held out from training."""
    documents = read(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.train(documents.where(~language.held_out()))
    found = language.predict(documents.select("doc_id", "text"), model)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def similar_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """Link all embeddings that are nearly parallel and keep the first of each connected group."""
    found = cover_tree.similar_vectors(read(spark, root, "embeddings"), LEAST_COSINE)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def pieces_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents as SentencePiece ids and decode them again."""
    return pieces.decode(pieces.encode(read(spark, root, "documents")))


def search_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best documents for the text of every benchmark item."""
    return search.search(read(spark, root, "documents"), read(spark, root, "benchmark"))


def byte_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents as byte-level BPE ids, decode them, and return digests of both."""
    documents = read(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = byte_pairs.decode(byte_pairs.encode(documents))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
