"""Jobs of the form ``job(spark, folder) -> DataFrame`` over whole corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import alignment, collisions, mixing, packing, recompression, records, sections, simhash, splitters, topk, toxicity, wrappers
from paddock.llm.tokens import tokenizer_json
from paddock.session import work_path
from paddock.sources.tables import read_table


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return sections.section_tokens(read_table(spark, folder, "documents"), tokenizer_json())


def token_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token records, read them back and place each document."""
    target = work_path(spark, "token-records")
    records.write_records(read_table(spark, folder, "documents"), target, tokenizer_json())
    return records.document_offsets(records.write_index(spark, target))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_json())


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest embeddings of every hundredth one."""
    return collisions.nearest_neighbours(read_table(spark, folder, "embeddings"), every=100, k=10)


def top_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """Five largest integer inner products of every fiftieth embedding."""
    return topk.top_products(read_table(spark, folder, "embeddings"), every=50, k=5)


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents into 40 shards of near equal size; equal texts lie side by side."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    placed = splitters.shard_evenly(rows, 40, "size", ["text_key", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; every third document by a hash of its id is kept out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_model(documents, read_table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_documents(documents, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that bring documents to nine tenths of good and one tenth of poor quality."""
    return mixing.mix(read_table(spark, folder, "documents"), quality_domains(spark, folder), {"good": 0.9, "poor": 0.1})


def quality_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents with the domain that their quality label stands for."""
    quality = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return read_table(spark, folder, "labels").select("doc_id", quality.alias("domain"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    return wrappers.extract_pages(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in every document after passages that stand earlier in the corpus are taken out."""
    return recompression.remove_repeats(read_table(spark, folder, "documents"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer meet in every document."""
    return alignment.align(read_table(spark, folder, "documents"), tokenizer_json(), alignment.piece_model())
