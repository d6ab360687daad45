"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one
before it kept, and returns the next documents; the last returns the packed
pieces.  ``run`` writes the result of every stage as Parquet below the shared
checkpoint folder and reads it back, so a lost executor costs one stage's tasks.

The stages need ``doc_id`` and ``text`` and pass all other columns through.
Null and empty texts, repeated rows and empty tables are handled as the
operators of each stage say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import mixing, packing, simhash, toxicity
from paddock.llm.queries import quality_domains
from paddock.llm.tokens import tokenizer_json
from paddock.session import work_path
from paddock.sources.tables import read_table

def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    model = toxicity.fit_model(docs, read_table(spark, folder, "labels"))
    return toxicity.keep_clean(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id, or any if none has an id.

    Groups follow from the texts alone, so different texts stay even if they
    share an id or have none.
    """
    # Row numbers hold only for one reading of the rows, so they are written down with them.
    path, number = work_path(spark, "corpus", "numbered"), "row_number"
    while number in map(str.lower, docs.columns):
        number += "_"
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicates(rows.select(F.col(number).alias("doc_id"), "text")).select(F.col("doc_id").alias(number), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", number)
    first = groups.join(rows.select(number, "doc_id"), number).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col("first")[number].alias(number)), number, "left_semi").select(*docs.columns)


def mix_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out poor documents to a tenth of all tokens; good ones stay."""
    return mixing.draw(docs, quality_domains(spark, folder), {"good": 0.9, "poor": 0.1}, whole="good", most=1.0)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 1024, as one row for each piece of a document."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("mixing", mix_quality), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
