"""From raw documents to packed training sequences, in stages that each write a table.

Every stage takes (spark, docs, folder of tables) and works on all that the stage
before it kept.  Ids may be missing or repeated: documents are told apart by all
their columns, and rows that are equal in all of them are copies of one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.line_chunks import remove_repeated_chunks
from ledgerlake.llm.mixing import mix_sources, mixed_documents
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.quality_rules import judge_quality
from ledgerlake.llm.queries import documents, vocabulary_file
from ledgerlake.storage import new_run_folder, write_parquet


def document_key(docs: DataFrame) -> Column:
    """A number that tells documents apart, whatever their ids are."""
    # Hashes pass over nulls, so where these stand is hashed too.
    return F.xxhash64(*docs.columns, *[F.col(name).isNull() for name in docs.columns])


def beside(docs: DataFrame) -> DataFrame:
    """Id and text, with the other columns in one named ``_rest``, where no stage's own columns overwrite them."""
    return docs.select("doc_id", "text", F.struct(*[name for name in docs.columns if name not in ("doc_id", "text")]).alias("_rest"))


def as_before(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from what a stage made of ``beside(docs)``."""
    return found.select(*[name if name in ("doc_id", "text") else F.col("_rest")[name].alias(name) for name in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return as_before(judge_quality(beside(docs)).where("kept"), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages of several lines that an earlier one has."""
    found = as_before(remove_repeated_chunks(beside(docs)), docs)
    return found.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near copies the document with the smallest id; one without an id only if none has one.

    Documents without words, such as those whose passages all stand in others, are left out.
    """
    # In the order of the ids: the first of many copies is often the one that all others are like.
    named = F.col("doc_id").cast("decimal(19,0)") * F.expr("10000000000BD") + F.pmod(document_key(docs), F.lit(10**10)).cast("decimal(10,0)")
    unnamed = F.expr("1000000000000000000000000000000BD") + document_key(docs).cast("decimal(19,0)")
    keyed = docs.withColumn("_key", F.coalesce(named.cast("decimal(38,0)"), unnamed.cast("decimal(38,0)")))
    kept = near_duplicates(keyed, "_key").where("kept and n_shingles > 0").select("_key")
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    keyed = docs.withColumn("_key", document_key(docs))
    return mixed_documents(keyed, mix_sources(keyed, F.array("source"), id_col="_key"), "_key").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in pieces, with their places in sequences of 1,024 tokens."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_passages),
    ("near dedup", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again by the next stage."""
    docs, written = documents(spark, folder), new_run_folder(spark, "corpus-pipeline")
    for place, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, folder), f"{written}/{place}")
    return docs
