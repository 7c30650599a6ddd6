"""Jobs over the whole tables of a folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import alignment, centroids, extraction, fingerprints, language, line_chunks, mixing, near_duplicates, packing, quality_rules
from ledgerlake.llm import sharding, token_counts, toxicity
from ledgerlake.storage import new_run_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary, the byte-level one unless named, in the folder of tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled four fifths that are not held out."""
    docs = documents(spark, folder).withColumn("held_out", language.held_out())
    model = language.fit_language_model(docs.where("not held_out"))
    found = language.identify_language(docs, model)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def documents_without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every document without the passages that an earlier document has, and what was removed."""
    found = line_chunks.remove_repeated_chunks(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "text", "removed", "n_removed_lines")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document, and whether it is the one that stays."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of every document's text and whether it passes the quality rules."""
    judged = quality_rules.judge_quality(documents(spark, folder).select("doc_id", "text"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (F.col("kept") & ~base_failed).alias("kept"), "failed_rules",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens."""
    packed = packing.pack_documents(documents(spark, folder), vocabulary_file())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, beside that of an edited text and of the next document."""
    return fingerprints.compare_with_next(documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal bytes, reached from shards by text checksum with the fewest bytes moved, as their files then hold them."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = sharding.row_keys(documents(spark, folder).select("doc_id", "text")).withColumn("shard", checksum % 16)
    placed = sharding.reshard(docs, 16, "shard", id_col="row")
    found = sharding.rewrite_shards(docs, placed, f"{new_run_folder(spark, 'shards')}/documents", "row")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size")
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return found.select("doc_id", size, checksum.alias("text_crc32"), law, "shard", "slot", grown, "old_shard")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    mix = mixing.mix_sources(documents(spark, folder), F.array("source"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    found = extraction.extract_main_text(pages, ("page_id", "url"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    counts = token_counts.count_tokens(documents(spark, folder), vocabulary_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of those that are not held out, and its toxic passages."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit_toxicity_model(docs, labels.where(~language.held_out()))
    found = toxicity.find_toxic_passages(docs, model)
    return found.select("doc_id", language.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def aligned_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level tokens and the sentence pieces of every document lie on each other."""
    return alignment.align_tokens(documents(spark, folder), vocabulary_file(), vocabulary_file("piece_bpe_32k.model"), keep_groups=False)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, with a checksum of each one's centroid."""
    found = centroids.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)
