"""The corpus operators applied to a folder of tables: ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import (
    collocations,
    decontamination,
    language_id,
    licenses,
    near_duplicates,
    packing,
    perplexity,
    quality_rules,
    sharding,
    token_files,
    url_filter,
    whitening,
)
from farelake.llm.encoding import default_tokenizer
from farelake.llm.storage import stored, table
from farelake.session import scratch_folder

CAPACITY = 4096
END_ID = 1
SHARDS = 8
URL_ENTRIES = [
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
]


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, probability of good quality and verdict of every document."""
    documents = table(spark, folder, "documents")
    return quality_rules.judged(documents, quality_rules.train(documents, table(spark, folder, "labels")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096 tokens."""
    found = packing.pieces(table(spark, folder, "documents"), default_tokenizer(), CAPACITY, END_ID)
    return packing.packed(stored(found, "pieces"), CAPACITY)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among eight, and among nine once a region with one more is added."""
    tree = sharding.even_tree(SHARDS)
    placed = sharding.sharded(table(spark, folder, "documents"), tree, [*tree, [[1.0]]])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files and read back each one's place, count and checksum."""
    path = scratch_folder(spark, "tokens")
    token_files.write_tokens(table(spark, folder, "documents"), path, default_tokenizer(), END_ID)
    return token_files.with_checksums(token_files.read_tokens(spark, path))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and number of edits."""
    return decontamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 80 % of their two-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=2, percent=80)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; one in five is held out of the training."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language_id.identified(documents, language_id.train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document, by fixed phrases and by signature rules."""
    found = licenses.detected(table(spark, folder, "documents"))
    base = F.array_sort(F.array_distinct("phrases.label"))
    labels = F.array_sort(F.array_distinct(F.concat("phrases.label", "detections.label")))
    certain = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("detections.score"), F.lit(0.0)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"),
        F.array_max("phrases.first").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        certain.alias("score"),
    )


def document_perplexities(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether its language allows it."""
    documents = table(spark, folder, "documents")
    trusted = perplexity.trusted_texts(documents, table(spark, folder, "labels"))
    return perplexity.judged(documents, perplexity.train(trusted))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight components of largest variance, scaled to unit variance."""
    return whitening.whitened(table(spark, folder, "embeddings"), components=8)


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases that occur together most above chance, at least 100 times."""
    return collocations.collocations(table(spark, folder, "documents"), least=100, top=2000)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which entry."""
    return url_filter.judged(table(spark, folder, "pages"), URL_ENTRIES)
