"""Queries that apply the corpus operators to the ``documents``, ``labels`` and ``pages`` tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm import (
    byte_bpe,
    jaccard_join,
    language_model,
    licenses,
    packing,
    quality_classifier,
    quality_rules,
    token_files,
    warc,
)
from roadtally.llm.expressions import in_fold
from roadtally.llm.tokenizing import ids_checksum, vocabulary_file
from roadtally.sources.folders import new_temp_path, total_bytes
from roadtally.sources.tables import load, table_path

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"

# Test folds held out from training, as (number of folds, fold index).
_QUALITY_TEST_FOLD = (4, 2)
_LANGUAGE_TEST_FOLD = (7, 2)

# A table below this size may be a single row group, which only one task can read.
_SMALL_TABLE_BYTES = 24 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = load(spark, data_dir, "documents")
    is_small = (
        total_bytes(spark, table_path(data_dir, "documents")) < _SMALL_TABLE_BYTES
    )
    return (
        docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
        if is_small
        else docs
    )


def fit_quality_model(
    docs: DataFrame, data_dir: str
) -> quality_classifier.NeighbourModel:
    """Fit the classifier on the labelled documents in ``docs``, excluding the test fold."""
    labels = load(docs.sparkSession, data_dir, "labels").filter(
        ~in_fold("doc_id", *_QUALITY_TEST_FOLD)
    )
    return quality_classifier.fit(docs, labels)


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens, using id 1 as the end-of-document token."""
    return packing.pack(
        docs,
        new_temp_path(docs.sparkSession, "sequences"),
        vocabulary_file(TOKENIZER),
        end_id=1,
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and rule results. ``base_failed`` means too short or too repetitive."""
    results = quality_rules.apply_rules(read_documents(spark, data_dir))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit(["length", "repetition"])
    ).alias("base_failed")
    return results.select(
        "doc_id",
        *counts,
        base_failed,
        "kept",
        F.array_join("broken_rules", ",").alias("reasons")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's k-NN quality score and whether its label was held out from training."""
    docs = read_documents(spark, data_dir)
    scored = quality_classifier.classify(docs, fit_quality_model(docs, data_dir))
    return scored.select(
        "doc_id",
        in_fold("doc_id", *_QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        "predicted",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Documents are linked if their four-word shingles have a Jaccard similarity of at least 85 percent.
    """
    return jaccard_join.similarity_classes(
        read_documents(spark, data_dir), shingle_words=4, percent=85
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each record's metadata."""
    folder = new_temp_path(spark, "web-archive")
    records = warc.read_records(
        warc.write_archives(load(spark, data_dir, "pages"), folder),
        folder,
        payloads=False,
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, and the names of all detected licenses."""
    scanned = licenses.scan_licenses(read_documents(spark, data_dir))
    return scanned.select(
        "doc_id",
        "license",
        "dice",
        F.array_join("matches.license", ",").alias("all_licenses"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on all but the test fold."""
    held_out = in_fold("doc_id", *_LANGUAGE_TEST_FOLD)
    scores = language_model.train_and_score(
        read_documents(spark, data_dir), ~held_out, new_temp_path(spark, "trigrams")
    )
    metric_columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scores.select("doc_id", held_out.alias("held_out"), *metric_columns)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files with end-of-document id 0, then read back their offsets and checksums."""
    folder = new_temp_path(spark, "token-files")
    token_files.write_token_files(
        load(spark, data_dir, "documents"), folder, vocabulary_file(TOKENIZER), end_id=0
    )
    tokenized_docs = token_files.read_token_files(spark, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", ids_checksum("token_ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and return the metadata and checksum of each sequence read back from its bucket."""
    sequences = pack_for_training(load(spark, data_dir, "documents"))
    checksum = ids_checksum("token_ids").alias("ids_crc32")
    return sequences.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.from_file(vocabulary_file(RANKS))
    encoded = byte_bpe.encode(read_documents(spark, data_dir), vocabulary)
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
