"""Ready-made corpus queries. Each takes a session and a folder with `documents.parquet` and, as it needs them,
`labels.parquet`, `benchmark.parquet` or `pages.parquet`. Files go to a new folder in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from flightspark.llm.classifier import train_classifier
from flightspark.llm.corpus import configure_session, assign_fold, materialize_result
from flightspark.llm.decontamination import contamination_report
from flightspark.llm.jaccard import near_duplicate_groups_with_partners
from flightspark.llm.license_texts import CORE_NAMES, TEMPLATES
from flightspark.llm.licenses import scan_licenses
from flightspark.llm.packing import pack_documents
from flightspark.llm.quality_rules import TextMetrics, evaluate_quality
from flightspark.llm.suffix_tree import train_suffix_tree
from flightspark.llm.token_counts import count_tokens
from flightspark.llm.token_files import read_documents, write_token_files
from flightspark.llm.tokens import resolve_tokenizer_path
from flightspark.llm.warc import read_archives, write_archives
from flightspark.operators.joins import lookup_join
from flightspark.sources.files import ensure_parallelism
from flightspark.sources.folders import new_temp_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
MIN_QUALITY = 0.3


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_main_input(
    spark: SparkSession, folder: str, name: str = "documents", key: str = "doc_id"
) -> DataFrame:
    """Configure the session and read a query's main input table, repartitioned by `key` as needed to use all cores."""
    configure_session(spark)
    return ensure_parallelism(read_input(spark, folder, name), key)


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Train a classifier on the `labels` outside the test fold and return its score column for `docs`."""
    metadata = [name for name in docs.columns if name == "n_chars"]
    return train_classifier(
        docs, labels.filter(assign_fold() != CLASSIFIER_TEST_FOLD), metadata=metadata
    ).score(docs)


def pack_for_training(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Pack `docs` into sequences of 1,024 byte-level tokens, terminating each document with token id 2."""
    return pack_documents(
        docs,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
        capacity=1024,
        with_ids=with_ids,
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses, with the count and positions of matches for the four most common ones."""
    core_template_ids = [TEMPLATES.index(name) for name in CORE_NAMES]
    scanned = scan_licenses(read_main_input(spark, folder))
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(core_template_ids))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and one verified match, at 0.8 Jaccard similarity on word 5-grams."""
    return near_duplicate_groups_with_partners(read_main_input(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_for_training(read_main_input(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on 80% of the documents."""
    docs = read_main_input(spark, folder)
    is_held_out = assign_fold() == LANGUAGE_MODEL_TEST_FOLD
    tree = train_suffix_tree(docs.filter(~is_held_out))
    train_tokens = lit(tree.tokens).cast("long").alias("train_tokens")
    return tree.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted probability of being high quality and whether it meets `MIN_QUALITY`."""
    docs = read_main_input(spark, folder)
    score = quality_score(docs, read_input(spark, folder, "labels"))
    scored = docs.select(
        "doc_id",
        (assign_fold() == CLASSIFIER_TEST_FOLD).alias("held_out"),
        score.alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics and perplexity, and whether it passes the quality rules."""
    evaluated = evaluate_quality(read_main_input(spark, folder))
    return evaluated.select(
        "doc_id",
        *TextMetrics._fields,
        "base_failed",
        "kept",
        "perplexity",
        "lower_band",
        "upper_band",
    )


def archived_pages(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and summarize each record, resolving revisit records."""
    out = out or new_temp_path(spark, "archives")
    write_archives(read_main_input(spark, folder, "pages", "page_id"), out)
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = materialize_result(
        read_archives(spark, out)
        .withColumns(payload_cols)
        .drop("file", "url", "payload"),
        "records",
    )
    is_response = col("record_type") == "response"
    responses = records.filter(is_response)
    targets = responses.select("record_id", "page_id", *payload_cols).toDF(
        "refers_to_record", "refers_to", *payload_cols
    )
    revisits = lookup_join(
        records.filter(~is_response).drop(*payload_cols), targets, ["refers_to_record"]
    )
    combined = responses.unionByName(revisits, allowMissingColumns=True)
    return combined.select("page_id", *payload_cols, "record_type", "refers_to")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words in 10-grams shared with benchmark items, and a digest of those item ids."""
    return contamination_report(
        read_main_input(spark, folder), read_input(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_file_index(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write all documents' token ids to Arrow files, then read back each document's offset, length and checksum."""
    out = out or new_temp_path(spark, "tokens")
    write_token_files(
        read_main_input(spark, folder),
        out,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    n_tokens = (length("ids") / 4).cast("long").alias("n_tokens")
    return read_documents(spark, out).select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Return each document's byte count and byte-level token count, and whether it exceeds `limit` tokens."""
    counts = count_tokens(
        read_main_input(spark, folder), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)
