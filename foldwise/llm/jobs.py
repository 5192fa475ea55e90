"""The corpus jobs: each takes a session and the folder of the tables, and returns one DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from foldwise.llm.decontamination import find_leaks
from foldwise.llm.html_text import extract_main_text
from foldwise.llm.mixing import mix_sources
from foldwise.llm.ngram_join import join_ngrams
from foldwise.llm.periodic_runs import collapse_runs
from foldwise.llm.phrase_dedup import remove_repeats
from foldwise.llm.quality_model import fit_quality, score_quality
from foldwise.llm.quality_rules import quality_rules
from foldwise.llm.secret_scan import joined, scan_secrets
from foldwise.llm.tokens import count_tokens
from foldwise.llm.url_filter import judge_urls
from foldwise.llm.vector_codes import compress_vectors
from foldwise.llm.warc import read_archives, write_archives
from foldwise.session import work_folder

#: Sites and sections that are allowed or not; the longest that fits an address decides.
URL_RULES = {"com/": True, "example.com/en/": False, "www.example.com/en/": True, "net/es/": False, "net/fr/": False}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = table(spark, folder, "documents")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       count_tokens(docs, path).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > 1024)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and vocabulary-fit figures of every document, and whether it is kept."""
    docs = table(spark, folder, "documents")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return quality_rules(docs, path, work_folder(spark, "quality-rules"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix takes of every document, its sources weighing 5, 2, 1 in turn."""
    return mix_sources(table(spark, folder, "documents"), work_folder(spark, "source-mix")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the certain ones, all spans, and the copied examples."""
    found = scan_secrets(table(spark, folder, "documents"), work_folder(spark, "secret-scan"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), "n_copied", joined(F.col("copied")).alias("copied"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, with up to 5% of an item edited."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return table(spark, folder, "pages").select("page_id", "url", extract_main_text("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as a record of a web archive, read back from the archives."""
    archives = write_archives(table(spark, folder, "pages"), work_folder(spark, "archives"))
    number = lambda c: F.regexp_extract(c, r"(-?\d*)$", 1).try_cast("long")
    return read_archives(spark, archives).select(
        number("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word runs."""
    return join_ngrams(table(spark, folder, "documents"), work_folder(spark, "ngram-join"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 20 words or more from earlier ones, and a digest of the rest."""
    cleaned = remove_repeats(table(spark, folder, "documents"), work_folder(spark, "phrase-dedup"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a byte-level network; a third of the labels is held out of training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    network = fit_quality(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), score_quality(docs, network).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all vectors, their errors and those of their label, and a digest of the codebooks."""
    coded, books = compress_vectors(table(spark, folder, "embeddings"), work_folder(spark, "vector-codes"))
    numbers = ",".join(str(n) for book in books for n in book.ravel().tolist())
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every page is allowed, and the rule that says so."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES, work_folder(spark, "url-filter"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all its runs and of the text without their repeats."""
    longest = F.get(F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"]).when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]).cast("int")), F.lit(0))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return collapse_runs(docs).withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"), F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("collapsed_sha256"))
