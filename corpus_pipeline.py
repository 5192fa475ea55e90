"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and weigh.

Each stage takes a session, the documents that the stage before it kept, and the folder of the tables. All but the
last return the columns that they got. Documents without an id pass the quality rules, but can't be told apart
after that; the n-gram join leaves them out. A stage that singles out few documents moves only their texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from foldwise.llm.decontamination import find_leaks
from foldwise.llm.lookup import split_by_ids, written
from foldwise.llm.mixing import mix_sources
from foldwise.llm.ngram_join import join_ngrams
from foldwise.llm.quality_rules import quality_rules
from foldwise.llm.secret_scan import redact, scan_secrets
from foldwise.session import work_folder


def keep_sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return quality_rules(docs, model, work_folder(spark, "quality-rules"), whole=True).where("kept").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its five-word runs.

    Of rows with one id, one stays.
    """
    groups = join_ngrams(docs, work_folder(spark, "ngram-join"), n=5, percent=80).where("doc_id is not null")
    few = written(groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max(F.col("doc_id") == F.col("component_id"))
                                               .alias("first")).where("rows > 1 or not first"), work_folder(spark, "similar"))
    maybe, others = split_by_ids(docs.where("doc_id is not null"), few)
    repeated = maybe.join(few.where("first"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return others.union(maybe.join(few, "doc_id", "left_anti")).union(repeated).select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, lightly edited or not.

    A short item of one or two words, such as a name or a yes, stands in many texts by chance and drops none.
    """
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("item_words > 2 or end - start >= 38")
    leaked = written(leaks.select("doc_id").distinct(), work_folder(spark, "leaked"))
    maybe, others = split_by_ids(docs, leaked)
    return others.union(maybe.join(leaked, "doc_id", "left_anti").select(docs.columns))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark and keep the documents; n_chars, where there is one, follows the text."""
    found = scan_secrets(docs, work_folder(spark, "secret-scan")).where(F.size("spans") > 0)
    found = written(found.select("doc_id", F.col("spans").alias("its_spans")).dropDuplicates(["doc_id"]),
                    work_folder(spark, "secrets"))
    maybe, others = split_by_ids(docs, found)
    maybe = maybe.select("doc_id", F.struct("*").alias("row")).join(found, "doc_id", "left")
    text = redact(F.col("row.text"), F.col("its_spans"))
    redacted = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        redacted = redacted.withField("n_chars", F.char_length(text).cast(docs.schema["n_chars"].dataType))
    return others.union(maybe.select(F.when(F.col("its_spans").isNull(), F.col("row")).otherwise(redacted).alias("row"))
                        .select("row.*"))


def weigh_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add how many words the mix takes of each document and how often it repeats it; drop what it doesn't take.

    Columns named taken and repeats are replaced.
    """
    mix = mix_sources(docs, work_folder(spark, "source-mix"), whole=True).where("taken > 0")
    return mix.select(F.col("row").dropFields("taken", "repeats").alias("row"), "taken",
                      (F.col("taken") / F.col("size")).alias("repeats")).select("row.*", "taken", "repeats")


STAGES = [
    ("quality rules", keep_sound),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_leaked),
    ("secret scans", redact_secrets),
    ("source mixing", weigh_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each stage's documents are written before the next one reads them."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
