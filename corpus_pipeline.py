"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the last one
kept and the folder of the other tables.  All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm.jaccard_join import near_duplicates
from telemark.llm.leak_search import without_leaks
from telemark.llm.secret_scan import fit_character_models, labelled_samples, mask_secrets
from telemark.llm.sequence_packing import pack_documents
from telemark.llm.toxicity import fit_toxicity, without_toxic
from telemark.session import cut_lineage, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a model of the labels finds toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return without_toxic(docs, fit_toxicity(docs, labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the smallest id.

    Rows are told apart by id and text together, so repeated ids and null ids
    are compared like all others; of ids, null comes last.  Of rows equal in
    both, one stays.  Texts without words are nobody's duplicates and all stay.
    """
    row = F.xxhash64("doc_id", "text")
    rows = docs.select(row.alias("row"), "doc_id", "text")
    classes = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).where("n_shingles > 0")
    # Small rows that are read several times; without the cut each reader would carry the whole plan of the join.
    members = cut_lineage(classes.select(F.col("doc_id").alias("row"), F.col("component_id").alias("class"), "n_links").distinct())
    linked = members.where("n_links > 0").join(rows.select("row", "doc_id"), "row").groupBy("class")
    first = linked.agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"].alias("row"))
    gone = members.where("n_links > 0").select("row").distinct().join(first, "row", "left_anti")
    repeated = rows.groupBy("row").count().where("count > 1").join(members, "row", "left_semi").select("row")

    marked = docs.withColumn("_row", row)
    kept = marked.join(gone, marked["_row"] == gone["row"], "left_anti")
    single = kept.join(repeated, kept["_row"] == repeated["row"], "left_anti")
    copies = kept.join(repeated, kept["_row"] == repeated["row"], "left_semi").dropDuplicates(["_row", "doc_id", "text"])
    return single.unionByName(copies).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that quote a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials inside the texts; every row stays, and ``n_chars`` follows where there is one."""
    masked = mask_secrets(docs, fit_character_models(labelled_samples(spark)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
