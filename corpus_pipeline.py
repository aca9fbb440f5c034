"""Clean a collection of documents and pack it for training.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which
``run`` writes as Parquet and reads again for the next stage. All stages but
the last return documents with their columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import find_passages
from ledgerline.llm.jobs import judged_documents, tokenizer_file
from ledgerline.llm.packing import pack_examples
from ledgerline.llm.runs import delete_repeated_lines
from ledgerline.llm.similar import similar_groups
from ledgerline.llm.tables import attached, read_table, small_side
from ledgerline.session import settled, shared_dir, stored


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that surprise a model of trusted text more than their language allows.

    Null and empty texts stay. The verdict on a text holds for all its copies in a language.
    """
    keyed = docs.select("doc_id", "text", "lang", F.xxhash64("text").alias("text_key"))

    def rejected(judged: DataFrame) -> DataFrame:
        return judged.where("not quality.keep").select(F.col("lang").alias("__lang"), F.col("text_key").alias("__key")).distinct()

    bad = judged_documents(keyed, read_table(spark, folder, "labels"), rejected)
    same = docs["lang"].eqNullSafe(F.col("__lang")) & (F.xxhash64(docs["text"]) == F.col("__key"))
    return docs.join(small_side(bad), same, "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete line runs that an earlier place has; a document of which only white space is left goes.

    ``n_chars`` follows the text. Null texts go as well.
    """
    kept = delete_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.where(F.col("text").rlike(r"\S"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least doc_id of each group with 80 percent of five-word shingles in common.

    Documents without a doc_id stay.
    """
    spare = settled(spark, lambda: similar_groups(docs).where("doc_id != group").select("doc_id", "text_key").distinct())
    return attached(docs, spare).where("__found is null").drop("__found")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with ten consecutive words of a benchmark item, and all that share such a document's doc_id."""
    found = find_passages(docs, read_table(spark, folder, "benchmark")).where(F.size("spans") > 0)
    found = stored(found.select("doc_id").distinct())
    return docs.join(small_side(found), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return pack_examples(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_text),
    ("lines", drop_repeated_lines),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each stage's result stays in the shared folder."""
    docs = read_table(spark, folder, "documents")
    base = f"{shared_dir(spark)}/{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
