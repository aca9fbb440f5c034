"""The operators applied to whole tables of a folder, with production settings.

Each job takes ``(spark, folder)`` and returns a row per document, vector or
conversation with checksums of what its operator made.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.chat import canonical_turns, conversation_rows, format_chat, formatted_text, read_chat, unescape
from ledgerline.llm.decontamination import find_passages
from ledgerline.llm.language import identify_language, language_profiles
from ledgerline.llm.neighbours import nearest_vectors
from ledgerline.llm.packing import pack_examples
from ledgerline.llm.passages import remove_repeated_passages
from ledgerline.llm.products import largest_products
from ledgerline.llm.quality import fit_quality, judge_quality
from ledgerline.llm.runs import delete_repeated_lines
from ledgerline.llm.sharding import assign_shards
from ledgerline.llm.similar import similar_groups
from ledgerline.llm.tables import finite_vector, read_table, small_side
from ledgerline.llm.whitening import fit_whitening, whiten
from ledgerline.session import settled, stored


def tokenizer_file(path: str | None = None) -> str:
    """The text of a tokenizer file, by default the byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of at most 1024 tokens."""
    packed = pack_examples(read_table(spark, folder, "documents"), tokenizer_file())
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 16, by its key."""
    sharded = assign_shards(read_table(spark, folder, "documents"), 16)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten consecutive words of a benchmark item."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    found = identify_language(documents, language_profiles(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation of ``turns`` (conv_id, turn, role, text) as formatted text, read back, in checksums."""
    chats = format_chat(canonical_turns(conversation_rows(turns))).select(
        "conv_id",
        formatted_text(F.col("segments")).alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"),
    )
    read = F.transform(read_chat(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.withColumn("read", read).select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join("read", ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents labelled as good and not toxic."""
    good = stored(labels.where("quality = 1 and toxic = 0").select("doc_id").distinct())
    return documents.join(small_side(good), "doc_id", "left_semi")


def judged_documents(documents: DataFrame, labels: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``choose`` takes from ``documents`` with the struct ``quality``, stored.

    They are judged by a model that is learnt from the trusted ones among
    them; the model and its tables are deleted in the end.
    """
    models = []

    def judge() -> DataFrame:
        models.append(fit_quality(trusted_documents(documents, labels)))
        return choose(judge_quality(documents, models[0]))

    try:
        return settled(documents.sparkSession, judge)
    finally:
        for model in models:
            model.text.release()


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether it is within its language's limit."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return judged_documents(documents, labels, lambda judged: judged.select("doc_id", "lang", "quality.*"))


def delete_repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the line runs that an earlier place has."""
    return delete_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for each whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)


def whole_vectors(spark: SparkSession, folder: str, scale: int, offset: int = 0) -> DataFrame:
    """(vec_id, vector) of all finite embeddings in fixed point: the floor of ``scale`` times each entry, plus ``offset``."""
    fixed = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale) + offset)
    return read_table(spark, folder, "embeddings").where(finite_vector("embedding")).select("vec_id", fixed.alias("vector"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's place on the 16 main components, each a row, with a variance of 1."""
    vectors = whole_vectors(spark, folder, 64, 1_000_000)
    model = fit_whitening(vectors, 16)
    explained = F.array(*(F.lit(float(x)) for x in (model.explained if model else []))).cast("array<double>")
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "at").alias("explained"),
        F.lit(model.error if model else 0.0).alias("identity_error"),
    )


def search_largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 embeddings with the largest inner product for each whose id is divisible by 50, exactly."""
    vectors = whole_vectors(spark, folder, 256)
    return largest_products(vectors.where("vec_id % 50 = 0"), vectors)


def remove_repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that no earlier document has in a run of 50."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group by links of at least 90 percent of three-word shingles."""

    def group() -> DataFrame:
        groups = similar_groups(read_table(spark, folder, "documents"), shingle=3, percent=90)
        return groups.select("doc_id", "n_shingles", F.col("group").alias("component_id"))

    return settled(spark, group)
