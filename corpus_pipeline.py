"""From raw documents to packed training sequences.

``run(spark, folder)`` reads ``documents`` from a folder of tables and applies the stages in
order. Each stage's result is written before the next one reads it, so a lost executor or a
failed stage repeats only its own work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.llm import jobs, language, mixing, packing, similarity_join, surrogates
from speechframe.session import work_dir
from speechframe.sources.tables import read_table


def _free(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column starts with it."""
    while any(column.lower().startswith(name) for column in docs.columns):
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str, least_score: float = 0.5) -> DataFrame:
    """Documents whose language is recognised, with ``lang`` set to it.

    Texts that are null or without letters go, and so do those that fit no learned language
    better than the others. If no document names its language, there is nothing to learn from
    and all documents stay as they are.
    """
    model = language.train_languages(docs, jobs.language_pieces())
    if not model.languages:
        return docs
    name = _free(docs, "_found")
    found = docs.withColumn(name, language.identify_language(docs, model))
    kept = found.where((F.col(name)["lang_pred"] != "und") & (F.col(name)["score"] >= least_score))
    return kept.withColumn("lang", F.col(name)["lang_pred"]).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles.

    Documents without words are in no group and stay, but of rows with equal id and text one.
    """
    name = _free(docs, "_kept")
    row_id, row_hash, repeated = (f"{name}_{part}" for part in ("id", "hash", "repeated"))
    found = similarity_join.similar_documents(docs, size=5, percent=80)
    text_hash = F.coalesce("text_hash", F.lit(0).cast("long"))
    kept = found.where("is_first").groupBy(F.col("doc_id").alias(row_id), text_hash.alias(row_hash)).agg(
        (F.count(F.lit(1)) > 1).alias(repeated)
    )
    same = F.col("doc_id").eqNullSafe(F.col(row_id)) & (F.coalesce(F.xxhash64("text"), F.lit(0).cast("long")) == F.col(row_hash))
    rows = docs.join(kept, same)
    once = rows.where(F.col(repeated)).dropDuplicates([row_id, row_hash])
    return rows.where(~F.col(repeated)).union(once).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with stand-ins for personal data; a column ``n_chars`` follows the new text."""
    replaced = docs.withColumn("text", surrogates.with_surrogates(docs, jobs.SURROGATE_KEY)["text"])
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with four fifths of the tokens, shared out by the weights of the training mix."""
    return mixing.mix_sources(docs, jobs.mix_levels(), jobs.MIX_WEIGHTS, share=0.8).select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", replace_personal_data),
    ("mix", mix_to_weights),
    ("pack", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed training sequences of the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    written = work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{written}/{name}")
        docs = spark.read.parquet(f"{written}/{name}")
    return docs
