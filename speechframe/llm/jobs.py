"""Jobs over a folder of corpus tables, each applying one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.llm import (
    embedding_links,
    fill_middle,
    language,
    mixing,
    packing,
    product_search,
    repeats,
    similarity_join,
    surrogates,
    url_rules,
    vector_search,
    warc,
)
from speechframe.session import work_dir
from speechframe.sources.tables import read_table

#: Sections of the crawl that are wanted or not, whatever the pattern rules say.
CRAWL_SECTIONS = (
    url_rules.PrefixRule("org/", "allow"),
    url_rules.PrefixRule("example.org/es/", "block"),
    url_rules.PrefixRule("example.org/en/1", "block"),
    url_rules.PrefixRule("com/fr/", "allow"),
    url_rules.PrefixRule("com/de/", "block"),
)

#: Whoever knows this key can tell which stand-in belongs to a value they already have.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "corpus")

#: Weights of a training mix: by length of text, then language, then evenly over sources.
MIX_WEIGHTS = {
    ("note",): 2,
    ("article",): 5,
    ("book",): 3,
    ("*", "en"): 4,
    ("*", "de"): 2,
    ("*", "fr"): 2,
    ("*", "es"): 2,
}


def mix_levels(text: str = "text") -> dict[str, Column]:
    """The tree that :data:`MIX_WEIGHTS` speaks of."""
    n = F.coalesce(F.length(text), F.lit(0))
    form = F.when(n < 1_000, "note").when(n < 10_000, "article").otherwise("book")
    return {"form": form, "lang": F.col("lang"), "source": F.col("source")}


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages may be used, by their address: one row per page."""
    pages = read_table(spark, folder, "pages")
    return url_rules.judge_urls(pages, CRAWL_SECTIONS, keep=["page_id"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    The other documents are ``held_out``, so comparing their ``lang_pred`` with their label
    measures how well the model does on text it has not seen.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.train_languages(docs.where(~held_out), language_pieces())
    return docs.select("doc_id", held_out.alias("held_out"), language.identify_language(docs, model).alias("_found")).select(
        "doc_id", "held_out", "_found.*"
    )


def language_pieces() -> list[str]:
    """The vocabulary that languages are told apart by."""
    return language.sentencepiece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with stand-ins for personal data, and the kinds of entities replaced."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", surrogates.with_surrogates(docs, SURROGATE_KEY).alias("_done"))
    return found.select("doc_id", "_done.text", F.size("_done.kinds").alias("n_entities"), "_done.kinds")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mix with half of the corpus's tokens, used up to twice each."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    mixed = mixing.mix_sources(docs, mix_levels(), MIX_WEIGHTS, share=0.5, epochs=2)
    return mixed.select("doc_id", mix_levels()["form"].alias("form"), "lang", "source", "mix_tokens", "mix_copies")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4,096 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    docs = read_table(spark, folder, "documents")
    found = similarity_join.similar_documents(docs, size=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, as read back from them."""
    archives = work_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives, date="2026-01-01T00:00:00Z")
    return warc.read_archives(spark, archives).drop("url")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label that point the same way, and which of each group is kept."""
    return embedding_links.linked_vectors(read_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector, among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vectors, queries=F.col("vec_id") % 50 == 0)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that stand earlier."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def documents_with_moved_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with checksums.

    ``restored_sha256`` is taken after putting the output back in order, so comparing it with
    the checksum of the document shows that nothing was lost.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    moved = docs.select("doc_id", fill_middle.fill_in_middle(docs).alias("_moved")).select("doc_id", "_moved.*")
    restored = fill_middle.original_text(moved, moved["output"], moved["form"])
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def highest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector, exactly, among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return product_search.best_products(vectors, queries=F.col("vec_id") % 50 == 0)
