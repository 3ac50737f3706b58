import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from speechframe.llm import jobs
from tests.llm.helpers import documents, empty_like, invented_words, sentence, with_odd_columns


@pytest.fixture(scope="module")
def docs(spark):
    """Two invented languages with copies, texts without words and nulls in every column."""
    rng = random.Random(8)
    words = {"aa": invented_words(rng, 300, "abcdefgh"), "zz": invented_words(rng, 300, "rstuvwxyz")}
    langs = [("aa", "zz")[i % 2] for i in range(60)]
    texts = [sentence(rng, 80, words[lang]) for lang in langs]
    made = documents(spark, texts + texts[:10] + [None, "", "  ", "123 456"], langs + langs[:10] + [None] * 4)
    odd = made.where("doc_id = 5").select(F.lit(None).cast("long").alias("doc_id"), "text", *(F.lit(None).cast(t).alias(n) for n, t in made.dtypes[2:]))
    return made.union(made.where("doc_id < 2")).union(odd)


def through_stages(spark, docs, stages):
    for _name, stage in stages:
        before = docs.columns
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == before or stage is corpus_pipeline.pack_into_sequences
    return docs


@pytest.mark.parametrize("change", [lambda d: d, empty_like, lambda d: with_odd_columns(d.drop("n_chars")).withColumns({"_id": F.lit(1), "_found": F.lit(2), "_kept": F.lit(3)})])
def test_all_stages_take_odd_documents(spark, docs, change):
    given = change(docs)
    through_stages(spark, given, corpus_pipeline.STAGES)


def test_language_stage_keeps_all_when_nothing_can_be_learned(spark, docs):
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unnamed, "").count() == docs.count()
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.where("doc_id < 60").select("doc_id").distinct().count() == 60
    assert known.where("doc_id >= 70").count() == 0


def test_one_of_each_group_stays_and_so_do_texts_without_words(spark, docs):
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    found = sorted(r.doc_id for r in kept.collect())
    assert found == [*range(60), 70, 71, 72, 73]


JOBS = [
    jobs.archived_pages, jobs.document_languages, jobs.documents_with_moved_middles, jobs.documents_with_surrogates,
    jobs.documents_without_repeats, jobs.highest_embedding_products, jobs.mixed_documents, jobs.near_duplicate_documents,
    jobs.near_duplicate_embeddings, jobs.nearest_embeddings, jobs.packed_documents, jobs.page_url_verdicts,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_runs_over_its_table(spark, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert job(spark, folder).count() > 0
