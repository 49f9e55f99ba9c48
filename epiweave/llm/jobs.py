"""Jobs over a folder of tables: each reads what it needs and applies one operation in full."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweave.llm import decontaminate, language_model, licences, main_text, mixing, nearest, quality, secret_index, similarity_join, token_files, toxicity
from epiweave.llm.texts import fold
from epiweave.session import store_dir
from epiweave.sources.tables import read_table


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out third."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = toxicity.train(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    weights = quality.train(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality.score(documents, weights).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark items."""
    return decontaminate.measure(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def similar_document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return similarity_join.similar_documents(read_table(spark, tables_dir, "documents"), size=3, percent=90)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, with their places."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return secret_index.summarise(secret_index.find_secrets(documents))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix of sources that lifts the small ones."""
    return mixing.mix(read_table(spark, tables_dir, "documents").select("doc_id", "source"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(read_table(spark, tables_dir, "pages"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document, learnt outside the held-out seventh."""
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    return language_model.score(read_table(spark, tables_dir, "documents"), held_out)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in all documents, with their families."""
    return licences.find_notices(read_table(spark, tables_dir, "documents"))


def token_index(spark: SparkSession, tables_dir: str, vocabulary: str | None = None, end_id: int = 1) -> DataFrame:
    """Write all documents as token files and return where each of them lies in these.

    ``vocabulary`` is the path of a tokenizer file whose vocabulary drops white space. It is read here
    and sent to the tasks. By default it is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        text = file.read()
    folder = store_dir(spark, f"token-files-{uuid.uuid4().hex}")
    token_files.write(read_table(spark, tables_dir, "documents"), folder, text, end_id, by_word=True)
    return token_files.read_index(spark, folder)
