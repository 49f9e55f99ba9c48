"""From collected documents to a training mix, in stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the columns
of ``documents``. ``run`` applies them in order. Between two stages the documents are written as
Parquet below the shared folder of the session, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweave.llm import decontaminate, mixing, quality, secret_index, similarity_join
from epiweave.session import store_dir
from epiweave.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = quality.train(docs, read_table(spark, tables_dir, "labels"))
    return quality.score(docs, weights, keep_text=True).where("predicted = 1").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares 80 % of its five-word
    shingles, and one row of that document. Documents without words or id are no copies; they stay."""
    groups = similarity_join.similar_documents(docs)
    copies = groups.where("n_shingles > 0 and doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    again = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if again.isEmpty():
        return kept
    repeated = kept.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(again, "doc_id", "left_anti").select(docs.columns).unionByName(repeated)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that repeat benchmark passages."""
    return decontaminate.remove_hits(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens by a mark; no document goes."""
    masked = secret_index.mask(secret_index.find_secrets(docs))
    return masked.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its place in the mix of sources: read in order of slot and place."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    folder = store_dir(spark, f"pipeline-{uuid.uuid4().hex}")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
