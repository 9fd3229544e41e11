"""From raw documents to training tokens, in five stages.

Each stage is a function of ``(spark, docs, folder)`` and reads what the stage
before it has written. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm import byte_bpe
from haulcast.llm.near_duplicates import near_duplicate_classes
from haulcast.llm.queries import judge_quality, rank_path
from haulcast.llm.repeated_lines import remove_repeated_lines
from haulcast.llm.source_mixing import mix_sources

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def reject_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents of 20 words or more that do not repeat themselves too much."""
    return judge_quality(docs).filter("kept").select(*COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that earlier documents hold in the same surroundings; drop documents of which nothing is left."""
    cut = remove_repeated_lines(docs.select(*COLUMNS))
    left = (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\s]")
    return cut.filter(left).withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates: the one that names it; of several with that doc_id, the first text."""
    named = near_duplicate_classes(docs).filter(F.col("doc_id").eqNullSafe(F.col("class_id")))
    firsts = named.groupBy("root", F.col("class_id").alias("_id")).agg(F.min("text_key").alias("_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_key"))
    return docs.join(firsts, same).dropDuplicates(["doc_id", "_key"]).select(*COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of all words."""
    mixed = mix_sources(docs.select(*COLUMNS))
    return mixed.filter("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document in the mix."""
    encode = byte_bpe.encoder(spark, rank_path())
    return docs.select("doc_id", "source", encode("text").alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", reject_poor_documents),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_by_source),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each result is kept under ``spark.checkpoint.dir``."""
    store = f"{spark.conf.get('spark.checkpoint.dir')}/corpus_pipeline/{uuid.uuid4()}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs
