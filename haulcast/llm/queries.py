"""The corpus jobs: each takes ``(spark, folder)`` and applies one operator to a whole table of the folder."""

from __future__ import annotations

import hashlib
import os
import uuid
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcast.llm import byte_bpe
from haulcast.llm.exact_duplicates import exact_duplicates
from haulcast.llm.filter_audit import audit_filters, with_repeats
from haulcast.llm.near_duplicates import near_duplicate_classes
from haulcast.llm.personal_data import CONFIRMED_KINDS, personal_data
from haulcast.llm.repeated_lines import remove_repeated_lines
from haulcast.llm.repeated_passages import repeated_passages
from haulcast.llm.repetition import MAX_COVERED_PERCENT, MIN_WORDS, text_measures
from haulcast.llm.source_mixing import mix_sources
from haulcast.llm.text_tries import text_key
from haulcast.llm.web_pages import extract_articles
from haulcast.sources.store import shared_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


@F.arrow_udf(T.StringType())
def _ids_sha256(ids: pa.Array) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(np.asarray(ids.value_lengths()))])
    flat = np.asarray(ids.flatten()).astype("<u4", copy=False)
    return pa.array([hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    encode, decode = byte_bpe.encoder(spark, rank_path()), byte_bpe.decoder(spark, rank_path())
    return (
        _documents(spark, folder)
        .select("doc_id", encode("text").alias("ids"))
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            _ids_sha256("ids").alias("ids_sha256"),
            F.sha2(decode("ids"), 256).alias("decoded_sha256"),
        )
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Add the text measures as ``measures``, and ``base_failed`` and ``kept``."""
    docs = docs.withColumn("measures", text_measures("text"))
    n_words, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_COVERED_PERCENT * n_words)
    return docs.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("measures.few_repeats"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols and repetition of every document, and whether it is kept."""
    return judge_quality(_documents(spark, folder).select("doc_id", "text")).select("doc_id", "measures.*", "base_failed", "kept").drop("few_repeats")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that other documents, or earlier lines of its own, have already said."""
    return remove_repeated_lines(_documents(spark, folder).select("doc_id", "text"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    found = _documents(spark, folder).select("doc_id", personal_data("text").alias("found"))
    confirmed = F.filter("found", lambda s: s["kind"].isin(*CONFIRMED_KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("found.kind", lambda k: k == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, CONFIRMED_KINDS), F.sha2(listed(confirmed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, named by its least doc_id."""
    return near_duplicate_classes(_documents(spark, folder)).select("doc_id", "class_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes from every document."""
    mixed = mix_sources(_documents(spark, folder).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_articles(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def passages_in_several_places(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that documents share, with the document that keeps it."""
    return repeated_passages(_documents(spark, folder).select("doc_id", "text"))


def copies_of_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every document, of those with equal texts."""
    state = f"{shared_folder(spark)}/seen_texts/{uuid.uuid4()}"
    found = exact_duplicates(spark, f"{folder}/documents.parquet", state)
    return found.withColumn("digest", F.lower(F.hex("digest"))).withColumnRenamed("digest", "text_sha256")


def failed_filters(text: str | None) -> str:
    """Letters of the filters that a text fails: A too short, B too few distinct words, C too many capitals, D symbols."""
    data = (text or "").encode()
    words = data.split()  # bytes are split at ASCII white space only
    failures = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * (len(data) - len(data.translate(None, ascii_uppercase.encode()))) > 3 * len(text or ""),
        "D": len(data.translate(None, b"#$%&*|")) < len(data),
    }
    return "".join(name for name, fails in failures.items() if fails)


@F.arrow_udf(T.StringType())
def _failed_filters(texts: pa.Array) -> pa.Array:
    return pa.array([failed_filters(x.as_py()) for x in texts], pa.string())


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in every order, by language; the fifth, E, drops repeated texts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id")
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = _documents(spark, folder)
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), _failed_filters("text").alias("failed"), text_key("text").alias("text_key"))
    judged = with_repeats(rows, docs).withColumn("failed", F.concat("failed", F.when(F.col("repeats"), "E").otherwise("")))
    return audit_filters(judged.join(labels, "doc_id", "left"), "ABCDE")
