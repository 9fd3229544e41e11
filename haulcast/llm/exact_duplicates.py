"""Exact duplicates of a growing table of documents, found by a stream that remembers every text it has seen.

The documents are read as a stream. Its state lives on disk and never expires:
for each digest of a text, how many rows have it, the greatest doc_id among
them, and the place (file and row) where that document's text can be read
again. A later run over the same folder of state reads only files that are new.

A digest alone proves nothing, so each text whose digest is shared is compared,
byte for byte, with the text at the remembered place. Should two texts share a
digest and differ, the rows of that digest are grouped by their texts instead.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.operators.ordering import checkpointed

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reserving disk ahead would take 4 MB for each partition of the state, however small.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}
#: Rows of one group that are compared with the same copy of its text; larger groups are split over more tasks.
ROWS_PER_COPY = 1000


def normalised(text: Column | str) -> Column:
    """The text with A to Z in lower case and everything else as it is; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Rows of (digest, doc_id, place, text); the place is where Spark read the row."""
    place = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), place.alias("place"), normalised("text").alias("text"))
    return docs.select(digest(F.col("text")).alias("digest"), "doc_id", "place", "text")


def remember_texts(spark: SparkSession, source: str, state: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Take in all files of ``source`` that ``state`` has not seen; return every digest as (digest, keeper, group_size).

    ``source`` is a Parquet file or a folder of them with doc_id and text.
    ``keeper`` holds the doc_id and place of the row that stays.
    """
    parent, _, name = source.rstrip("/").rpartition("/")
    schema = spark.read.parquet(source).select("doc_id", "text").schema
    # Streams take folders and patterns only; as a pattern, a single file will do too.
    rows = _located(spark.readStream.schema(schema).parquet(f"{parent}/{{{name}}}"), digest)
    seen = rows.groupBy("digest").agg(F.max(F.struct("doc_id", "place")), F.count("*"))

    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    try:
        for key, value in STATE_SETTINGS.items():
            spark.conf.set(key, value)
        # The state is the result, so nothing else is written.
        stream = seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
        stream.trigger(availableNow=True).start().awaitTermination()
        stored = spark.read.format("statestore").load(state).select("key.*", "value.*").toDF("digest", "keeper", "group_size")
        return checkpointed(stored)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _digests_of_different_texts(hits: DataFrame) -> DataFrame:
    """Compare each text that shares its digest with the text of the row that stays; return digests where they differ."""
    copies = F.ceil(F.col("group_size") / ROWS_PER_COPY).cast("int")
    kept = hits.filter("kept").select("digest", F.col("text").alias("kept_text"), F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"))
    dealt = hits.filter("NOT kept").select("digest", "text", F.pmod(F.xxhash64("place"), copies).cast("int").alias("copy"))
    return dealt.join(kept, ["digest", "copy"]).filter("text != kept_text").select("digest").distinct()


def exact_duplicates(spark: SparkSession, source: str, state: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, digest) for every document of ``source``.

    Texts are equal if they are the same once A to Z are in lower case; null
    counts as empty. Of equal texts the row with the greatest doc_id stays; a
    missing doc_id is the least, and of rows with the same doc_id the last one
    read stays. ``keep_id`` is the doc_id of the row that stays. Other columns
    are ignored. ``state`` is a folder for the stream's state; files it has
    seen must still be there, since their texts are read again.
    """
    shared = remember_texts(spark, source, state, digest).filter("group_size > 1")
    rows = _located(spark.read.parquet(source), digest).join(shared, "digest", "left")
    # Texts are needed no more where the digest is not shared.
    rows = rows.withColumn("text", F.when(F.col("keeper").isNotNull(), F.col("text")))
    rows = checkpointed(rows.withColumn("kept", F.coalesce(F.col("place") == F.col("keeper.place"), F.lit(True))))
    hits = rows.filter(F.col("keeper").isNotNull())
    differing = checkpointed(_digests_of_different_texts(hits))
    if not differing.isEmpty():
        mixed = hits.join(differing, "digest").drop("keeper", "group_size", "kept")
        texts = mixed.groupBy("digest", "text").agg(F.max(F.struct("doc_id", "place")).alias("keeper"), F.count("*").alias("group_size"))
        regrouped = mixed.join(texts, ["digest", "text"]).withColumn("kept", F.col("place") == F.col("keeper.place"))
        rows = rows.join(differing, "digest", "left_anti").unionByName(regrouped)
    return rows.select(
        "doc_id",
        F.when(F.col("keeper").isNull(), F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "kept",
        "digest",
    )
