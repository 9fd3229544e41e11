"""What each text filter removes, alone and after others, in every order in which they can run."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.llm.text_tries import first_of_each_text


def with_repeats(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``repeats``: whether a row of (doc_id, text) in ``docs`` with a smaller doc_id has the same text.

    ``rows`` has doc_id and text_key, the hash of its text, so that no texts are
    sent here. A missing doc_id is greater than any.
    """
    firsts = first_of_each_text(docs).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.lit(False).alias("repeats"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return rows.join(firsts, same, "left").drop("_id", "_key").withColumn("repeats", F.coalesce("repeats", F.lit(True)))


def audit_filters(judged: DataFrame, filters: str) -> DataFrame:
    """Return one row for each part, order of the filters, and step.

    ``filters`` names each filter by a letter. ``judged`` has the columns part;
    failed, the letters of all filters that a document fails; good and toxic,
    which may be null. The result counts, within the part: ``kept`` documents
    after the step; those ``removed`` by it; ``redundant`` ones, which fail its
    filter but were removed before; ``unique_fails``, which fail no other; and
    ``good_lost`` and ``toxic_lost`` among those removed. ``shapley`` adds up
    what its filter removes in all orders. Documents are counted once by what
    they fail, so the orders are worked out on a small table.
    """
    flags = [F.coalesce(F.col(name).cast("boolean"), F.lit(False)).alias(name) for name in ("good", "toxic")]
    counts = judged.select("part", "failed", *flags).groupBy("part", "failed", "good", "toxic").agg(F.count("*").alias("n"))
    orders = F.split(F.lit(",".join(map("".join, permutations(filters)))), ",")
    steps = (
        counts.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
        .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("in_time", F.expr("translate(failed, left(filter_order, step - 1), '') = failed"))
        .withColumn("fails", F.expr("contains(failed, filter)"))
    )

    def counted(condition: str, name: str):
        return F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0)).alias(name)

    audit = steps.groupBy("part", "filter_order", "step", "filter").agg(
        counted("in_time AND NOT fails", "kept"),
        counted("in_time AND fails", "removed"),
        counted("fails AND NOT in_time", "redundant"),
        counted("failed = filter", "unique_fails"),
        counted("in_time AND fails AND good", "good_lost"),
        counted("in_time AND fails AND toxic", "toxic_lost"),
    )
    shares = audit.groupBy(F.col("part").alias("_part"), F.col("filter").alias("_filter")).agg(F.sum("removed").alias("shapley"))
    return audit.join(shares, (F.col("part") == F.col("_part")) & (F.col("filter") == F.col("_filter"))).drop("_part", "_filter", "filter")
