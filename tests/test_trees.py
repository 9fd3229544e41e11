from pyspark.sql import functions as F

from haulcast.operators import trees as T


def _rows(spark, n=3000):
    x = F.col("id") * 37 % 101
    return spark.range(n).select("id", x.cast("double").alias("x"), (F.col("id") * 53 % 89).cast("double").alias("y")).withColumn(
        "t", F.sin(F.col("x") / 9) + F.col("y") / 50 + (F.col("id") % 7) / 10
    )


def test_partitions_beyond_the_cores_do_not_send_histograms(spark, monkeypatch):
    class Counting:
        def fit(self, train):
            return train.rdd.getNumPartitions()

    monkeypatch.setattr(T, "pipeline", lambda features, learner: Counting())
    cores = spark.sparkContext.defaultParallelism
    assert T.fit(_rows(spark).repartition(5 * cores), ["x", "y"], None) == cores
    assert T.fit(_rows(spark).repartition(2), ["x", "y"], None) == 2
