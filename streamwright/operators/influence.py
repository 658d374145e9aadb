"""Influence in a network of links, as a random reader sees it who follows links and now and then starts anew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder

#: Links followed in one job; more of them save jobs, but plans double with each.
HOPS = 3


def hand_on(state: DataFrame, links: DataFrame) -> DataFrame:
    """``state`` (``member``, ``gain``, ``total``) after the gains have gone one link further.

    The join is asked for by name: gains follow dozens of links, and broadcasts would carry the whole network through the driver as often.
    """
    handed = state.join(links.hint("merge"), "member").select(F.col("source").alias("member"), (F.col("gain") * F.col("share")).alias("gain"), F.lit(0.0).alias("total"))
    return (handed.union(state.select("member", F.lit(0.0), "total")).groupBy("member")
            .agg(F.sum("gain").alias("gain"), (F.sum("total") + F.sum("gain")).alias("total")))


def influence(links: DataFrame, follow: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """The influence of each member of ``links`` (``member``, ``source``, ``weight`` > 0); influences sum to 1.

    A member hands ``follow`` of its influence to its sources in proportion to the weights, or to all members alike if it has none; the rest
    comes to all members alike. What everybody gets alike only scales the result, so it is left out until the end: each
    member starts with 1 and hands on what the hop before has brought. Steps end when the last hop adds so little that
    all further ones together stay within ``tolerance`` of each influence.

    A step hands influence on along ``HOPS`` links, each a join and a sum, and is written to the shared folder, so a lost executor costs one step.
    """
    spark = links.sparkSession
    path = run_folder(spark, "influence")
    weights = links.groupBy("member", "source").agg(F.sum("weight").alias("weight"))
    totals = links.groupBy("member").agg(F.sum("weight").alias("of"))
    weights.join(totals, "member").select("member", "source", (F.lit(follow) * F.col("weight") / F.col("of")).alias("share")).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    state = links.select("member").union(links.select("source")).distinct().select("member", F.lit(1.0).alias("gain"), F.lit(1.0).alias("total"))
    step = 0
    while True:
        state.write.parquet(f"{path}/steps/{step}")
        state = spark.read.parquet(f"{path}/steps/{step}")
        most, everything = state.agg(F.max(F.col("gain") / F.col("total")), F.sum("total")).first()
        # Gains shrink by ``follow`` a hop; a third of what that allows leaves room for members far behind great ones.
        if most is None or most <= tolerance * (1 - follow) / follow / 3:
            return state.select("member", (F.col("total") / F.lit(everything)).alias("influence"))
        for _ in range(HOPS):
            state = hand_on(state, links)
        step += 1
