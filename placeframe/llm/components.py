"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeframe.llm.common import staged


def followed(steps: DataFrame) -> DataFrame:
    """Two of the (id, to) steps at once."""
    after = steps.select(F.col("id").alias("to"), F.col("to").alias("after"))
    return steps.join(after, "to", "left").select("id", F.coalesce("after", "to").alias("to"))


def connected(links: DataFrame) -> DataFrame:
    """(id, label) of every id in the (a, b) links; the label is the smallest id of its component.

    In each round every id steps to its smallest neighbour, if that is smaller, and on from there
    along up to four such steps. Links between the ids reached are left for the next round, so stars
    take two rounds and chains shrink to a quarter.
    """
    edges, rounds = links.where("a != b"), []
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        steps = staged(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to"))
                       .select("id", F.least("id", "to").alias("to")), "steps")
        if steps.isEmpty():
            break
        steps = staged(followed(followed(steps)), "steps")
        rounds.append(steps)
        for side in ("a", "b"):
            edges = edges.join(steps.withColumnRenamed("id", side), side).drop(side).withColumnRenamed("to", side)
        edges = staged(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct(), "edges")
    if not rounds:
        return links.select(F.col("a").alias("id"), F.col("a").alias("label")).limit(0)
    labels = rounds[0]
    for steps in rounds[1:]:
        after = steps.select(F.col("id").alias("to"), F.col("to").alias("after"))
        labels = labels.join(after, "to", "left").select("id", F.coalesce("after", "to").alias("to"))
    return labels.withColumnRenamed("to", "label")


def relabelled(labels: DataFrame, links: DataFrame) -> DataFrame:
    """(id, label) after the (a, b) links have joined components; labels are their smallest ids."""
    for side in ("a", "b"):
        links = (links.join(labels.withColumnRenamed("id", side), side, "left")
                 .withColumn(side, F.coalesce("label", side)).drop("label"))
    merged = connected(staged(links.distinct(), "merged")).select(F.col("id").alias("label"), F.col("label").alias("to"))
    return staged(labels.join(merged, "label", "left").select("id", F.coalesce("to", "label").alias("label")), "labels")
