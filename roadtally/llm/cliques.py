"""Verify that near-duplicates are pairwise similar by comparing each one only with a shared centre.

A set missing ``a`` elements of a centre C and containing ``b`` extra ones has distance 100 * a + percent * b
from it. Two sets have an intersection of at least |C| - a - a' and a union of at most |C| + b + b', so they
meet the Jaccard threshold if their distances sum to at most (100 - percent) * |C|. Sets within half that
distance therefore form a clique.

This holds for any centre. A poor centre shrinks the clique but never causes false positives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.batches import flatten_lists, stack_lists
from roadtally.operators.skew import skew_join


def compute_majority_centres(docs: DataFrame) -> DataFrame:
    """Compute the ``centre`` of each ``clique``: the ``shingles`` present in more than half of its rows.

    Each clique's input rows must fit in a single task.
    """

    def compute_centre(group: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            flatten_lists(group["shingles"])[0], return_counts=True
        )
        return pa.table(
            {
                "clique": group["clique"][:1],
                "centre": stack_lists([shingles[2 * counts > len(group)]]),
            }
        )

    grouped = docs.select("clique", "shingles").groupBy("clique")
    return grouped.applyInArrow(compute_centre, "clique bigint, centre array<bigint>")


def filter_near_centre(
    candidates: DataFrame, centres: DataFrame, percent: int
) -> DataFrame:
    """Keep candidates whose non-empty ``shingles`` are close enough to their clique's centre, then drop that column."""
    distance = (
        f"100L * (size(centre) - common) + {percent}L * (size(shingles) - common)"
    )
    return (
        skew_join(candidates, centres, "clique")
        .withColumn("common", F.size(F.array_intersect("shingles", "centre")))
        .filter(f"2 * ({distance}) <= {100 - percent}L * size(centre)")
        .drop("shingles", "centre", "common")
    )


def build_clique_links(members: DataFrame) -> DataFrame:
    """Link each member to its clique's minimum id (``relative``) and sum the others' ``copies`` as ``n_links``."""
    totals = members.groupBy("clique").agg(
        F.min("doc_id").alias("relative"), F.sum("copies").alias("total")
    )
    return skew_join(members, totals, "clique").selectExpr(
        "doc_id", "relative", "total - copies AS n_links"
    )
