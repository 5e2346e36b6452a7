"""Customer numbers that the CRM doesn't know, matched to nearly equal ones.

Two numbers that are at most two edits apart become equal once up to two
characters are left out of each. So every number is listed under all it can
become that way, and only numbers that share such a rest are compared. Rests
keep almost the whole number, which leaves no list with many numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermart.functions import join_key

MOST_EDITS = 2


def shortened(text: Column, most: int) -> Column:
    """An array of all distinct texts that ``text`` becomes by leaving out up to ``most`` characters."""
    size = lambda t: F.length(t)
    without = lambda t: F.when(
        size(t) > 0,
        F.transform(F.sequence(F.lit(1), F.greatest(size(t), F.lit(1))), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, size(t)))),
    ).otherwise(F.array(F.lit("")))
    found = F.array(text)
    for _ in range(most):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without))))
    return found


def match_erp_customers(demographics: DataFrame, customers: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """For each ERP customer number unknown to the CRM, the CRM numbers it most likely means.

    Takes silver demographics and customers. Candidates are CRM numbers
    without demographics; of those within ``most_edits`` inserted, deleted or
    replaced characters, the nearest stay, ties included. ``candidate_count``
    is 1 for a clear match. Case and trailing spaces don't count.
    """
    numbers = lambda df, column: df.select(join_key(column).alias(column)).dropna().distinct()
    erp, crm = numbers(demographics, "cid"), numbers(customers, "cst_key")
    unknown = erp.join(crm, F.col("cid") == F.col("cst_key"), "left_anti")
    free = crm.join(erp, F.col("cid") == F.col("cst_key"), "left_anti")
    # Hashes of the rests are enough to meet; the edits are counted afterwards.
    listed = lambda df, column: df.select(column, F.explode(F.transform(shortened(F.col(column), most_edits), lambda rest: F.xxhash64(rest))).alias("rest"))
    pairs = listed(unknown, "cid").join(listed(free, "cst_key"), "rest").select("cid", "cst_key").distinct()
    near = pairs.withColumn("edits", F.levenshtein("cid", "cst_key")).filter(F.col("edits") <= most_edits)
    least = near.groupBy("cid", "edits").agg(F.count(F.lit(1)).alias("n")).groupBy("cid").agg(F.min(F.struct("edits", "n")).alias("best"))
    return near.join(least, "cid").filter("edits = best.edits").select("cid", "cst_key", "edits", F.col("best.n").alias("candidate_count"))
