"""Joins that stay fast when one key holds a large share of the rows.

A dimension is broadcast only after a bounded check shows it has at most
``max_rows`` rows (the check reads at most ``max_rows + 1`` rows). A larger
dimension is joined by a shuffle on (key, salt): the heaviest keys of the
probe side, and its NULL keys, are spread over several salts in proportion to
their row counts, and only the dimension rows of those keys are copied once
per salt. A key with very many dimension rows is joined where those rows lie,
by broadcasting its probe rows. A key is heavy from ``rows_per_salt`` rows on, which bounds the list, so
it is broadcast safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_ROWS_PER_SALT = 1_000_000

_KEY_GROUPS = 1 << 14  # that keys are counted in before any is counted by itself

_SALT = "__salt"
_SALTS = "__salts"


def _setting(spark: SparkSession, name: str, default: int) -> int:
    return int(spark.conf.get(f"tiermart.{name}", str(default)))


def broadcast_limit(spark: SparkSession) -> int:
    """The most rows that a join may broadcast."""
    return _setting(spark, "broadcast.maxRows", DEFAULT_BROADCAST_ROWS)


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def heavy_keys(
    df: DataFrame, key: str, rows_per_salt: int
) -> DataFrame:
    """All non-NULL keys that need more than one salt.

    Keys are first counted in a fixed number of groups by their hash. Only those of
    groups with enough rows for a heavy key are counted one by one, so a table of many
    light keys is never shuffled for this. The result has fewer rows than ``df`` has per
    ``rows_per_salt``: ``key`` and ``__salts``, the number of salts.
    """
    keys = df.filter(F.col(key).isNotNull()).select(key, F.pmod(F.xxhash64(key), F.lit(_KEY_GROUPS)).alias("__group"))
    crowded = keys.groupBy("__group").agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > rows_per_salt)
    counts = keys.join(F.broadcast(crowded.select("__group")), "__group", "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    salts = F.ceil(F.col("__n") / F.lit(rows_per_salt)).cast("int")
    return counts.filter(salts > 1).select(key, salts.alias(_SALTS))


def left_lookup(
    probe: DataFrame,
    dim: DataFrame,
    probe_key: str,
    dim_key: str,
    take: Sequence[str],
    max_broadcast_rows: int | None = None,
    key_counts_from: DataFrame | None = None,
    dim_rows: int | None = None,
) -> DataFrame:
    """Left join: every ``probe`` row with ``take`` columns of every matching ``dim`` row.

    Rows without a match keep NULLs; repeated dimension keys multiply rows, as
    a relational left join does. Output columns: ``probe``'s, then ``take``.
    ``key_counts_from`` is a cheaper frame holding the same ``probe_key``
    values (such as the input of an earlier lookup) to find heavy keys in;
    it only sizes the salting, so the result never depends on it.
    ``dim_rows`` is the dimension's row count when it is already known (a
    published table records it); it replaces the bounded counting job.
    """
    spark = probe.sparkSession
    lookup = dim.select(F.col(dim_key).alias("__dim_key"), *[F.col(c) for c in take])
    limit = max_broadcast_rows if max_broadcast_rows is not None else broadcast_limit(spark)
    out = [*[F.col(c) for c in probe.columns], *[F.col(c) for c in take]]
    small = dim_rows <= limit if dim_rows is not None else has_at_most(lookup, limit)
    if small:
        joined = probe.join(F.broadcast(lookup), F.col(probe_key) == F.col("__dim_key"), "left")
        return joined.select(out)

    rows_per_salt = _setting(spark, "skew.rowsPerSalt", DEFAULT_ROWS_PER_SALT)
    crowded = heavy_keys(lookup, "__dim_key", rows_per_salt).select(F.col("__dim_key").alias("__crowded"))
    if not crowded.isEmpty():
        # Dimension rows of a heavy key stay where they are, and the few probe rows of that key come to them.
        marked = probe.join(F.broadcast(crowded), F.col(probe_key) == F.col("__crowded"), "left")
        few = marked.filter("__crowded IS NOT NULL").drop("__crowded")
        if has_at_most(few, limit):
            multiplied = lookup.join(F.broadcast(few), F.col(probe_key) == F.col("__dim_key")).select(out)
            others = lookup.join(F.broadcast(crowded), F.col("__dim_key") == F.col("__crowded"), "left_anti")
            rest = marked.filter("__crowded IS NULL").drop("__crowded")
            return _salted_lookup(rest, others, probe_key, out, key_counts_from, rows_per_salt).unionByName(multiplied)
    return _salted_lookup(probe, lookup, probe_key, out, key_counts_from, rows_per_salt)


def _salted_lookup(
    probe: DataFrame, lookup: DataFrame, probe_key: str, out: list[Column], key_counts_from: DataFrame | None, rows_per_salt: int
) -> DataFrame:
    """A left join by shuffle, in which heavy keys of ``probe`` and its NULL keys are spread over salts."""
    spark = probe.sparkSession
    hot = heavy_keys(
        key_counts_from if key_counts_from is not None else probe,
        probe_key,
        rows_per_salt,
    )
    hot = hot.select(F.col(probe_key).alias("__hot_key"), F.col(_SALTS))
    null_salts = max(1, bucket_hint(spark))
    salted_probe = (
        probe.join(F.broadcast(hot), F.col(probe_key) == F.col("__hot_key"), "left")
        .withColumn(
            _SALT,
            F.when(
                F.col(probe_key).isNull(),
                F.pmod(F.xxhash64(*[F.col(c) for c in probe.columns]), F.lit(null_salts)),
            )
            .when(
                F.col(_SALTS).isNotNull(),
                F.pmod(F.xxhash64(*[F.col(c) for c in probe.columns]), F.col(_SALTS)),
            )
            .otherwise(F.lit(0))
            .cast("int"),
        )
    )
    salted_dim = (
        lookup.join(F.broadcast(hot), F.col("__dim_key") == F.col("__hot_key"), "left")
        .withColumn(
            _SALT,
            F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1)),
        )
        .drop(_SALTS, "__hot_key")
    )
    joined = salted_probe.join(
        salted_dim,
        (F.col(probe_key) == F.col("__dim_key")) & (salted_probe[_SALT] == salted_dim[_SALT]),
        "left",
    )
    return joined.select(out)


def bucket_hint(spark: SparkSession) -> int:
    """How many ways rows without a key are spread: the shuffle parallelism."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
