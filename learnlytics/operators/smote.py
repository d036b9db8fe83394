"""SMOTE: synthetic minority rows on segments between near minority neighbours.

Minority training rows get dense positions, seeded by enrolment; their exact 5 nearest
other minority rows come from the pruned neighbour search. Synthetic row ``s``
takes base ``s mod m`` (so every row is used about equally), a neighbour rank
and a weight ``u`` drawn from seeded hashes of ``s``, and becomes
``x + u * (z - x)``. Everything is joins on positions; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import md5_uniform
from ..session import checkpoint_dir
from .near_rows import nearest_others
from .search import ivf_self_topk
from .split import positions_within

DEFAULT_NEIGHBOURS = 5


def smote(train: DataFrame, label: str = "label", features: str = "features",
          k: int = DEFAULT_NEIGHBOURS, seed: int = 42,
          key_cols: tuple[str, ...] = ("code_module", "code_presentation", "id_student"),
          neighbours: str = "exact") -> DataFrame:
    """Training rows (synthetic false) plus synthetic minority rows until the labels balance.

    ``neighbours`` 'exact' finds each minority row's true nearest neighbours,
    comparing only cells of rows that can hold them; 'approx' uses the
    inverted-file search with a calibrated recall.
    """
    if neighbours not in ("exact", "approx"):
        raise ValueError(f"neighbours must be 'exact' or 'approx', not {neighbours!r}")
    spark = train.sparkSession
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    original = train.withColumn("synthetic", F.lit(False))
    if len(counts) < 2:
        raise ValueError(f"SMOTE needs rows of two labels, found {len(counts)}")
    minority = min(counts, key=lambda v: (counts[v], v))
    majority = max(counts, key=lambda v: (counts[v], -v))
    m, needed = counts[minority], counts[majority] - counts[minority]
    if m < k + 1:
        raise ValueError(f"SMOTE needs at least {k + 1} minority rows, found {m}")
    if needed == 0:
        return original

    rows = positions_within(train.where(F.col(label) == F.lit(minority))
                            .select(*key_cols, features), [], seed, out="pos", key_cols=key_cols)
    checkpoint_dir(spark)
    rows = rows.select("pos", features).checkpoint()
    vectors = rows.select(F.col("pos").alias("id"), F.col(features).alias("vector"))
    if neighbours == "exact":
        near = nearest_others(vectors, k, seed=seed)
    else:
        near = ivf_self_topk(vectors, k, metric="euclidean", exclude_self=True, seed=seed)
    samples = spark.range(needed).select(
        F.col("id").alias("s"),
        (F.col("id") % F.lit(m)).alias("base"),
        (F.floor(md5_uniform(F.lit(seed), F.lit("neighbour"), F.col("id")) * F.lit(k)) + 1)
        .cast("int").alias("nb_rank"),
        md5_uniform(F.lit(seed), F.lit("gap"), F.col("id")).alias("u"))
    picked = samples.join(near.select(F.col("query_id").alias("base"),
                                            F.col("rank").alias("nb_rank"),
                                            F.col("cand_id").alias("nb")),
                          ["base", "nb_rank"])
    x = rows.select(F.col("pos").alias("base"), F.col(features).alias("_x"))
    z = rows.select(F.col("pos").alias("nb"), F.col(features).alias("_z"))
    synth = (picked.join(x, "base").join(z, "nb")
             .select(F.zip_with("_x", "_z", lambda a, b: a + F.col("u") * (b - a))
                     .alias(features)))
    extra = synth.select(*[F.lit(None).cast(train.schema[c].dataType).alias(c)
                           for c in key_cols],
                         F.lit(minority).cast(train.schema[label].dataType).alias(label),
                         F.lit(True).alias("synthetic"), features)
    return original.select(*key_cols, label, "synthetic", features).unionByName(extra)
