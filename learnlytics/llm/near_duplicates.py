"""Near-duplicate documents by n-gram Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .minhash import near_groups
from .scratch import saved


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                      words: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Class of near-identical documents for every document: ``id, class_id, n_links``.

    Two documents are linked when their texts are equal or when the Jaccard
    similarity of their sets of ``words``-word shingles is at least
    ``threshold`` (see ``near_groups``). Classes are what links connect;
    ``class_id`` is the smallest id in the class and ``n_links`` the number of
    other documents linked to this one, copies included. Equal texts are never
    expanded into pairs.

    One row per input row, repeated rows included. A null text has no links
    and its own id as class; equal texts without words (the empty one, say) are
    copies of each other. A null id stays null and never names a class unless
    the class has no other id. Further columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"),
                       F.col(text_col).alias("text"))
    rows = rows.withColumn("key", F.when(F.col("text").isNotNull(), F.col("hash")))
    groups = near_groups(rows.select("key", "text"), words=words, threshold=threshold, recall=recall)
    keyed = saved(rows.select("id", "key"), "documents")
    copies = (keyed.where("key is not null").groupBy("key")
              .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least")))
    classes = saved(copies.join(groups, "key", "left")
                    .select("key", F.coalesce("root", "key").alias("root"), "least",
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    names = classes.groupBy("root").agg(F.min("least").alias("class_id"))
    return (keyed.join(classes.join(names, "root").select("key", "class_id", "n_links"), "key", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
