"""Benchmark decontamination by winnowed fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import broadcast_bounded
from .cleaning import bind
from .scratch import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Words of digits, letters and non-ASCII characters; only A-Z are lower-cased."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def fingerprints(words: Column, span: int) -> Column:
    """Winnowed fingerprints of a word array, with the words around them.

    Of the hashes of all runs of ``k`` words, each window of ``span`` words
    keeps the smallest (the first of equals). Two texts that share ``span``
    consecutive words therefore share a fingerprint within them. An element
    has the hash as ``print``, its place as ``at``, and the words ``before``
    (backwards) and ``after`` it, as far as such a window reaches.
    """
    k = min(5, (span + 1) // 2)
    width = span - k + 1

    def pick(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - k), lambda i: F.struct(
            F.xxhash64(*[F.get(w, i + j) for j in range(k)]).alias("print"), i.alias("at")))
        lowest = bind(hashes, lambda h: F.transform(
            F.sequence(F.lit(1), F.size(h) - width + 1), lambda i: F.array_min(F.slice(h, i, width))))
        new = bind(lowest, lambda m: F.filter(m, lambda x, i: (i == 0) | (x["at"] != F.get(m, i - 1)["at"])))
        return F.transform(new, lambda x: F.struct(
            x["print"].alias("print"), x["at"].alias("at"),
            F.reverse(F.slice(w, F.greatest(x["at"] - width + 2, F.lit(1)), F.least(x["at"], F.lit(width - 1))))
            .alias("before"),
            F.slice(w, x["at"] + 1, span).alias("after")))

    return bind(words, lambda w: F.when(F.size(w) >= span, pick(w)))


def _equal_from_start(a: Column, b: Column) -> Column:
    return bind(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))),
                lambda e: F.when(F.array_contains(e, False), F.array_position(e, False) - 1).otherwise(F.size(e)))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", *, span: int = 13,
                      contaminated_share: float = 0.05) -> DataFrame:
    """Overlap of documents with benchmark items: ``id, n_words, n_hit, items, contaminated``.

    A window is ``span`` consecutive words of an item, or a whole shorter item.
    Document words inside any occurrence of a window are hit (``n_hit``), and
    ``items`` lists the items with such windows, sorted as strings. A document
    is contaminated if at least ``contaminated_share`` of its words are hit.

    Documents and items are reduced to winnowed fingerprints, which are joined;
    each common fingerprint is extended, word by word, to both sides, and
    counts if the common run is a window at least. No shared window is missed.

    One row per document. Rows with the same id and text share their result. A
    null text has no words, and neither documents nor items without words
    match. An item without an id makes hits but is not listed. Further columns
    of both tables are ignored; either table may be empty.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), plain_words(F.col(item_text_col)).alias("w"))
    items = saved(items.where(F.size("w") > 0).withColumn("span", F.least(F.size("w"), F.lit(span))), "items")
    spans = [r[0] for r in items.select("span").distinct().collect()]
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    counts = rows.select("id", "hash", F.coalesce(F.size(F.when(F.col("text").isNotNull(), plain_words(F.col("text")))),
                                                  F.lit(0)).cast("long").alias("n_words"))
    if not spans:
        return counts.select(F.col("id").alias(id_col), "n_words", F.lit(0).cast("long").alias("n_hit"),
                             F.array().cast("array<string>").alias("items"), F.lit(False).alias("contaminated"))
    hits = None
    for length in sorted(spans):
        theirs = broadcast_bounded(saved(
            items.where(F.col("span") == length)
            .select("item", F.explode(fingerprints(F.col("w"), length)).alias("i"))
            .select("item", F.col("i.print").alias("print"), "i"), "fingerprints"), max_rows=200_000)
        found = (rows.where(F.col("text").isNotNull())
                 .select("id", "hash", F.explode(fingerprints(plain_words(F.col("text")), length)).alias("d"))
                 .withColumn("print", F.col("d.print")).join(theirs, "print")
                 .select("id", "hash", "item", F.col("d.at").alias("at"),
                         _equal_from_start(F.col("d.before"), F.col("i.before")).alias("back"),
                         _equal_from_start(F.col("d.after"), F.col("i.after")).alias("on"))
                 .where(F.col("back") + F.col("on") >= length)
                 .select("id", "hash", "item", (F.col("at") - F.col("back")).alias("start"),
                         (F.col("at") + F.col("on")).alias("end")))
        hits = found if hits is None else hits.unionByName(found)
    hits = saved(hits, "hits")
    listed = hits.groupBy("id", "hash").agg(F.array_sort(F.collect_set("item")).alias("items"))
    runs = hits.groupBy("id", "hash", "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("id", "hash").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hit = (runs.select("id", "hash", F.greatest(fresh, F.lit(0)).alias("fresh"))
           .groupBy("id", "hash").agg(F.sum("fresh").alias("n_hit")))
    summed = hit.alias("h").join(listed.alias("l"), F.col("h.id").eqNullSafe(F.col("l.id"))
                                 & (F.col("h.hash") == F.col("l.hash"))).select("h.*", "items")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (counts.alias("c").join(summed.alias("s"), F.col("c.id").eqNullSafe(F.col("s.id"))
                                   & (F.col("c.hash") == F.col("s.hash")), "left")
            .select(F.col("c.id").alias(id_col), "n_words", n_hit.cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (n_hit >= contaminated_share * F.col("n_words"))).alias("contaminated")))
