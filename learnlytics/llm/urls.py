"""URL filtering by rules and by learned path templates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import broadcast_bounded
from .decontamination import LOWER, UPPER
from .scratch import saved

#: Verdicts by host and start of the path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain, and a path that starts as its own does."""
    def fits(rule: str) -> Column:
        domain, slash, rest = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)

    longest = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(rule), rule) for rule in longest], F.lit(None).cast("string"))


def path_templates(shapes: DataFrame, depth: int, similar: float) -> DataFrame:
    """Grow the template tree of every host, from the root down.

    ``shapes`` counts pages that rules judge (``labelled``), and those that
    they block, by ``host`` and ``segments``. Below each branch, segments whose
    share of blocked pages does not differ from that of their siblings by more
    than ``similar`` standard deviations become one wildcard. Only labelled
    pages are compared. Segments without any say nothing about the others, nor
    the others about them: they become a wildcard of their own, ``?``.
    """
    rows = shapes.withColumn("template", F.lit(""))
    for level in range(depth):
        rows = rows.withColumn("segment", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
        branch = rows.groupBy("host", "template", "segment").agg(
            F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))
        parent = rows.groupBy("host", "template").agg(F.sum("labelled").alias("all_n"), F.sum("blocked").alias("all_b"))
        n, rest_n = F.greatest("n", F.lit(1)), F.greatest(F.col("all_n") - F.col("n"), F.lit(1))
        usual = F.col("all_b") / F.greatest("all_n", F.lit(1))
        spread = F.sqrt(usual * (1 - usual) * (1 / n + 1 / rest_n))
        apart = F.abs(F.col("b") / n - (F.col("all_b") - F.col("b")) / rest_n) > similar * spread
        own = (F.col("all_n") > F.col("n")) & apart
        named = branch.join(parent, ["host", "template"]).select(
            "host", "template", "segment",
            F.when(F.col("segment") == "", "").when(F.col("n") == 0, "?").when(own, F.col("segment"))
            .otherwise("*").alias("name"))
        rows = saved(rows.join(named, ["host", "template", "segment"])
                     .withColumn("template", F.when(F.col("name") == "", F.col("template"))
                                 .otherwise(F.concat("template", F.lit("/"), "name")))
                     .drop("segment", "name"), "templates")
    return rows


def filter_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", *,
                rules: Mapping[str, str] = RULES, depth: int = 4, similar: float = 3.0,
                strength: float = 10.0, most_blocked: float = 0.5) -> DataFrame:
    """Verdict for every page: ``id, host, path, rule, verdict, template, purity``.

    The longest fitting rule decides (see ``matching_rule``). Pages that rules
    judge are the labels for the others: paths are reduced to the templates of
    a tree per host (see ``path_templates``; segments with a digit are
    wildcards from the start, and those below ``depth`` don't count). A
    template is rejected if more than ``most_blocked`` of its labelled pages
    are blocked, smoothed by ``strength`` pages with the host's share of
    blocked pages. Where a template has no labelled pages, those with the same
    generalised path on other hosts speak for it, against ``strength`` allowed
    pages. If there are none either, it has no ``purity`` and is allowed.

    A null url or one without ``://`` has an empty host and path. One row per
    input row, repeated rows included; further columns are ignored.
    """
    parts = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"))
    shape = F.transform(F.array_remove(F.split("path", "/"), ""), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    judged = parts.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"),
                          F.slice(shape, 1, depth).alias("segments"))
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    judged = saved(judged.withColumn("by_rule", F.when(F.col("rule").isNotNull(), by_rule)), "urls")
    shapes = judged.groupBy("host", "segments").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("by_rule") == "block").alias("blocked"),
        F.count("by_rule").alias("labelled"))
    tree = path_templates(shapes, depth, similar)
    hosts = tree.groupBy("host").agg((F.sum("blocked") / F.sum("pages")).alias("usual"))
    smoothed = (F.sum("blocked") + strength * F.first("usual")) / (F.sum("labelled") + strength)
    purity = F.when(F.sum("labelled") > 0, smoothed)
    scored = tree.join(hosts, "host").groupBy("host", "template").agg(purity.alias("purity"))
    elsewhere = (shapes.where("labelled > 0 and size(segments) > 0").groupBy("segments")
                 .agg((F.sum("blocked") / (F.sum("labelled") + strength)).alias("elsewhere")))
    known = broadcast_bounded(saved(
        tree.select("host", "segments", "template").join(scored, ["host", "template"]).join(elsewhere, "segments", "left")
        .select("host", "segments", "template", F.coalesce("purity", "elsewhere").alias("purity")), "purity"))
    return (judged.join(known, ["host", "segments"])
            .select(F.col("id").alias(id_col), "host", "path", "rule",
                    F.coalesce("by_rule", F.when(F.col("purity") > most_blocked, "block").otherwise("allow"))
                    .alias("verdict"), "template", "purity"))
