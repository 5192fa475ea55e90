"""Judge web addresses by explicit rules, and elsewhere by the labelled purity of their path templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Pages that a segment needs to stand for itself; standard errors by which its outcomes must differ from its siblings'.
LEAST_PAGES, DIFFERENCE = 20, 3.0
#: Levels of a path that a template tells apart; what lies deeper counts as one.
DEPTH = 5
#: Labelled pages that the usual share of blocked ones counts for, and the smoothed share from which a template is rejected.
PRIOR_PAGES, PURITY = 10.0, 0.9
#: Pieces that the rows of one host and template are dealt into before they meet a small table.
SALTS = 16


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, A to Z in small letters; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, bool]) -> Column:
    """The longest rule, such as example.com/en/, that fits a host or its subdomains and the start of the path; else null."""
    def fits(rule: str) -> Column:
        site, slash, start = rule.partition("/")
        return ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))], F.lit(None).cast("string"))


def salted_join(rows: DataFrame, small: DataFrame, keys: list[str], spread: Column) -> DataFrame:
    """A left join in which the rows of one key are dealt over several tasks; keys are not null."""
    copies = small.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int")).join(
        copies, [*keys, "salt"], "left").drop("salt")


def path_templates(pages: DataFrame, folder: str, least_pages: int = LEAST_PAGES, difference: float = DIFFERENCE,
                   depth: int = DEPTH) -> DataFrame:
    """Grow a tree of path templates per host.

    pages has host, path and blocked (boolean; null: not labelled). Digits are taken as equal from the start. Then,
    level by level, a segment of a path keeps its name under its parent template only if it has least_pages pages and
    the outcomes of these (blocked, allowed, unlabelled) differ from those of all the parent's pages by `difference`
    standard errors. All others are variable, or like their siblings: they merge into one branch, *. Returns one row
    per host and shape of a path: host, shape, template, pages, blocked, allowed. folder is a new shared folder for
    the tree's levels.
    """
    spark = pages.sparkSession
    (pages.select("host", F.regexp_replace("path", "[0-9]+", "0").alias("shape"), "blocked").groupBy("host", "shape")
     .agg(F.count("*").alias("pages"), F.count_if("blocked").alias("blocked"), F.count_if(~F.col("blocked")).alias("allowed"))
     .withColumn("template", F.lit("")).write.parquet(f"{folder}/0"))
    shapes = spark.read.parquet(f"{folder}/0")
    segments = F.split("shape", "/")
    deepest = shapes.agg(F.max(F.size(segments))).first()[0] or 1
    for level in range(1, min(depth, deepest - 1) + 1):
        # The part before the first slash is empty. Paths that end above this level have no segment here.
        placed = shapes.withColumn("segment", F.get(segments, F.lit(level)))
        own = placed.where("segment is not null").groupBy("host", "template", "segment").agg(
            *[F.sum(c).alias(c) for c in ("pages", "blocked", "allowed")])
        every = own.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("pages", "blocked", "allowed")])
        apart = F.lit(False)
        for outcome in ("blocked", "allowed"):
            usual = F.col(f"all_{outcome}") / F.col("all_pages")
            error = F.sqrt(usual * (1 - usual) / F.col("pages"))
            apart = apart | (F.abs(F.col(outcome) / F.col("pages") - usual) > difference * error)
        named = salted_join(own.where(F.col("pages") >= least_pages), every, ["host", "template"], F.col("segment")).where(
            apart).select("host", "template", "segment", F.lit(True).alias("named"))
        name = F.when(F.col("segment").isNull(), F.lit("")).otherwise(
            F.concat(F.lit("/"), F.when(F.col("named"), F.col("segment")).otherwise("*")))
        salted_join(placed, named, ["host", "template", "segment"], F.col("shape")).select(
            "host", "shape", F.concat("template", name).alias("template"), "pages", "blocked", "allowed").write.parquet(
            f"{folder}/{level}")
        shapes = spark.read.parquet(f"{folder}/{level}")
    return shapes


def judge_urls(pages: DataFrame, rules: dict[str, bool], folder: str, prior_pages: float = PRIOR_PAGES,
               purity: float = PURITY, id: str = "page_id", url: str = "url") -> DataFrame:
    """Allow or block every address.

    rules maps rules such as net/es/ to whether they allow. A rule fits its host and all subdomains if the path starts
    like the rule's; the longest wins. The pages that rules decide are the labels for the others: a template of paths
    whose labelled pages are nearly all blocked is rejected with all its pages. The share is smoothed: the whole
    table's share of blocked pages counts like prior_pages more pages, so that a few labels reject nothing. Returns one
    row per input row: id, host, path, rule (null if none fits), template (null where a rule decides) and verdict.
    Null addresses and those without :// have an empty host and path, and are allowed unless they are rejected as a template.
    """
    allowed = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,boolean>")
    rows = pages.select(F.col(id).alias("id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = rows.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    shapes = path_templates(rows.select("host", "path", (~F.try_element_at(allowed, F.col("rule"))).alias("blocked")), folder)
    usual = shapes.agg(F.coalesce(F.try_divide(F.sum("blocked"), F.sum(F.col("blocked") + F.col("allowed"))), F.lit(0.0))).first()[0]
    rejected = shapes.groupBy("host", "template").agg(F.sum("blocked").alias("b"), F.sum("allowed").alias("a")).where(
        (F.col("b") + prior_pages * usual) / (F.col("b") + F.col("a") + prior_pages) >= purity).select(
        "host", "template", F.lit(True).alias("rejected"))
    judged = salted_join(shapes.select("host", "shape", "template"), rejected, ["host", "template"], F.col("shape"))
    shape = F.regexp_replace("path", "[0-9]+", "0")
    found = salted_join(rows.withColumn("shape", shape), judged, ["host", "shape"], F.struct("id", "path"))
    verdict = F.coalesce(F.try_element_at(allowed, F.col("rule")), F.col("rejected").isNull())
    return found.select(F.col("id").alias(id), "host", "path", "rule", F.when(F.col("rule").isNull(), F.col("template")).alias("template"),
                        F.when(verdict, "allow").otherwise("block").alias("verdict"))
