"""URL filtering by host rules and, where no rule fits, by a tree of path templates.

Per host, path segments that vary become ``*``: those with digits, and those that are rare at their place.
Frequent segments stay branches of their own, however many rare ones stand beside them. Paths of any depth are
followed to their end. URLs that a rule decides serve as labels. Sibling templates are merged as long as their
numbers of blocked and allowed labels don't differ by more than chance would explain.

A path's own labels decide first. Beside them stands one label at the rate of the other paths of its merged
template, where each labelled path has one vote, next to two neutral votes. So one large blocked section says
little about its neighbours, but several blocked ones do. A path is rejected when its rate reaches ``purity``.

A null URL, or one without ``://``, has an empty host and path, fits no rule and is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weave.llm.text import lower_ascii
from weave.session import work_dir

# Rates further apart than this many standard errors are taken as different.
DIFFERENT = 1.96


def url_host(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` -> verdict) that fits, or null; a tie goes to the earlier one.

    A rule fits its host and all subdomains when the path starts with the rule's path.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, _, rest = rule.partition("/")
        on_host = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(on_host & path.startswith(f"/{rest}"), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def path_templates(urls: DataFrame, max_branches: int) -> DataFrame:
    """Per (host, shape): label counts and ``node``, the shape with rare segments generalised.

    A segment is rare when one URL alone has it, or less than one in ``max_branches`` of the URLs at its place.
    Each step follows every path over all segments that the paths at its place share, and over the one after
    them. So the number of steps is how often paths part, not how long they are.
    """
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("rule").alias("labelled"), F.count_if(F.col("verdict") == "block").alias("blocked")
    )
    parts = F.filter(F.split("shape", "/"), lambda s: s != "")
    # Later steps read this small table several times; without the checkpoint each would count the URLs again.
    work_dir(urls.sparkSession)
    tree = shapes.withColumn("rest", parts).withColumn("node", F.lit("")).checkpoint()
    while not (going := tree.filter(F.size("rest") > 0)).isEmpty():
        # What the first and the last path in order share, all paths between them share too.
        same = F.zip_with(F.min("rest"), F.max("rest"), lambda a, b: a.eqNullSafe(b))
        places = going.groupBy("host", "node").agg(F.array_position(same, False).alias("parting"), F.sum("pages").alias("urls"))
        shared = F.when(F.col("parting") == 0, F.size("rest")).otherwise(F.col("parting") - 1).cast("int")
        known = F.transform(F.slice("rest", 1, shared), lambda s: F.when(F.col("urls") > 1, s).otherwise("*"))
        going = going.join(places, ["host", "node"]).select(
            "host", "shape", "pages", "labelled", "blocked",
            F.concat("node", F.array_join(F.transform(known, lambda s: F.concat(F.lit("/"), s)), "")).alias("node"),
            F.get("rest", shared).alias("part"), F.slice("rest", shared + 2, F.size("rest")).alias("rest"),
        )
        branches = going.filter("part is not null").groupBy("host", "node", "part").agg(F.sum("pages").alias("n"))
        totals = branches.groupBy("host", "node").agg(F.sum("n").alias("total"))
        frequent = (
            branches.join(totals, ["host", "node"])
            .filter((F.col("n") > 1) & (F.col("n") * max_branches >= F.col("total")))
            .select("host", "node", "part", F.lit(True).alias("frequent"))
        )
        step = F.when(F.col("part").isNull(), "").when(F.col("frequent"), F.concat(F.lit("/"), "part")).otherwise("/*")
        going = going.join(frequent, ["host", "node", "part"], "left").withColumn("node", F.concat("node", step)).drop("part", "frequent")
        tree = tree.filter(F.size("rest") == 0).unionByName(going).checkpoint()
    return tree.drop("rest", "pages")


def merged_siblings(nodes: DataFrame) -> DataFrame:
    """``host``, ``node`` and ``merged``, a number that sibling templates with compatible label counts share.

    ``nodes`` has host, node, parent, n (labels) and bad (blocked ones). Siblings join in the order of their rates
    until one differs from all that joined before it. Those without labels have nothing to compare and join each
    other. A parent has at most ``max_branches`` frequent branches and one for the rest, so its list is short.
    """
    rate = F.when(F.col("n") > 0, F.col("bad") / F.col("n")).otherwise(-1.0)
    siblings = F.sort_array(F.collect_list(F.struct(rate.alias("rate"), "node", "n", "bad")))

    def join(so_far: Column, s: Column) -> Column:
        n, bad = so_far["n"], so_far["bad"]
        pooled = (bad + s["bad"] + 1) / (n + s["n"] + 2)
        before = F.greatest(n, F.lit(1))
        error = F.sqrt(pooled * (1 - pooled) * (1 / before + 1 / F.greatest(s["n"], F.lit(1))))
        apart = (s["n"] > 0) & ((n == 0) | (s["rate"] - bad / before > DIFFERENT * error))
        merged = so_far["merged"] + apart.cast("int")
        return F.struct(
            (F.when(apart, 0).otherwise(n) + s["n"]).alias("n"), (F.when(apart, 0).otherwise(bad) + s["bad"]).alias("bad"),
            merged.alias("merged"), F.concat(so_far["found"], F.array(F.struct(s["node"].alias("node"), merged.alias("merged")))).alias("found"),
        )

    start = F.expr("struct(0L as n, 0L as bad, 0 as merged, cast(array() as array<struct<node:string,merged:int>>) as found)")
    groups = nodes.groupBy("host", "parent").agg(siblings.alias("siblings"))
    return groups.select("host", F.inline(F.aggregate("siblings", start, join)["found"]))


def template_verdicts(templates: DataFrame, purity: float) -> DataFrame:
    """Per (host, shape): ``rejected``, from its own labels and the votes of its merged sibling templates."""
    voted = (F.col("labelled") > 0).cast("int")
    share = F.when(F.col("labelled") > 0, F.col("blocked") / F.col("labelled")).otherwise(0.0)
    nodes = templates.groupBy("host", "node").agg(
        F.sum("labelled").alias("n"), F.sum("blocked").alias("bad"), F.sum(voted).alias("voters"), F.sum(share).alias("votes")
    )
    nodes = nodes.withColumn("parent", F.regexp_extract("node", r"^(.*)/", 1))
    nodes = nodes.join(merged_siblings(nodes), ["host", "node"])
    merged = nodes.groupBy("host", "parent", "merged").agg(F.sum("voters").alias("voters"), F.sum("votes").alias("votes"))
    votes = nodes.select("host", "node", "parent", "merged").join(merged, ["host", "parent", "merged"])
    others = (F.col("votes") - share + 1) / (F.col("voters") - voted + 2)
    rate = (F.col("blocked") + others) / (F.col("labelled") + 1)
    return templates.join(votes, ["host", "node"]).select("host", "shape", "node", (rate >= purity).alias("rejected"))


def judge_urls(
    pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
    purity: float = 0.8, max_branches: int = 100,
) -> DataFrame:
    """One row per row of ``pages``: ``id_col``, host, path, rule, verdict (``allow`` or ``block``), template.

    The templates are counted over all pages, but only (host, shape) pairs, not URLs, are joined.
    """
    url = F.col(url_col)
    host, path = url_host(url), url_path(url)
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path")).withColumn(
        "rule", fitting_rule(F.col("host"), F.col("path"), rules)
    )
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    urls = urls.withColumn("verdict", by_rule[F.col("rule")] if rules else F.lit(None).cast("string"))
    urls = urls.withColumn("shape", F.regexp_replace("path", r"[^/]*[0-9][^/]*", "*"))
    judged = template_verdicts(path_templates(urls, max_branches), purity)
    return urls.join(judged, ["host", "shape"], "left").select(
        id_col, "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"),
        F.col("node").alias("template"),
    )
