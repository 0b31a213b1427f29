"""Allow and block verdicts for urls from stated rules and from mined token combinations.

Urls that a stated rule settles are the labelled examples: frequent combinations of their
tokens that nearly always go with one verdict become rules for all other urls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, path start) of the stated rules.
STATED_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the path, and the path up to query or fragment."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def stated_rule(host: Column, path: Column, rules=STATED_RULES) -> Column:
    """The longest rule that fits host (or a parent domain) and path, as ``rule, verdict``; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """At most nine tokens of a url, each of a different kind, so that few combinations exist."""
    labels = F.split(host, "\\.")
    folders = F.filter(F.split(path, "/"), lambda f: f != "")
    shape = lambda f: F.regexp_replace(f, "[0-9]+", "0")  # numbers count as one token
    kinds = {
        "scheme": F.regexp_extract(url, "^[A-Za-z]+(?=://)", 0),
        "top": F.try_element_at(labels, F.lit(-1)),
        "domain": F.array_join(F.slice(labels, -2, 2), "."),
        "first": F.when(F.size(labels) > 2, F.try_element_at(labels, F.lit(1))),
        "site": F.when(F.size(labels) > 2, F.try_element_at(labels, F.lit(-3))),
        "folder": shape(F.try_element_at(folders, F.lit(1))),
        "page": F.when(F.size(folders) > 1, shape(F.try_element_at(folders, F.lit(-1)))),
        "query": F.regexp_extract(url, r"\?([^=&#]+)", 1),
        "deep": F.when(F.size(folders) > 3, "yes"),
    }
    kinds["domain"] = F.when(F.size(labels) >= 2, kinds["domain"])
    return F.array_compact(F.array(*[F.when(v != "", F.concat(F.lit(k + ":"), v)) for k, v in kinds.items()]))


def mine_rules(examples: DataFrame, min_support: float = 0.005, min_confidence: float = 0.9) -> DataFrame:
    """Token combinations that go with a verdict: ``tokens, verdict, confidence, support``.

    ``examples`` has ``tokens`` and ``verdict``. A combination must occur in ``min_support`` of
    them and go with its verdict in ``min_confidence`` of its cases. Their number is bounded by
    the support and the nine kinds of token, not by the number of urls.
    """
    baskets = examples.select(F.array_append("tokens", F.concat(F.lit("="), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    verdict = F.element_at("consequent", 1)
    rules = model.associationRules.filter(verdict.startswith("=") & ~F.exists("antecedent", lambda t: t.startswith("=")))
    return rules.select(F.array_sort("antecedent").alias("tokens"), F.substring(verdict, 2, 9).alias("verdict"), "confidence", "support")


def judge_urls(pages: DataFrame, rules=STATED_RULES, min_support: float = 0.005, min_confidence: float = 0.9,
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``page_id, url``.

    A stated rule decides first. Otherwise the mined rules whose tokens the url has all decide:
    the most confident one, then the one with more tokens, then more support, then ``block``;
    with none, ``default``. A url that is null or lacks ``://`` has empty host and path.
    Mined rules are looked up by their last token (an inverted index) once per distinct set of
    tokens.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("stated", stated_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "tokens", url_tokens(F.col("host"), F.col("path"), F.coalesce("url", F.lit(""))))
    examples = urls.filter("stated is not null").select("tokens", F.col("stated.verdict").alias("verdict"))
    mined = mine_rules(examples, min_support, min_confidence)
    index = mined.withColumn("token", F.element_at("tokens", -1)).withColumnRenamed("tokens", "needed")
    sets = urls.filter("stated is null").select("tokens").distinct()
    asked = sets.select("tokens", F.explode("tokens").alias("token"))
    fitting = asked.join(F.broadcast(index), "token").filter(F.size(F.array_except("needed", "tokens")) == 0)
    best = fitting.groupBy("tokens").agg(F.max_by("verdict", F.struct(
        "confidence", F.size("needed"), "support", F.col("verdict") == "block")).alias("mined"))
    return urls.join(best, "tokens", "left").select(
        "page_id", "url", "host", "path", F.col("stated.rule").alias("rule"),
        F.coalesce("stated.verdict", "mined", F.lit(default)).alias("verdict"))
