"""URL filtering by listed rules, and by association rules mined from what the list decides.

Each URL is a set of tokens: its host's labels and its path's words.  Spark's FP-growth
mines the token combinations that go with one verdict among the URLs that listed
rules decide.  Combinations with enough support and confidence judge the other URLs,
which find them through an index on each combination's rarest token.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm.storage import small_side, stored
from fareloom.sources.tables import read_table

LABELS = {"allow": "verdict=allow", "block": "verdict=block"}
LISTED_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
                ("com/fr/", "allow"), ("com/de/", "block")]


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, or null.

    A rule ``host/path`` fits its host and all subdomains if the path starts with the rule's.
    """
    found = F
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found = found.when(fits, F.lit(rule))
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: host labels, and path words without their digits' values."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(path, r"[^\p{L}\p{N}]+"),
                        lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"\p{N}+", "0")))
    return F.array_distinct(F.filter(F.concat(labels, words), lambda x: ~x.isin("host:", "path:")))


def mined_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """``(antecedent, verdict, confidence, support)`` from ``labelled`` (tokens, verdict)."""
    marks = F.when(F.col("verdict") == "allow", LABELS["allow"]).otherwise(LABELS["block"])
    baskets = labelled.select(F.array_append("tokens", marks).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    ends = F.col("consequent")[0]
    return model.associationRules.where(ends.isin(*LABELS.values())) \
        .select(F.sort_array("antecedent").alias("antecedent"), F.substring_index(ends, "=", -1).alias("verdict"),
                "confidence", "support")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               min_support: float = 0.002, min_confidence: float = 0.9) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for every URL.

    ``rules`` lists ``(host/path, allow or block)``.  A URL that no listed rule fits gets the verdict
    of the most confident mined rule among its tokens (ties: more tokens, then more support, then block),
    and ``allow`` if there is none.  A null URL, or one without ``://``, has an empty host and path and is
    allowed.  Ids must be unique.  An empty table gives an empty result.
    """
    kinds = F.create_map(*[F.lit(x) for rule in rules for x in rule])
    split = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"))
    parsed = stored(split.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
                    .withColumn("verdict", kinds[F.col("rule")])
                    .withColumn("tokens", url_tokens(F.col("host"), F.col("path"))), "urls")
    labelled = parsed.where("verdict is not null")
    if labelled.isEmpty():
        return parsed.select(F.col("id").alias(id_col), "host", "path", "rule", F.lit("allow").alias("verdict"))
    mined = stored(mined_rules(labelled, min_support, min_confidence), "url-rules")
    common = labelled.select(F.explode("tokens").alias("token")).groupBy("token").count()
    index = stored(mined.select("*", F.explode("antecedent").alias("token")).join(common, "token")
                   .groupBy("antecedent", "verdict", "confidence", "support")
                   .agg(F.min(F.struct("count", "token")).alias("rarest"))
                   .groupBy(F.col("rarest.token").alias("token"))
                   .agg(F.collect_list(F.struct("confidence", F.size("antecedent").alias("n"), "support",
                                                "verdict", "antecedent")).alias("rules")), "rule-index")
    open_urls = parsed.where("verdict is null").select("id", "tokens", F.explode("tokens").alias("token"))
    fitting = F.filter("rules", lambda r: F.size(F.array_except(r["antecedent"], F.col("tokens"))) == 0)
    best = F.array_max(F.transform(fitting, lambda r: F.struct(r["confidence"], r["n"], r["support"], r["verdict"])))
    judged = open_urls.join(small_side(index, 64 + 200 * F.size("rules")), "token") \
        .select("id", best.alias("best")).groupBy("id").agg(F.max("best").alias("best"))
    return parsed.join(judged, "id", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce("verdict", "best.verdict", F.lit("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which listed rule if any."""
    return judge_urls(read_table(spark, tables, "pages"), LISTED_RULES)
