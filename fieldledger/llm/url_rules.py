"""Allow and block rules for URLs, applied by a sort-merge sweep.

A rule names a host and the start of a path and covers the host with all its subdomains. Written as
``host labels in reverse order``, a space, and the path, all URLs that a rule covers under one host
form an interval of the sorted keys. Intervals of one host are nested or apart, so a sweep over the
sorted keys needs only the stack of rules that are open: a URL gets the innermost one whose text its
key starts with. Rules and URLs are sorted together into ranges, so a host with a third of all URLs
is spread over many tasks, and the stack that is open where a range begins is carried over to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.llm.tables import read_table
from fieldledger.operators.common import materialize

RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case;
    empty for a missing URL or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit(" "), path)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """For each rule's key the stack of rules open there, outermost first and the rule itself last.

    ``rules`` has host, path and verdict. Of rules for the same host and path, block wins.
    """
    keyed = (rules.select(_key(_labels(F.lower("host")), F.col("path")).alias("key"),
                          F.concat(F.lower("host"), F.col("path")).alias("rule"), "verdict")
             .groupBy("key", "rule").agg(F.max("verdict").alias("verdict")))
    entry = F.struct(F.length("key").alias("size"), "key", "rule", "verdict")
    # A rule is open at another's key if its own key is a prefix of that.
    prefixes = keyed.select(F.col("key").alias("at"), F.explode(
        F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring(F.col("key"), F.lit(1), n))).alias("key"))
    return prefixes.join(keyed, "key").groupBy("at").agg(F.sort_array(F.collect_list(entry)).alias("stack"))


def _sweep(urls: DataFrame, stacks: DataFrame) -> DataFrame:
    """Join each URL key with the stack of the last rule at or before it in sort order."""
    merged = (urls.select("key", F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"), "host", "path")
              .union(stacks.select("at", "stack", F.lit(None), F.lit(None))))
    ranged = materialize(
        merged.repartitionByRange("key", F.col("stack").isNull()).withColumn("range", F.spark_partition_id()))
    order = Window.partitionBy("range").orderBy("key", F.col("stack").isNull())
    last = F.last("stack", ignorenulls=True)
    # One row per range; the ranges before it decide which stack is open where it begins.
    ends = ranged.groupBy("range").agg(F.max(F.when(F.col("stack").isNotNull(), F.struct("key", "stack"))).alias("end"))
    opened = ends.select("range", F.max("end").over(
        Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))["stack"].alias("opened"))
    swept = ranged.withColumn("open", last.over(order)).filter("host is not null")
    return (swept.join(F.broadcast(opened), "range")
            .select("host", "path", "key", F.coalesce("open", "opened").alias("open")))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (its host and path) and ``verdict`` to every row.

    Of the rules that fit a URL the one with the longest text wins, at equal length the one with the longer
    host. URLs that no rule fits get no rule and the default verdict. Every row stays, repeated ones too;
    columns already named so are replaced.
    """
    parsed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    distinct = parsed.select("host", "path").filter("host <> ''").distinct()
    # A rule for a domain covers its subdomains, so a URL is looked up under each domain above its host.
    labels = _labels(F.col("host"))
    looked_up = distinct.select("host", "path", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: _key(F.slice(labels, F.lit(1), n), F.col("path")))).alias("key"))
    fitting = F.filter("open", lambda rule: F.startswith(F.col("key"), rule["key"]))
    best = (_sweep(looked_up, rule_stacks(rules)).select("host", "path", F.try_element_at(fitting, F.lit(-1)).alias("best"))
            .filter("best is not null")
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("best.rule"), F.instr("best.key", " "), "best.rule", "best.verdict"))
                 .alias("best")))
    return (parsed.join(best, ["host", "path"], "left")
            .select(*[F.col(c) for c in parsed.columns], F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each stored page may be used, and the URL rule that says so."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url").select(
        "page_id", "host", "path", "rule", "verdict")
