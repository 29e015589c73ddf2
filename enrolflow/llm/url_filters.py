"""URL filters: the longest allow or block rule that covers a page's address.

A rule names a host and the start of a path. It covers the host, all its subdomains, and every path
that begins with the rule's path. Matching is a sort-merge range join. Hosts are written label by
label from the right (``org.example``), so rule and address get keys that sort by domain first and
by path second, and a rule's path prefix is an interval of keys. One sweep through the sorted keys
carries the stack of rules whose intervals nest around the current place; the deepest one that still
covers an address wins there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrolflow.llm.common import shuffle_partitions

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url)))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A rule DataFrame (host, path, verdict) from a short list."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _domain_key(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def _nested_rules(rules: DataFrame) -> DataFrame:
    """Each rule with its stack: the rules of its host whose paths begin its own path, shortest first."""
    clean = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .select(_domain_key(F.split("host", r"\.")).alias("domain"), F.col("path").alias("rule_path"),
                F.struct(F.length("host").alias("host_length"), F.length("path").alias("path_length"),
                         F.col("path"), F.concat("host", "path").alias("rule"), F.col("verdict")).alias("entry"))
    )
    starts = clean.select(
        "domain", F.col("rule_path").alias("path"),
        F.explode(F.transform(F.sequence(F.lit(0), F.length("rule_path")), lambda n: F.col("rule_path").substr(F.lit(1), n))).alias("rule_path"),
    )
    return starts.join(clean, ["domain", "rule_path"]).groupBy("domain", "path").agg(F.sort_array(F.collect_list("entry")).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    A domain's addresses are swept in as many slices as there are shuffle partitions, each with a copy of the
    domain's rules, so a popular domain uses the whole cluster.

    The longest covering rule (host and path together) decides; between equally long ones the longer
    host does. Rules that repeat with different verdicts count as the later verdict in the alphabet,
    so ``block`` beats ``allow``; rules with a null are ignored. An address without a rule gets
    ``default`` and a null rule. A null address, or one without ``://``, has an empty host and path and
    so no rule. Rows are never dropped or merged; columns of ``pages`` with one of the four names are
    replaced.
    """
    asked = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    stacks, slices = _nested_rules(rules), shuffle_partitions(pages.sparkSession)
    labels = F.split("host", r"\.")
    levels = (
        asked.select("host", "path").distinct()
        .select("host", "path", F.explode(F.transform(
            F.sequence(F.lit(1), F.size(labels)), lambda n: _domain_key(F.slice(labels, F.size(labels) - n + 1, n)))).alias("domain"))
        .join(stacks.select("domain").distinct(), "domain", "left_semi")
    )
    no_stack = F.lit(None).cast(stacks.schema["stack"].dataType)
    swept = (
        levels.select("domain", F.pmod(F.xxhash64("host", "path"), F.lit(slices)).alias("slice"), "path", F.lit(1).alias("is_url"), "host", no_stack.alias("stack"))
        .unionByName(stacks.select(
            "domain", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint"))).alias("slice"), "path",
            F.lit(0).alias("is_url"), F.lit(None).cast("string").alias("host"), "stack"))
    )
    so_far = Window.partitionBy("domain", "slice").orderBy("path", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    active = F.filter(F.last("stack", ignorenulls=True).over(so_far), lambda r: F.col("path").startswith(r["path"]))
    deepest = swept.withColumn("best", F.try_element_at(active, F.lit(-1))).where("is_url = 1 and best is not null")
    longest = F.max_by("best", F.struct(F.col("best.host_length") + F.col("best.path_length"), F.col("best.host_length")))
    decided = deepest.groupBy("host", "path").agg(longest.alias("best")).select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    return asked.join(decided, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
