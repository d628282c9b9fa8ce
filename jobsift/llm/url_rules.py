"""Allowing and blocking web addresses by nested host and path rules.

A rule fits its host and all hosts below it, for paths that begin with the rule's path.
Several rules may fit an address, such as one for a whole domain and an exception for one
folder of it. The longest holds.

With the labels of a host reversed, ``com.example/`` and a path, whatever a rule fits lies
between two keys: the rule's own and the last that begins like it. Addresses and both ends
of all rules are sorted together, and one sweep finds the rules: the beginning of a rule
puts it on a stack and its end takes it off, so the top of the stack is the longest rule for
an address. The height of the stack is a running total of beginnings less ends, and its
top is the last rule that was put at this height. Both are windows over ranges of the
sorted keys, with what earlier ranges left open carried over. So neither many rules nor a
host with a third of all addresses come together in one task.

As a rule also fits lower hosts, an address is looked up under each of its upper
domains, no deeper than the rules go.

Hosts are compared in lower case for A to Z. Addresses without ``://`` and NULL ones have an
empty host and path. Rules with a NULL in any column are left out. If rules differ only in
their verdict, the last by name holds, so block beats allow. If two rules of equal length
fit, the one with the longer host holds. Repeated pages are judged alike and each is
returned. Other columns are ignored. Empty tables give no verdicts, or the default for all.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm.running import running_total
from jobsift.llm.stored import stored

# No UTF-8 text holds this byte, so a key followed by it is above all that begin like the key.
LAST_BYTE = b"\xff"


def lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment."""
    return lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def labels(host: Column) -> Column:
    """The parts of a host, top domain first."""
    return F.reverse(F.split(host, r"\."))


def sort_key(host_labels: Column, path: Column) -> Column:
    return F.concat(F.concat_ws(".", host_labels), F.lit("/"), path).cast("binary")


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page.

    ``rules`` holds host, path and verdict. ``default`` is for addresses that no rule fits.
    """
    known = (rules.select(lower(F.col("host")).alias("host"), "path", "verdict").dropna()
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    depth = known.agg(F.max(F.size(labels(F.col("host"))))).first()[0] or 1
    rule = F.struct((F.length("host") + F.length("path")).alias("size"),
                    F.length("host").alias("host_size"),
                    F.concat("host", "path").alias("text"), "verdict")
    begins = known.select(sort_key(labels(F.col("host")), F.col("path")).alias("key"),
                          F.lit(1).alias("step"), rule.alias("rule"))
    ends = begins.select(F.concat("key", F.lit(LAST_BYTE)).alias("key"), F.lit(-1).alias("step"))

    levels = F.explode(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(depth))))
    asked = (pages.select("page_id", url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path"))
             .withColumn("labels", labels(F.col("host")))
             .select("page_id", "host", "path", "labels", levels.alias("level"))
             .select("page_id", "host", "path", "level", F.lit(0).alias("step"),
                     sort_key(F.slice("labels", 1, F.col("level")), F.col("path")).alias("key")))
    events = (asked.unionByName(begins, allowMissingColumns=True)
              .unionByName(ends, allowMissingColumns=True)
              .withColumn("turn", F.when(F.col("step") == 0, 1).otherwise(0)))
    # The last key spreads one address that many pages share.
    dealt = stored(events.repartitionByRange("key", "turn", F.xxhash64("page_id"))
                   .withColumn("part", F.spark_partition_id()), "url-sweep")

    stacked = running_total(dealt, [], F.col("part"), ["key", "turn"], F.col("step"), "height")
    began = F.when(F.col("step") == 1, F.struct("key", "rule"))
    left = stacked.groupBy("part", "height").agg(F.max(began)["rule"].alias("top"))
    earlier = Window.partitionBy("height").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = left.select("part", "height", F.last("top", True).over(earlier).alias("carried"))
    sweep = Window.partitionBy("part", "height").orderBy("key", "turn").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = (stacked.withColumn("own", F.last(began["rule"], True).over(sweep))
             .where("step = 0").join(carried, ["part", "height"])
             .groupBy("page_id", "host", "path")
             .agg(F.max(F.coalesce("own", "carried")).alias("rule"),
                  F.count_if(F.col("level") == 1).cast("int").alias("copies")))
    return found.select("page_id", "host", "path", F.col("rule.text").alias("rule"),
                        F.coalesce("rule.verdict", F.lit(default)).alias("verdict"),
                        F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")
                        ).drop("copy")


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The pages whose address is allowed, with all their columns."""
    blocked = judge(pages, rules, default).where("verdict = 'block'").alias("blocked")
    same = (F.col("page.page_id").eqNullSafe(F.col("blocked.page_id"))
            & (url_host(F.col("page.url")) == F.col("blocked.host"))
            & (url_path(F.col("page.url")) == F.col("blocked.path")))
    return pages.alias("page").join(blocked, same, "left_anti")
