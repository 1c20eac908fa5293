"""Allow and block rules for web addresses.

An address is expanded into its host suffixes with its path prefixes, as deep
as the deepest rule.  The
expressions meet the rules on a short prefix of their digest, an equi-join on
small keys; the full digest and the path then confirm the match, and the
longest rule decides.  Each distinct address is judged once, however often it
occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import free_name

SHORT = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(
        F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def _expressions(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Digests of each host suffix with no path and with each folder of the path.

    Suffixes have at most ``labels`` labels, and folders at most ``folders`` slashes.
    """
    names, parts = F.split(host, r"\."), F.split(path, "/")
    suffixes = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(names) - labels + 1), F.size(names)),
        lambda k: F.array_join(F.slice(names, k, F.size(names)), "."),
    )
    paths = F.transform(
        F.slice(F.sequence(F.lit(1), F.size(parts)), F.lit(1), F.least(F.size(parts) - 1, F.lit(folders))),
        lambda k: F.concat(F.array_join(F.slice(parts, F.lit(1), k), "/"), F.lit("/")),
    )
    paths = F.concat(F.array(F.lit("")), paths)
    return F.flatten(F.transform(suffixes, lambda h: F.transform(paths, lambda f: _digest(h, f))))


def judge_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host
    and all subdomains where the address's path starts with the rule's.  The
    longest rule wins; of equally long ones a block wins.  Addresses without
    a rule, NULL ones included, get ``default`` and no rule.  Columns of
    ``pages`` that have these names are replaced.
    """
    folder = F.regexp_extract("path", "^.*/", 0)
    known = rules.select(
        F.concat("host", "path").alias("rule"),
        F.col("path").alias("rule_path"),
        "verdict",
        _digest(F.col("host"), folder).alias("rule_digest"),
    ).withColumn("short", F.substring("rule_digest", 1, SHORT))
    depths = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    labels, folders = max(depths[0] or 1, 1), depths[1] or 0
    host, path = host_and_path(F.col("address"))
    addresses = pages.select(F.col(url).alias("address")).where("address is not null").distinct()
    wanted = addresses.select(
        "address", path.alias("full_path"), F.explode(_expressions(host, path, labels, folders)).alias("digest")
    ).withColumn("short", F.substring("digest", 1, SHORT))
    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith("full_path", "rule_path")
    rank = F.struct(F.length("rule"), F.col("verdict") == "block", "rule")
    best = (
        wanted.join(known, "short")
        .where(fits)
        .groupBy("address")
        .agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
    )
    host, path = host_and_path(F.col(url))
    address, found = free_name(pages, "address"), free_name(pages, "best")
    best = best.select(F.col("address").alias(address), F.col("best").alias(found))
    return (
        pages.join(best, pages[url] == best[address], "left")
        .withColumns(
            {
                "host": F.coalesce(host, F.lit("")),
                "path": F.coalesce(path, F.lit("")),
                "rule": F.col(found)["rule"],
                "verdict": F.coalesce(F.col(found)["verdict"], F.lit(default)),
            }
        )
        .drop(address, found)
    )
