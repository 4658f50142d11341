"""Judge URLs by host and path rules, as browsers look up unsafe sites.

Every URL expands into expressions: each suffix of its host with each directory of its path. The
expressions meet the rules in an equi-join on the first eight digits of their SHA-256 digests.
That lets few strangers through, and full digests confirm the rest. The longest rule wins.

All of it is DataFrame work on distinct URLs, so a host or page that fills the table costs no
more than any other.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


def _lower(text: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for null and without ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    return _lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _short(expression: Column) -> Column:
    return F.substring(F.sha2(expression, 256), 1, 8)


def _index(rules: DataFrame) -> DataFrame:
    """Rules by the short digest of their host and directory, with what confirms a match."""
    host, path = F.substring_index("rule", "/", 1), F.regexp_extract("rule", "/.*", 0)
    directory = F.regexp_extract(path, ".*/", 0)
    return rules.where(F.length("rule") > 0).select(
        "rule",
        "action",
        _short(F.concat(host, directory)).alias("short"),
        F.sha2(F.concat(host, path), 256).alias("digest"),
        F.length(path).alias("path_length"),
        F.length(directory).alias("directory_length"),
        F.size(F.split(host, r"\.")).alias("labels"),
        (F.size(F.split(directory, "/")) - 1).alias("depth"),
    )


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``rule``, a lower-case host with or without a path such as ``example.com/en/``,
    and ``action``, allow or block. A rule fits its host and all subdomains where the URL's path
    starts with the rule's. Of several, the longest wins; of equally long ones the one with the
    longer host part, and of the same rule given twice, block. Without a rule the verdict is
    ``otherwise``. Existing columns of the four names are replaced.
    """
    index = _index(rules)
    # No rule is deeper than these, so longer expansions could not match.
    labels, depth = index.agg(F.coalesce(F.max("labels"), F.lit(0)), F.coalesce(F.max("depth"), F.lit(0))).first()
    host, path = url_parts(F.col(url))
    judged = urls.drop("host", "path", "rule", "verdict") if url not in ("host", "path", "rule", "verdict") else urls
    judged = judged.withColumns({"_host": host, "_path": path})

    names, parts = F.split("_host", r"\."), F.split("_path", "/", depth + 2)
    suffix = F.explode(
        F.transform(
            F.sequence(F.lit(1), F.least(F.size(names), F.lit(max(labels, 1)))),
            lambda i: F.array_join(F.slice(names, F.size(names) - i + 1, i), "."),
        )
    )
    directory = F.explode(
        F.transform(
            F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(depth))),
            lambda i: F.when(i > 0, F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))).otherwise(""),
        )
    )
    expressions = judged.where("_host != ''").select("_host", "_path").distinct().withColumn("suffix", suffix).withColumn("directory", directory)
    matches = expressions.withColumn("short", _short(F.concat("suffix", "directory"))).join(index, "short")
    confirmed = (F.length("directory") == F.col("directory_length")) & (
        F.sha2(F.concat("suffix", F.expr("substring(_path, 1, path_length)")), 256) == F.col("digest")
    )
    rank = F.struct(F.length("rule"), F.length("suffix"), F.col("action") == BLOCK)
    best = matches.where(confirmed).groupBy("_host", "_path").agg(F.max_by(F.struct("rule", "action"), rank).alias("_best"))
    return (
        judged.join(best, ["_host", "_path"], "left")
        .withColumns(
            {
                "host": F.col("_host"),
                "path": F.col("_path"),
                "rule": F.col("_best.rule"),
                "verdict": F.coalesce("_best.action", F.lit(otherwise)),
            }
        )
        .drop("_host", "_path", "_best")
    )
