"""URL rules answered by Bloom filter cascades: exact membership of rule keys without a join."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlens.plans.common import materialize
from corridorlens.sources.tables import InputError, read_table

#: (rule, verdict): a rule is a host and the start of a path.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

#: A cascade's arrays go to every executor; lists beyond this many rules are refused with an error.
MAX_RULES = 1_000_000


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, rules: list[str]) -> Column:
    """The rules that could fit a url: for each shape in the list, its last host labels and the start of its path.

    A rule's shape is its number of host labels and the length of its path, so a
    rule fits exactly if it is among these keys.
    """
    shapes = sorted({(host.count(".") + 1, len(path) + 1) for host, _, path in (r.partition("/") for r in rules)})
    return F.array(*[F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)) for labels, length in shapes])


class Cascade:
    """Bloom filters that together give exact membership for every key of a known universe.

    The first filter holds the listed keys, the second the unlisted ones that pass
    the first, the third the listed ones that pass the second, and so on until
    none passes. The first is sized so that false positives are fewer than listed
    keys; so all filters grow with the list, and only by a logarithm with the
    universe.
    """

    def __init__(self, listed: list[str], universe: DataFrame):
        """``universe`` is a stored table of distinct keys in a column ``key``; listed keys outside it are fine."""
        if len(listed) > MAX_RULES:
            raise InputError(f"{len(listed)} rules; the filters are sent to every executor and take at most {MAX_RULES}")
        self.levels: list[tuple[str, int, int]] = []
        if not listed:
            return
        held = universe.sparkSession.range(1).select(F.explode(F.split(F.lit("\0".join(sorted(set(listed)))), "\0")).alias("key"))
        others = universe.join(F.broadcast(held), "key", "left_anti")
        odds = len(listed) / (math.sqrt(2) * max(others.count(), 1))
        while size := held.count():
            hashes = max(1, math.ceil(-math.log2(min(odds, 0.5))))
            self._add(held, size, hashes)
            held, others, odds = others.where(self._passes(F.col("key"), len(self.levels) - 1)), held, 0.5

    def _add(self, keys: DataFrame, size: int, hashes: int) -> None:
        count = size * hashes * 3 // 64 + 2  # 32-bit words for 1.5 bits a key and hash
        level = len(self.levels)
        places = keys.select(F.explode(self._places(F.col("key"), level, hashes, count)).alias("place"))
        bit = F.expr("shiftleft(1L, cast(place % 32 as int))")
        words = dict(places.groupBy(F.expr("cast(place div 32 as int)").alias("word")).agg(F.bit_or(bit)).collect())
        self.levels.append((",".join(str(words.get(i, 0)) for i in range(count)), hashes, count))

    @staticmethod
    def _places(key: Column, level: int, hashes: int, count: int) -> Column:
        return F.array(*[F.pmod(F.xxhash64(F.lit(level), F.lit(i), key), F.lit(32 * count)) for i in range(hashes)])

    def _passes(self, key: Column, level: int) -> Column:
        text, hashes, count = self.levels[level]
        bits = F.array(*[F.lit(1 << i).cast("bigint") for i in range(32)])
        words = F.split(F.lit(text), ",").cast("array<bigint>")  # folded into one constant
        return F.forall(
            self._places(key, level, hashes, count),
            lambda p: F.get(words, F.shiftright(p, 5).cast("int")).bitwiseAND(F.get(bits, (p % 32).cast("int"))) != 0,
        )

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        found = F.lit(False)
        for level in reversed(range(len(self.levels))):
            found = self._passes(key, level) & ~found if level < len(self.levels) - 1 else self._passes(key, level)
        return found


def judge_urls(spark: SparkSession, pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages``.

    A rule fits its host and all subdomains if the url's path starts with the
    rule's; the longest that fits gives the verdict, ``allow`` or ``block``. A url
    that no rule fits is on no list: its rule is null and it is allowed. A null url, or one
    without ``://``, has an empty host and path. Rows keep their number; an empty
    table gives no rows; other columns are ignored.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if not rules:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    keys = rule_keys(F.col("host"), F.col("path"), [r for r, _ in rules])
    universe = materialize(spark, urls.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    allowed = Cascade([r for r, verdict in rules if verdict == "allow"], universe)
    blocked = Cascade([r for r, verdict in rules if verdict == "block"], universe)
    fitting = F.filter(keys, lambda k: allowed.contains(k) | blocked.contains(k))
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("length"), k.alias("key"))))["key"]
    judged = urls.select("*", longest.alias("rule"))
    return judged.select("*", F.when(blocked.contains(F.col("rule")), "block").otherwise("allow").alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the url of every row of the ``pages`` table."""
    return judge_urls(spark, read_table(spark, folder, "pages"))
