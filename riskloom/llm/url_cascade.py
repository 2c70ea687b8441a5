"""URL filters with a cascade of Bloom filters: exact answers for a known corpus without joining the rules.

The first filter holds the listed keys. Some keys of the corpus that are not listed pass it by chance; the second
filter holds those. Some listed keys pass the second filter by chance; the third holds those, and so on until a
level has no false positives over all keys of the corpus. A key is then listed if the first filter that rejects it
has an even number. The filters stay small because only the first one answers for the whole corpus.

A rule is a host and the beginning of a path. It fits its host and all subdomains. Everything runs on DataFrame
functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.stages import written
from riskloom.sources.tables import read_table

# Host, beginning of the path, verdict.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
WORD_BITS = 32
MOST_HASHES = 24
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class BloomFilter:
    """A bit table as 32-bit words; ``level`` seeds its hash functions."""

    level: int
    hashes: int
    words: tuple[int, ...]

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.level), F.lit(i), key), F.lit(len(self.words) * WORD_BITS)) for i in range(self.hashes)]

    def holds(self, key: Column) -> Column:
        # One literal text that is split once when the plan is made.
        table = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        tests = [
            F.getbit(F.get(table, F.floor(p / WORD_BITS).cast("int")), (p % WORD_BITS).cast("int")) == 1
            for p in self.positions(key)
        ]
        out = tests[0]
        for test in tests[1:]:
            out = out & test
        return out


def bloom_filter(keys: DataFrame, level: int, count: int, false_rate: float) -> BloomFilter:
    """The filter of the column ``key``, sized for ``count`` keys.

    Bits are set by a grouped OR over the keys; only the finished words, whose number follows ``count``, are
    collected.
    """
    bits = max(64, math.ceil(count * -math.log(false_rate) / math.log(2) ** 2))
    hashes = max(1, min(MOST_HASHES, round(bits / max(count, 1) * math.log(2))))
    empty = BloomFilter(level, hashes, (0,) * -(-bits // WORD_BITS))
    position = keys.select(F.explode(F.array(*empty.positions(F.col("key")))).alias("p"))
    words = list(empty.words)
    for row in (
        position.groupBy(F.floor(F.col("p") / WORD_BITS).alias("at"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(p % {WORD_BITS} as int))")).alias("word")).collect()
    ):
        words[row["at"]] = row["word"]
    return BloomFilter(level, hashes, tuple(words))


def cascade(listed: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Filters that tell the ``key`` of ``listed`` from every other ``key`` of ``universe`` without error.

    ``universe`` must be distinct. Listed keys need not occur in it.
    """
    listed = universe.join(F.broadcast(listed.select("key").distinct()), "key", "left_semi")
    others = universe.join(F.broadcast(listed), "key", "left_anti")
    inside, outside, levels = listed, others, []
    n_inside, n_outside = listed.count(), others.count()
    while n_inside:
        # The first level is strict enough that about as many strangers pass as there are keys; later ones halve.
        rate = 0.5 if levels else min(0.5, max(1e-9, n_inside / max(n_outside, 1)) * 0.5)
        levels.append(bloom_filter(inside, len(levels), n_inside, rate))
        passed = outside.where(levels[-1].holds(F.col("key")))
        passed = written(passed, f"url-level-{len(levels)}")
        inside, outside, n_outside = passed, inside, n_inside
        n_inside = passed.count()
    return levels


def member(levels: Sequence[BloomFilter], key: Column) -> Column:
    """Whether a key of the corpus is listed: the first filter to reject it has an even number."""
    out = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        out = F.when(~levels[i].holds(key), F.lit(i % 2 == 1)).otherwise(out)
    return out


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def candidate_keys(host: str, path: str, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Every (domain, beginning of the path) a rule could have for this URL, the longest first.

    Only domain depths and path lengths that the rules use are formed, so their number doesn't grow with the URL.
    """
    shapes = sorted({(h.count(".") + 1, len(p)) for h, p, _ in rules})
    keys = [
        F.when(
            (F.length(path) >= size) & (F.length(host) > 0),
            F.concat(F.substring_index(host, ".", -depth), F.substring(path, 1, size)),
        )
        for depth, size in shapes
    ]
    longest_first = lambda a, b: F.when(F.length(a) != F.length(b), F.length(b) - F.length(a)).otherwise(F.when(a < b, -1).when(a > b, 1).otherwise(0))
    return F.array_sort(F.array_distinct(F.filter(F.array(*keys), lambda k: k.isNotNull())), longest_first)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest fitting ``rule`` (or null) and the ``verdict`` of every page.

    Needs ``page_id`` and ``url``. A page without a fitting rule, without a URL or with a malformed one gets
    ``default``. Repeated rows are judged alike, an empty table gives no rows and no rules give ``default``
    everywhere. Rules are a short configured list.
    """
    host, path = url_parts("url")
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not rules:
        return parsed.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    parsed = parsed.withColumn("keys", candidate_keys("host", "path", rules))
    universe = written(parsed.select(F.explode("keys").alias("key")).distinct(), "url-keys")
    listed = pages.sparkSession.range(0, 1, 1, 1).select(F.inline(F.array(*[
        F.struct(F.lit(h + p).alias("key"), F.lit(v).alias("verdict")) for h, p, v in rules])))
    known, blocked = cascade(listed, universe), cascade(listed.where("verdict = 'block'"), universe)
    rule = F.get(F.filter("keys", lambda k: member(known, k)), F.lit(0))
    return parsed.select("page_id", "host", "path", rule.alias("rule")).withColumn(
        "verdict", F.when(F.col("rule").isNull(), default).when(member(blocked, F.col("rule")), "block").otherwise("allow")
    )


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by its address."""
    return judge_urls(read_table(spark, source_dir, "pages"))
