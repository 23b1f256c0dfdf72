"""URL rules through a cascade of Bloom filters, exact over the URLs of a corpus.

Every URL has a few keys: each parent domain of its host joined to the beginnings of
its path that are as long as some rule's path. A first Bloom filter holds the listed
keys. The second holds those other keys of the corpus that the first lets through by
mistake, the third the listed keys that the second holds by mistake, and so on until no
mistake is left. So membership is exact for every key of the corpus, and judging a URL
takes a few bit tests on a constant instead of a join. The first level is sized so that
about as many keys pass by mistake as are listed; the whole cascade is then a few bytes
for each *listed* key, however many URLs there are.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import stored


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str  # "allow" or "block"


class BloomLevel(NamedTuple):
    size: int
    hashes: int
    seed: int
    words: dict[int, int]

    def positions(self, key: Column) -> Column:
        a, b = F.xxhash64(key, F.lit(self.seed)), F.xxhash64(F.lit(self.seed), key)
        # Spread in 32-bit steps, so that sums stay within a long.
        a, b = F.pmod(a, F.lit(1 << 31)), F.pmod(b, F.lit(1 << 31))
        return F.array(*[F.pmod(a + b * i, F.lit(self.size)) for i in range(self.hashes)])

    def holds(self, key: Column) -> Column:
        bits = ",".join(str(self.words.get(i, 0)) for i in range(-(-self.size // 64)))
        table = F.split(F.lit(bits), ",").cast("array<bigint>")  # folded to a constant
        set_at = lambda p: F.getbit(F.get(table, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1
        return F.forall(self.positions(key), set_at)


def _level(keys: DataFrame, n: int, hashes: int, seed: int) -> BloomLevel:
    empty = BloomLevel(max(64, math.ceil(n * hashes / math.log(2))), hashes, seed, {})
    at = keys.select(F.explode(empty.positions(F.col("key"))).alias("p"))
    words = at.groupBy(F.floor(F.col("p") / 64).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(p % 64 as int)))").alias("bits"))
    return empty._replace(words={r.word: r.bits for r in words.collect()})


def build_cascade(listed: DataFrame, others: DataFrame) -> list[BloomLevel]:
    """Levels that tell the keys of ``listed`` from those of ``others`` (column ``key``, no key in both)."""
    n, rest = listed.count(), others.count()
    levels: list[BloomLevel] = []
    hashes = max(1, min(30, round(math.log2(max(2, rest / max(1, n))))))
    inside, outside = listed, others
    while n:
        levels.append(_level(inside, n, hashes, len(levels)))
        inside, outside = outside.where(levels[-1].holds(F.col("key"))), inside
        n, hashes = inside.count(), 1
    return levels


def in_cascade(levels: Sequence[BloomLevel]) -> Callable[[Column], Column]:
    def test(key: Column) -> Column:
        found = F.lit(False)
        for level in reversed(levels):
            found = level.holds(key) & ~found
        return found

    return test


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path; both empty for null and for text without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, "(?s)^.*?://" + pattern, 1), F.lit(""))
    return F.translate(part("([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase), part("[^/?#]*([^?#]*)")


def url_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Keys that a rule for this URL can have, longest first."""
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]), lambda x: x.isNotNull())
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))
    longest = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key"))))
    return F.transform(longest, lambda x: x["key"])


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``) by the longest rule that fits.

    A rule fits its host and all subdomains where the URL's path starts with the rule's
    path. Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path, null if none
    fits) and ``verdict``: the rule's, else ``otherwise``. Null URLs and text without
    ``://`` have an empty host and path, which no rule fits. Repeated rows stay. Of two
    rules for the same host and path the later counts.
    """
    spark = pages.sparkSession
    verdicts = {r.host + r.path: r.verdict for r in rules}
    lengths = sorted({len(r.path) for r in rules})
    host, path = split_url(F.col("url"))
    cut = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("keys", url_keys(F.col("host"), F.col("path"), lengths))
    listed = spark.createDataFrame([*verdicts.items()], "key string, verdict string")
    # Every key that a URL of the corpus can ask for.
    keys = stored(cut.select(F.explode("keys").alias("key")).distinct().join(listed, "key", "left"), "url-keys")
    tests = {}
    for verdict in ("allow", "block"):
        mine = F.coalesce(F.col("verdict") == verdict, F.lit(False))
        tests[verdict] = in_cascade(build_cascade(keys.where(mine).select("key"), keys.where(~mine).select("key")))
    found = cut.withColumn("rule", F.get(F.filter("keys", lambda k: tests["allow"](k) | tests["block"](k)), F.lit(0)))
    verdict = F.when(F.col("rule").isNull(), otherwise).when(tests["block"](F.col("rule")), "block").otherwise("allow")
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
