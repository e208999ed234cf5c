"""Allow and block decisions for page addresses: a few site rules first, then a
list of blocked addresses of any length.

The list is tested in two steps. A blocked Bloom filter (each address sets one
bit in each of eight 32-bit words of one block) lets all listed addresses and a
few others pass; only those go on to an exact hash join with the list. Both
steps are DataFrame expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
# Addresses for each block of 256 bits; at this load about 1 in 1,000 others pass.
BLOCK_LOAD = 16
# Filters up to this size are sent to every executor; larger ones are joined by block.
BROADCAST_BYTES = 64 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class SiteRule:
    """Allows or blocks the addresses on ``host`` and its subdomains whose path
    starts with ``path``."""
    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Lower-cased host (with a port, if any); '' without '://' or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path up to a query or fragment; '' without one, without '://' or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Form under which addresses are compared: without scheme, leading 'www.',
    default port, fragment, tracking parameters and a slash at the end."""
    host = F.regexp_replace(F.regexp_replace(url_host(url), r":(80|443)$", ""), r"^www\.", "")
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), r"(^|&)utm_[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    return F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _first_rule(host: Column, path: Column, rules: Sequence[SiteRule], value) -> Column:
    """``value`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def _bits(hashed: Column) -> list[Column]:
    """One bit for each word of a block, from different parts of the hash."""
    return [F.call_function("shiftleft", F.lit(1), F.shiftrightunsigned(hashed, 5 * i).bitwiseAND(31).cast("int")) for i in range(WORDS)]


def _block(hashed: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(hashed), F.lit(blocks))


def bloom_filter(urls: DataFrame, url: str, blocks: int) -> DataFrame:
    """One row for each block in use: ``block`` and its words ``w0`` to ``w7``."""
    hashed = F.xxhash64(url)
    words = [bit.alias(f"w{i}") for i, bit in enumerate(_bits(hashed))]
    return urls.select(_block(hashed, blocks).alias("block"), *words).groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)))


def maybe_listed(rows: DataFrame, key: str, listed: DataFrame, listed_key: str) -> DataFrame:
    """Adds ``possible`` to ``rows``: true wherever ``key`` is one of the distinct
    ``listed_key``, and for about 1 in 1,000 others."""
    blocks = max(1, -(-listed.count() // BLOCK_LOAD))
    words = bloom_filter(listed, listed_key, blocks)
    if blocks * (WORDS * 4 + 8) <= BROADCAST_BYTES:
        words = F.broadcast(words)
    hashed, passes = F.xxhash64(key), F.lit(True)
    for i, bit in enumerate(_bits(hashed)):
        passes &= F.col(f"w{i}").bitwiseAND(bit) != 0
    tested = rows.withColumn("block", _block(hashed, blocks)).join(words, "block", "left")
    return tested.withColumn("possible", F.coalesce(passes, F.lit(False))).drop("block", *(f"w{i}" for i in range(WORDS)))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[SiteRule], id_col: str = "page_id", url_col: str = "url", listed_col: str = "url") -> DataFrame:
    """``allow`` or ``block`` for every row of ``pages``.

    The longest rule that fits decides; without one, an address is blocked if it
    is on the list. Returns ``id_col``, ``host``, ``path``, ``rule`` (like
    'net/', else null), ``verdict`` and ``listed``. A null or malformed address
    has an empty host and path, fits no rule, is on no list and is allowed.
    Repeated rows are judged each for itself; nulls and repeats in the list
    count for nothing; with an empty list only rules block. Other columns play
    no part."""
    canon = listed.select(canonical_url(F.col(listed_col)).alias("canon")).where("canon != ''").distinct()
    url = F.col(url_col)
    host, path = url_host(url), url_path(url)
    seen = pages.select(
        F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), canonical_url(url).alias("canon"),
        _first_rule(host, path, rules, lambda r: r.host + r.path).alias("rule"), _first_rule(host, path, rules, lambda r: r.verdict).alias("by_rule"))
    tested = maybe_listed(seen, "canon", canon, "canon").withColumn("possible", F.col("possible") & (F.col("canon") != ""))
    columns = ["id", "host", "path", "rule", "by_rule", "listed"]
    hits = tested.where("possible").join(canon.withColumn("known", F.lit(True)), "canon", "left").withColumn("listed", F.col("known").isNotNull())
    judged = hits.select(columns).unionAll(tested.where("NOT possible").withColumn("listed", F.lit(False)).select(columns))
    return judged.select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce("by_rule", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")
