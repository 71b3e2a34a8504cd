"""Judge web addresses by a few rules and a long list of blocked pages, with DataFrame operations only.

The list is held twice: in full, and as a blocked Bloom filter, in which each
address sets a few bits of a single 64-bit block. The filter is small enough to
be sent everywhere and passes every listed address, with a few others. Only
what it passes is shuffled to the full list, whose hash join removes the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.store import read_documents, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_URL = 5
#: The filter never has more blocks of 8 bytes than this, however long the list is.
MOST_BLOCKS = 1 << 18

#: Parameters that say how a reader came to a page, not which page it is.
TRACKING = r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)"
#: Host names that lead to the same page as the host without them.
ALIASES = r"^(www|m)\."

#: What addresses under these hosts and paths get, subdomains included; the longest fitting rule wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Parts of host names that speak of gambling, medicine without prescription, adult matter, advertising or link farms.
TRADES = ("bets", "casino", "pills", "adult", "ads", "spam")


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; empty without ://."""
    return F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #; empty without ://."""
    return F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One form for the addresses of one page.

    Scheme, www and m hosts, standard ports, fragments, tracking parameters and
    the order of parameters don't count, nor do a last slash, index.html or
    .html. Null stays null.
    """
    host = F.regexp_replace(F.regexp_replace(host_of(url), r":(80|443)$", ""), ALIASES, "")
    path = F.regexp_replace(path_of(url), r"(/index)?(\.html?)?/*$", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(F.lit("")))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(f"/{start}"))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def filter_place(address: Column, blocks: int) -> tuple[Column, Column]:
    """The block of the filter where an address has its bits, and those bits."""
    drawn = F.xxhash64(address, F.lit(1))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(drawn, 6 * k).bitwiseAND(63).cast("int")) for k in range(BITS_PER_URL)]
    return F.pmod(F.xxhash64(address), F.lit(blocks)).cast("int"), reduce(Column.bitwiseOR, bits)


def bloom_filter(addresses: DataFrame, blocks: int) -> DataFrame:
    """The filled blocks of a filter over the column ``address``: block and bits."""
    block, bits = filter_place(F.col("address"), blocks)
    return addresses.select(block.alias("block"), bits.alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str] | None = None, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Every page with host, path, the rule that fits and a verdict, allow or block.

    ``pages`` and ``listed`` have a column url. Rules are for a handful of hosts
    and paths; their word is final. An address without a rule is blocked if
    ``listed`` holds one of the same canonical form. All columns of ``pages``
    stay except those named like a result. Null urls and those without ://
    have an empty host and path, fit no rule and are allowed. Repeated rows
    stay, repeated list entries count once, and an empty list blocks nothing.
    """
    addresses = stored(listed.select(canonical(F.col("url")).alias("address")).where("address <> ''").distinct(), "listed_urls")
    blocks = max(1, min(most_blocks, addresses.count() // 4))
    url = F.col("row.url")
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")).select("row", F.coalesce(host_of(url), F.lit("")).alias("host"), F.coalesce(path_of(url), F.lit("")).alias("path"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules or {})).withColumn("address", canonical(url))
    verdict = F.lit(None).cast("string")
    for rule, word in (rules or {}).items():
        verdict = F.when(F.col("rule") == rule, F.lit(word)).otherwise(verdict)
    block, bits = filter_place(F.col("address"), blocks)
    filled = stored(bloom_filter(addresses, blocks), "url_filter")
    asked = judged.withColumn("verdict", verdict).withColumn("block", F.when(F.col("rule").isNull(), block)).withColumn("own", bits)
    probed = asked.join(F.broadcast(filled), "block", "left").withColumn("maybe", F.coalesce(F.col("bits").bitwiseAND(F.col("own")) == F.col("own"), F.lit(False)))
    columns = [*[F.col("row")[c].alias(c) for c in names], "host", "path", "rule", "verdict"]
    clear = probed.where("not maybe").withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    hits = probed.where("maybe").drop("verdict").join(addresses.withColumn("verdict", F.lit("block")), "address", "left").withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    return clear.select(columns).unionByName(hits.select(columns))


def trade_urls(pages: DataFrame, trades: tuple[str, ...] = TRADES) -> DataFrame:
    """Addresses on hosts named after an unwanted trade, as a first list for those who have none."""
    name = F.split(F.translate(host_of(F.col("url")), "-", "."), r"\.")
    return pages.where(F.arrays_overlap(name, F.array(*map(F.lit, trades)))).select("url")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every crawled page."""
    pages = read_documents(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, trade_urls(pages), RULES).select("page_id", "host", "path", "rule", "verdict")
