"""Networks that send much of the traffic, from single addresses up to large blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglex.functions import access_log as A
from loglex.operators.aggregate import count_by
from loglex.session import stored

OCTET = r"(?:0|[1-9][0-9]?|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
IPV4 = rf"(?:{OCTET}\.){{3}}{OCTET}"
#: Per step, from single addresses to large blocks: prefix lengths of IPv4 and IPv6, and how
#: many octets or groups of 16 bits they keep.
STEPS = [((32, 4), (128, 8)), ((24, 3), (64, 4)), ((16, 2), (48, 3)), ((8, 1), (32, 2))]


def _groups(text: Column) -> Column:
    """The colon-separated groups of a part of an IPv6 address; none for an empty text."""
    return F.filter(F.split(text, ":", -1), lambda x: (text != "") | (x != ""))


def with_ipv6_groups(clients: DataFrame) -> DataFrame:
    """``clients`` with the eight groups of their IPv6 address as ``groups``, four lower-case
    digits each; NULL for other texts.

    Reads every usual spelling: left-out zeros, one ``::`` for one or more groups of zeros, and
    an IPv4 address in place of the last two groups.
    """
    client, ends, groups = F.col("client"), F.col("_ends"), F.col("groups")
    octet = [F.get("_octets", F.lit(k)).try_cast("int") for k in range(4)]
    last = F.format_string("%x:%x", octet[0] * 256 + octet[1], octet[2] * 256 + octet[3])
    text = F.when(client.rlike(rf":{IPV4}\z"), F.concat(F.regexp_replace(client, rf"{IPV4}\z", ""), last)).otherwise(client)
    zeros = F.when(F.size(ends) == 2, 8 - F.size("_left") - F.size("_right")).otherwise(0)
    valid = (F.size(groups) == 8) & (F.size(ends) <= 2) & ((F.size(ends) == 1) | (F.col("_zeros") > 0)) & F.forall(groups, lambda x: x.rlike(r"^[0-9A-Fa-f]{1,4}\z"))
    return (
        clients.withColumn("_octets", F.split(F.regexp_extract(client, rf"({IPV4})\z", 1), r"\."))
        .withColumn("_ends", F.split(text, "::", -1))
        .withColumn("_left", _groups(F.get(ends, F.lit(0))))
        .withColumn("_right", _groups(F.coalesce(F.get(ends, F.lit(1)), F.lit(""))))
        .withColumn("_zeros", zeros)
        .withColumn("groups", F.concat("_left", F.array_repeat(F.lit("0"), F.greatest("_zeros", F.lit(0))), "_right"))
        .withColumn("groups", F.when(valid, F.transform(groups, lambda x: F.lower(F.lpad(x, 4, "0")))))
        .drop("_octets", "_ends", "_left", "_right", "_zeros")
    )


def busy_networks(lines: DataFrame, percent: int = 1) -> DataFrame:
    """(family, network, prefix_length, hits, own_hits): networks whose own lines make up at
    least ``percent`` % of all lines from an IP address.

    A network's own lines are those in no busy network inside it. Lines are counted per
    client first; each step then adds up the networks of the step before.
    """
    clients = count_by(lines.select(A.client(F.col("line")).alias("client")).where("client IS NOT NULL"), ["client"])
    is_v4 = F.col("client").rlike(rf"^{IPV4}\z")
    parts = F.when(is_v4, F.split("client", r"\.")).otherwise(F.col("groups"))
    addresses = with_ipv6_groups(clients).select(F.when(is_v4, 4).otherwise(6).alias("family"), parts.alias("parts"), "hits", F.col("hits").alias("own_hits"))
    level = stored(addresses, "client-addresses").where("parts IS NOT NULL")
    total = level.agg(F.sum("hits")).first()[0] or 0
    found = []
    for (v4, kept4), (v6, kept6) in STEPS:
        is_v4 = F.col("family") == 4
        kept = F.slice("parts", 1, F.when(is_v4, kept4).otherwise(kept6))
        sums = (F.sum(c).alias(c) for c in ("hits", "own_hits"))
        level = stored(level.groupBy("family", kept.alias("parts")).agg(*sums), "networks")
        busy = 100 * F.col("own_hits") >= percent * total
        network = F.when(is_v4, F.array_join(F.concat("parts", F.array_repeat(F.lit("0"), 4 - kept4)), "."))
        network = network.otherwise(F.array_join(F.concat("parts", F.array_repeat(F.lit("0000"), 8 - kept6)), ":"))
        found.append(level.where(busy).select("family", network.alias("network"), F.when(is_v4, v4).otherwise(v6).alias("prefix_length"), "hits", "own_hits"))
        level = level.withColumn("own_hits", F.when(busy, 0).otherwise(F.col("own_hits")))
    return found[0].union(found[1]).union(found[2]).union(found[3])
