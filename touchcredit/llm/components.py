"""Connected components of large link tables, and pairwise work inside large groups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.sources.sinks import materialize

#: Members of a large group that each of its blocks is compared with.
REPRESENTATIVES = 32


def components(links: DataFrame) -> DataFrame:
    """Component of every linked id: rows (id, component), the component named by its smallest id.

    ``links`` has the columns ``a`` and ``b``. Each step ties an id's neighbours
    to its smallest neighbour, first the larger neighbours, then the smaller
    ones; the links shrink to stars in a number of steps that grows with the
    logarithm of the longest chain. Every step is written to the shared folder.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        tied = larger.join(lowest, "a")
        smaller = tied.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(smaller.union(lowest.select("a", "m")).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", "id"))


def links_in_groups(members: DataFrame, capacity: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (a, b) that connect the same ids as all links between two members of a group do.

    ``members`` has ``group``, ``id`` and ``weight``, and ``blocks``, the number of
    blocks of about ``capacity`` weight that the group fills. ``compare`` gets rows
    (group, first, second, id) and returns links that connect the ids that share
    the first three. Groups of one block, nearly all, are compared once.

    Large groups are first compared block by block, each together with a few
    representatives of the whole group. In a group of near copies that connects
    nearly everyone, whatever its size. Only members left outside the group's
    largest component are then compared with all others.
    """
    placed = materialize(members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))))
    large = placed.where("blocks > 1")
    by_hash = Window.partitionBy("group").orderBy(F.xxhash64("id"), "id")
    few = large.withColumn("_n", F.row_number().over(by_hash)).where(F.col("_n") <= REPRESENTATIVES)
    light = few.withColumn("_sum", F.sum("weight").over(by_hash.rowsBetween(Window.unboundedPreceding, 0))).where(F.col("_sum") <= capacity / 4)
    guests = light.withColumn("_at", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("_at != block")
    met = placed.select("group", "block", "id").union(guests.select("group", "_at", "id"))
    links = materialize(compare(met.select("group", F.col("block").alias("first"), F.col("block").alias("second"), "id")))
    if large.isEmpty():
        return links

    found = components(links.join(large.select(F.col("id").alias("a")).distinct(), "a", "left_semi"))
    reached = materialize(large.join(found, "id", "left").withColumn("component", F.coalesce("component", "id")))
    parts = reached.groupBy("group", "component").agg(F.sum("weight").alias("weight"))
    split = parts.groupBy("group").agg(
        F.count("*").alias("_parts"), F.sum("weight").alias("_total"), F.max(F.struct("weight", "component")).alias("_core")
    )
    # Blocks 0 to _out - 1 hold those outside, the next _inside ones the largest component.
    dealt = (
        reached.join(split.where("_parts > 1"), "group")
        .withColumn("_out", F.ceil((F.col("_total") - F.col("_core.weight")) / capacity))
        .withColumn("_inside", F.ceil(F.col("_core.weight") / capacity))
        .withColumn("_block", F.expr("IF(component != _core.component, pmod(xxhash64(id), _out), _out + pmod(xxhash64(id), _inside))"))
        .withColumn("_other", F.explode(F.expr("sequence(0, IF(component != _core.component, _out + _inside, _out) - 1)")))
        .where("_other != _block")
    )
    pairs = dealt.select("group", F.least("_block", "_other").alias("first"), F.greatest("_block", "_other").alias("second"), "id")
    return links.union(compare(pairs))


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the same members as all near pairs of 0..n-1 do.

    ``near(i, rest)`` tells which of ``rest`` are near i. Members already reached
    are not compared again, so a tight group takes about one comparison each.
    """
    links: list[tuple[int, int]] = []
    rest, reached = np.arange(n), []
    while len(rest):
        if not reached:
            reached, rest = [int(rest[0])], rest[1:]
            continue
        member = reached.pop()
        hit = near(member, rest)
        found = rest[hit].tolist()
        links += [(member, other) for other in found]
        reached += found
        rest = rest[~hit]
    return links
