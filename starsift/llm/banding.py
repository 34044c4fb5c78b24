"""Similar items found through bands they share, without comparing all pairs of a band.

Every member of a band is compared with the band's most central member. Where
that finds links but leaves the band in several components, members of different
components are compared through pivots drawn anew in each round, as long as
rounds join many of the band's components. This joins large groups of similar items
with work that grows with their size, not with its square.

In a divided band of few members, all from different components are compared at
once. What is still divided of the others goes through an exact join: two sets that reach the
similarity share one of their rarest elements, so members of different
components are compared if they do. No similar pair of a band is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.graph import component_stars
from starsift.operators.skew import salted_join, shuffled
from starsift.session import discard, materialize

#: Members up to which a divided band is compared in full.
FEW = 12
#: Members of a divided band that all others in it are compared with in one round.
PIVOTS = 8
#: Share of a band's components that may be left after a round for the next one to be worth its work.
PROGRESS = 0.9
#: Counters that elements are dealt over to tell rare ones from frequent ones.
COUNTERS = 1 << 20
#: Sets whose sizes differ by less than this factor are in one size class.
SIZE_STEP = 1.04


def _with_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct rows (band, id) whose band holds several ids; the rows come in order."""
    held, open_band = None, False  # the last row so far, and whether its band has had another
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        if not rows.num_rows:
            continue
        band, ids = rows.column(0).to_numpy(), rows.column(1)
        repeats = (band[1:] == band[:-1]) & pc.equal(ids.slice(1), ids.slice(0, len(ids) - 1)).to_numpy(zero_copy_only=False)
        distinct = np.flatnonzero(np.concatenate([[True], ~repeats]))
        same = band[distinct[1:]] == band[distinct[:-1]]
        after_one = np.concatenate([[open_band], same])
        yield rows.take(pa.array(distinct[:-1][after_one[:-1] | same]))
        held, open_band = rows.take(pa.array(distinct[-1:])), bool(after_one[-1])
    if open_band:
        yield held


def shared_bands(banded: DataFrame) -> DataFrame:
    """The distinct rows (band, id) of ``banded`` whose band holds several ids, with the band's number of ids ``n``.

    ``banded`` is read and shuffled once, and may repeat rows. Most bands hold
    one id, so little of it is left to store.
    """
    dealt = banded.select("band", "id").repartition("band").sortWithinPartitions("band", "id")
    members = materialize(dealt.mapInArrow(_with_company, dealt.schema))
    sizes = members.groupBy("band").agg(F.count("*").alias("n"))
    sized = materialize(salted_join(members, sizes, ["band"], "id"))
    discard(members)
    return sized


def _frequencies(sets: DataFrame) -> np.ndarray:
    """How frequent the elements of each counter are, on a logarithmic scale of one byte.

    Elements that share a counter count together. That can only add pairs to
    compare, since any order of elements that is the same for all sets will do.
    """
    slot = F.pmod("e", F.lit(COUNTERS)).cast("int")
    counted = sets.select(F.explode("elements").alias("e")).groupBy(slot.alias("slot")).agg(F.count("*").alias("n")).toArrow()
    scale = np.zeros(COUNTERS, np.uint8)
    scale[counted.column("slot").to_numpy()] = np.minimum(6 * np.log2(counted.column("n").to_numpy()), 255)
    return scale


def _rare_elements(sets: DataFrame, similarity: float) -> DataFrame:
    """(id, label, size, left, e): the elements of each set that it must share one of, and how many are left from there on."""
    # sent to each executor once; as a part of the query it would be in every plan and task
    scale = sets.sparkSession.sparkContext.broadcast(_frequencies(sets))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked, sizes = [np.empty(0, np.int64)], np.zeros(batch.num_rows, np.int64)
            for i, elements in enumerate(batch.column(2)):
                e = elements.values.to_numpy() if elements.is_valid else picked[0]
                sizes[i] = len(e)
                order = np.lexsort((e, scale.value[e % COUNTERS]))
                picked.append(e[order[: len(e) - int(np.ceil(similarity * len(e) - 1e-9)) + 1]])
            taken = np.fromiter(map(len, picked[1:]), np.int64, batch.num_rows)
            row = np.repeat(np.arange(batch.num_rows), taken)
            at = np.arange(len(row)) - np.repeat(np.cumsum(taken) - taken, taken)
            ends = [batch.column(i).take(pa.array(row)) for i in (0, 1)]
            values = [pa.array(sizes[row].astype(np.int32)), pa.array((sizes[row] - at).astype(np.int32)), pa.array(np.concatenate(picked))]
            yield pa.record_batch([*ends, *values], ["id", "label", "size", "left", "e"])

    kinds = [f"{c} {sets.schema[c].dataType.simpleString()}" for c in ("id", "label")]
    return sets.select("id", "label", "elements").mapInArrow(pick, ", ".join([*kinds, "size int, left int, e long"]))


def pairs_by_rare_elements(sets: DataFrame, similarity: float) -> DataFrame:
    """Distinct (src, dst) pairs with every pair of different labels whose sets can reach the Jaccard similarity.

    ``sets`` has the columns id, label and ``elements``, an array of distinct
    hashes. With elements ordered from rare to frequent, the first one that such
    a pair shares is near the start of both sets, or too few would be left to
    share. How near depends on both sizes, so sets meet by element and by the size
    classes that its place leaves open: most sets that merely have a frequent
    element in common never meet.
    """
    rare = materialize(_rare_elements(sets, similarity))
    size, slack = F.col("size"), 1e-9
    # sets of n <= m elements must share at least this part of n + m
    part = similarity / (1 + similarity)
    reach = F.col("left") / part - size + slack  # the largest other set that enough elements are left for
    group = lambda n: F.floor(F.log(n) / np.log(SIZE_STEP)).cast("int")
    spans = {"small": (size, F.least(size / similarity, reach)), "large": (similarity * size, F.least(size, reach))}
    sides = {}
    for side, (low, high) in spans.items():
        other = F.explode(F.sequence(group(low - slack), group(high + slack)))
        own, met = ("n", "m") if side == "small" else ("m", "n")
        sides[side] = rare.where(high >= low - slack).select("id", "label", "size", "left", "e", group(size).alias(own), other.alias(met))
    place = ["e", "n", "m"]
    # components meet before their members do, so those of a large one are not paired with each other
    labels = sides["large"].select(*place, F.col("label").alias("other")).distinct()
    met = materialize(sides["small"].select(*place, "label").distinct().join(shuffled(labels), place).where("label != other"))
    a = salted_join(shuffled(sides["small"]), met, [*place, "label"], "id")
    a = a.select(*place, "other", F.col("id").alias("a"), F.col("size").alias("small"), F.col("left").alias("rest"))
    b = sides["large"].withColumnsRenamed({"label": "other", "id": "b"})
    fits = (F.col("small") <= size) & (F.col("small") >= similarity * size - slack)
    enough = F.least("left", "rest") >= part * (F.col("small") + size) - slack
    pairs = a.join(shuffled(b), [*place, "other"]).where(fits & enough)
    pairs = materialize(pairs.select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).distinct())
    discard(rare, met)
    return pairs


def links_within_bands(
    members: DataFrame, similar: Callable[[DataFrame], DataFrame], elements: Callable[[DataFrame], DataFrame], similarity: float
) -> DataFrame:
    """(src, dst) edges whose components are the classes of similar items.

    ``members`` comes from ``shared_bands`` and is removed once it has been
    read. ``similar`` takes distinct (src, dst) pairs and returns those whose
    items are similar: those whose sets reach the Jaccard ``similarity``.
    ``elements`` takes distinct ids and returns these sets as (id, elements).
    """
    # an item from which many were made shares most bands with most of them
    central = members.groupBy("id").agg(F.sum("n").alias("weight"))
    pivots = members.join(shuffled(central), "id").groupBy("band").agg(F.max_by("id", F.struct("weight", "id")).alias("dst"))
    pairs = salted_join(members, pivots, ["band"], "id").where("id != dst").select(F.col("id").alias("src"), "dst")
    first = materialize(similar(pairs.distinct()))
    stars = component_stars(first)
    ends = _divided(members.where(F.col("n") <= FEW).withColumn("k", F.col("n")), stars).select("band", "id", "label")
    others = ends.select("band", F.col("id").alias("dst"), F.col("label").alias("other"))
    pairs = ends.join(shuffled(others), "band").where("id > dst and label != other").select(F.col("id").alias("src"), "dst")
    found = materialize(similar(pairs.distinct()))
    discard(first)
    large = members.where(F.col("n") > FEW)
    seed, going = 0, large.select("band", "id", F.col("n").alias("k"))
    links = stars.select(F.col("node").alias("src"), F.col("component").alias("dst")).union(found)
    spent = [stars, found]
    while True:
        stars, seed = component_stars(links), seed + 1
        left = materialize(_divided(going, stars).where(F.col("k") <= PROGRESS * F.col("before")).drop("before"))
        discard(going, *spent)
        going, spent = left, [stars]
        if going.isEmpty():
            break
        order = F.xxhash64("id", F.lit(seed))
        pivots = going.groupBy("band", F.pmod(order, F.lit(PIVOTS))).agg(F.max_by(F.struct("id", "label"), order).alias("p"))
        pivots = pivots.select("band", F.col("p.id").alias("dst"), F.col("p.label").alias("other"))
        pairs = salted_join(going, pivots, ["band"], "id").where("label != other")
        pairs = pairs.select(F.greatest("id", "dst").alias("src"), F.least("id", "dst").alias("dst"))
        found = materialize(similar(pairs.distinct()))
        links = stars.select(F.col("node").alias("src"), F.col("component").alias("dst")).union(found)
        spent = [stars, found]
    open_ids = materialize(_divided(large.withColumn("k", F.col("n")), stars).select("id", "label").distinct())
    discard(members, going)
    links = stars.select(F.col("node").alias("src"), F.col("component").alias("dst"))
    if open_ids.isEmpty():
        return links
    sets = materialize(elements(open_ids.select("id")).join(shuffled(open_ids), "id"))
    pairs = pairs_by_rare_elements(sets, similarity)
    found = materialize(similar(pairs))
    discard(open_ids, sets, pairs)
    return links.union(found)


def _divided(members: DataFrame, stars: DataFrame) -> DataFrame:
    """(band, id, label, k, before) of the members of bands that are in several components.

    ``k`` is about how many components a band is in, ``before`` what it was in ``members``.
    """
    labelled = members.join(shuffled(stars.withColumnRenamed("node", "id")), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("label"), F.col("k").alias("before")
    )
    divided = labelled.groupBy("band").agg(
        F.min("label").alias("a"), F.max("label").alias("b"), F.count("*").alias("n"), F.approx_count_distinct("label", 0.02).alias("k")
    )
    # two members have been compared already
    return salted_join(labelled, divided.where("a != b and n > 2").select("band", "k"), ["band"], "id")
