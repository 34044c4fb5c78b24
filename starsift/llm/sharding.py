"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text, then by id, so equal texts lie
next to each other. The boundaries between shards are found by counting: each
round counts the exact bytes under finer and finer ranges of the key around the
boundaries still open, across all partitions, until every boundary is within
the tolerance of its ideal place. Then the rows are exchanged once.

A boundary settles between two texts if it can, so a group of copies is only
split where it is larger than the tolerance. Rows equal in text and id cannot
be told apart and stay together. A null text counts as an empty one without
content; a null id sorts first.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.session import materialize

#: Each round looks at this many more bits of the key.
STEP_BITS = 8
#: Bytes that one task orders, at most, apart from rows that are equal.
TASK_BYTES = 256 << 20


def record_bytes(text: str = "text") -> Column:
    """What a document takes up: its UTF-8 bytes and a header of eight."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def find_splitters(keyed: DataFrame, parts: int, tolerance: float = 0.002) -> list[tuple[int, int]]:
    """The first key of each part but the first, for parts of equal ``size``.

    ``keyed`` has ``k1`` and ``k2``, the key's halves as unsigned 64-bit numbers
    in signed columns, and ``size``. A boundary is at most ``tolerance`` of a
    part from its ideal place, or at the edge of rows with one key.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    ideal = [total * i / parts for i in range(1, parts)]
    allowed = tolerance * total / parts
    found: dict[int, int] = {}
    # prefix of the key so far -> bytes before it, and the boundaries that lie in it
    open_ranges = {0: (0, list(range(len(ideal))))} if total else {}
    for depth in range(0, 128, STEP_BITS):
        if not open_ranges:
            break
        half, left = ("k1", 64 - depth) if depth < 64 else ("k2", 128 - depth)
        digit = F.shiftrightunsigned(half, left - STEP_BITS).bitwiseAND(F.lit((1 << STEP_BITS) - 1))
        inside = keyed
        if depth:
            above = F.shiftrightunsigned("k1", 64 - depth) if depth < 64 else F.col("k1")
            low = F.shiftrightunsigned("k2", 128 - depth) if depth > 64 else F.lit(0).cast("long")
            inside = keyed.withColumn("a", above).withColumn("b", low)
            parts_of = [(p >> max(depth - 64, 0), p & ((1 << max(depth - 64, 0)) - 1)) for p in open_ranges]
            table = keyed.sparkSession.createDataFrame([(_signed(a), b) for a, b in parts_of], "a long, b long")
            inside = inside.join(F.broadcast(table), ["a", "b"])
        else:
            inside = keyed.withColumn("a", F.lit(0).cast("long")).withColumn("b", F.lit(0).cast("long"))
        counts: dict[int, dict[int, int]] = {}
        for r in inside.groupBy("a", "b", digit.alias("d")).agg(F.sum("size").alias("bytes")).collect():
            prefix = (r.a % 2**64) << max(depth - 64, 0) | r.b
            counts.setdefault(prefix, {})[int(r.d)] = r["bytes"]
        next_ranges: dict[int, tuple[int, list[int]]] = {}
        for prefix, (before, wanted) in open_ranges.items():
            digits = sorted(counts[prefix])
            sums = [before]
            for d in digits:
                sums.append(sums[-1] + counts[prefix][d])
            for i in wanted:
                at = max(bisect_right(sums, ideal[i]) - 1, 0)
                at = min(at, len(digits) - 1)
                edges = ((abs(sums[at] - ideal[i]), digits[at]), (abs(sums[at + 1] - ideal[i]), digits[at] + 1))
                gap, digit_at = min(edges)
                if gap <= allowed or depth + STEP_BITS == 128:
                    found[i] = ((prefix << STEP_BITS) + digit_at) << (128 - depth - STEP_BITS)
                else:
                    child = (prefix << STEP_BITS) | digits[at]
                    next_ranges.setdefault(child, (sums[at], []))[1].append(i)
        open_ranges = next_ranges
    return [divmod(min(found[i], 2**128 - 1), 2**64) for i in sorted(found)]


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to shards - 1) and ``slot``, its place in the shard from 0.

    Columns of these names are replaced.
    """
    docs = docs.drop("size", "shard", "slot", "_k1", "_k2", "_part")
    k1, k2 = F.xxhash64(F.coalesce("text", F.lit(""))), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    flip = F.lit(-(2**63))
    keyed = materialize(docs.select(k1.alias("k1"), k2.bitwiseXOR(flip).alias("k2"), record_bytes().alias("size")))
    total = keyed.agg(F.sum("size")).first()[0] or 0
    # tasks order a part of a shard each, so that a shard may be of any size
    per_shard = max(4, -(-total // shards // TASK_BYTES))
    cuts = find_splitters(keyed, shards * per_shard)
    placed = docs.withColumns({"size": record_bytes(), "_k1": k1.bitwiseXOR(flip), "_k2": k2})
    bounds = F.array(*[F.struct(F.lit(_signed(a ^ 2**63)).cast("long").alias("_k1"), F.lit(_signed(b ^ 2**63)).cast("long").alias("_k2")) for a, b in cuts])
    part = F.size(F.filter(bounds, lambda b: b <= F.struct("_k1", "_k2"))) if cuts else F.lit(0)
    placed = placed.withColumn("_part", part)
    rows = dict(placed.groupBy("_part").count().collect())
    starts, at = [], 0
    for p in range(shards * per_shard):
        at = 0 if p % per_shard == 0 else at
        starts.append(at)
        at += rows.get(p, 0)
    in_part = F.row_number().over(Window.partitionBy("_part").orderBy("_k1", "_k2")) - 1
    offset = F.get(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("_part"))
    return placed.withColumns(
        {"slot": offset + in_part, "shard": F.floor(F.col("_part") / per_shard).cast("int")}
    ).drop("_k1", "_k2", "_part")
