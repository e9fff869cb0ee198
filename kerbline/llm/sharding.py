"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring, and a key's home shard is that of the next node clockwise. A shard
accepts rows up to its capacity; the rest overflow clockwise to the first shard with spare capacity. Routing depends
only on the row count of each arc between two nodes, so only those counts are collected to the driver. The rows
themselves go through only built-in functions and one shuffle.
"""

import hashlib
import json
import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.frames import content_hash, pack_columns, unpack_columns
from kerbline.llm.running_totals import BucketedRows

# The ring and its routes are broadcast; this bounds their size.
MAX_NODES = 1 << 18

# Each arc's rows are numbered in this many buckets, so that a long arc or a hot key cannot overload one task.
_LANES = 1024


class Ring:
    """A hash ring of virtual nodes in clockwise order.

    Arc ``i`` ends at node ``i``. A node's position does not depend on the other shards.
    """

    def __init__(self, num_shards: int, virtual_nodes: int):
        if num_shards < 1 or not 1 <= num_shards * virtual_nodes <= MAX_NODES:
            raise ValueError(
                f"a ring has 1 to {MAX_NODES} nodes, not {num_shards} x {virtual_nodes}"
            )
        nodes = sorted(
            (self._place(shard, node), shard)
            for shard in range(num_shards)
            for node in range(virtual_nodes)
        )
        self.places, self.shards = zip(*nodes, strict=True)

    @staticmethod
    def _place(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(),
            signed=True,
        )

    def with_arc(self, df: DataFrame) -> DataFrame:
        """Add the ``arc`` containing each row's ``place``, using an equi-join on equal-sized sectors of the ring."""
        bits = len(self.places).bit_length()
        sector_ids = range(-(1 << bits - 1), (1 << bits - 1) + 1)
        node_offsets = [
            bisect_left(self.places, sector_id << 64 - bits) for sector_id in sector_ids
        ]
        sectors = [
            {"sector": sector_id, "first": start, "nodes": self.places[start:end]}
            for sector_id, (start, end) in zip(
                sector_ids, pairwise(node_offsets), strict=False
            )
        ]
        sectors_df = _table(
            df.sparkSession, sectors, "sector bigint, first int, nodes array<bigint>"
        )
        num_preceding = F.size(F.filter("nodes", lambda node: node < F.col("place")))
        return (
            df.withColumn("sector", F.shiftright("place", 64 - bits))
            .join(F.broadcast(sectors_df), "sector")
            .select(
                *df.columns,
                ((F.col("first") + num_preceding) % len(self.places)).alias("arc"),
            )
        )

    def routes(
        self, arc_counts: Mapping[int, int], capacities: Sequence[int]
    ) -> list[dict]:
        """Build the routing table. Each of an arc's ``runs`` gives a starting row, target shard and starting slot.

        An overloaded shard sheds the same fraction of each of its arcs, which spreads the overflow across shards.
        """
        runs: dict[int, list[dict]] = {arc: [] for arc in sorted(arc_counts)}
        home_counts = Counter()
        seen = Counter()
        loads = Counter()
        assigned = Counter()

        def assign_rows(arc: int, shard: int, count: int) -> None:
            if count > 0:
                runs[arc].append(
                    {"start": assigned[arc], "shard": shard, "slot": loads[shard]}
                )
                assigned[arc] += count
                loads[shard] += count

        for arc in runs:
            home_counts[self.shards[arc]] += arc_counts[arc]
        for arc in runs:
            home = self.shards[arc]
            seen[home] += arc_counts[arc]
            assign_rows(
                arc,
                home,
                seen[home]
                * min(capacities[home], home_counts[home])
                // home_counts[home]
                - loads[home],
            )
        for arc in runs:
            node = arc
            while assigned[arc] < arc_counts[arc]:
                node = (node + 1) % len(self.shards)
                shard = self.shards[node]
                assign_rows(
                    arc,
                    shard,
                    min(
                        arc_counts[arc] - assigned[arc],
                        capacities[shard] - loads[shard],
                    ),
                )
        return [
            {"arc": arc, "home": self.shards[arc], "runs": arc_runs}
            for arc, arc_runs in runs.items()
        ]


def _table(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    parsed = F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def _shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    base_capacity, remainder = divmod(
        num_rows + math.ceil(num_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add ``shard``, a contiguous zero-based ``slot`` within it, and the ``home_shard`` that the key hashes to.

    Total shard capacity is ``1 + slack`` times the row count. Without slack, shard sizes differ by at most one. With
    slack, fewer rows overflow their home shard, and fewer move when a shard is added.

    Null is treated like any other key. Rows with the same key each get a slot and may overflow separately. Their other
    columns, including the text, serve only as tiebreakers to make reruns deterministic. Empty input returns no rows.
    """
    if slack < 0:
        raise ValueError("slack cannot be negative")
    ring = Ring(num_shards, virtual_nodes)
    df = ring.with_arc(
        pack_columns(
            docs, place=F.xxhash64(key), tie=content_hash(docs), amount=F.lit(1)
        )
    )
    bucketed = BucketedRows(
        df.withColumn("lane", F.pmod("tie", F.lit(_LANES))), "arc", ["lane"]
    )
    arc_counts = dict(bucketed.totals.groupBy("arc").agg(F.sum("amount")).collect())
    routes = ring.routes(
        arc_counts, _shard_capacities(sum(arc_counts.values()), num_shards, slack)
    )
    schema = (
        "arc int, home int, runs array<struct<start bigint, shard int, slot bigint>>"
    )
    numbered = bucketed.with_total_before(["tie", "place"])
    routed = numbered.join(
        F.broadcast(_table(docs.sparkSession, routes, schema)), "arc"
    )
    routed = routed.withColumn(
        "run",
        F.element_at(F.filter("runs", lambda run: run["start"] <= F.col("before")), -1),
    )
    slot = F.col("run.slot") + F.col("before") - F.col("run.start")
    return unpack_columns(
        routed, shard=F.col("run.shard"), slot=slot, home_shard=F.col("home")
    )


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot."""
    file_index = F.floor(F.col("slot") / rows_per_file)
    ordered = assigned.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
