"""Exact top-k inner-product search by the three-phase uniform threshold algorithm.

The components of the vectors are dealt to m shards, so a score is the sum of m partial scores that
different tasks compute (Cao and Wang, "Efficient top-k query calculation in distributed networks",
PODC 2004).

1. Every shard reports its best entries. Their k-th best total is a floor for the true k-th score.
2. A candidate that reaches the floor has at least an m-th of it in some shard. That cutoff goes to
   all shards, which report every entry that reaches it.
3. Entries whose upper bound misses the floor go, and the others' missing parts are looked up.

The phases score the candidates less their mean. That moves all of a query's scores by the same
amount, and keeps a direction that all vectors share from lifting a whole shard above the cutoff.

Queries and candidates meet in tiles of one block of each, so neither side has to fit anywhere.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.money import or_zero
from quartercast.llm.arrays import batch_by_size
from quartercast.llm.frames import column
from quartercast.session import ship_package
from quartercast.sources.scratch import materialize, materialize_with_cleanup

_CELLS_PER_BATCH = 2**21
# A stage with more tiles gives each task several, which it works through one at a time.
_MOST_TASKS = 2**16
_TILE_KEY = ["query_block", "block", "shard"]
_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "vec_id", "shard", "partial"], pa.int64())
)

# Positions of queries and of candidates in a tile, and their partial scores.
Entries = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SearchSettings:
    """How the work is divided. None of it changes the result."""

    shards: int = 2
    candidates_per_block: int = 2**14
    queries_per_block: int = 2**13
    # In the first phase a shard reports about so many times k entries, to get a high floor.
    depth: int = 10


def quantize(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` for every component; null if one of them is null or not finite."""
    values = vector.cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


class _Tile:
    """One shard of a block of queries and of a block of candidates, the latter in order of id."""

    def __init__(
        self, queries: pa.Table, candidates: pa.Table, centre: np.ndarray
    ) -> None:
        candidates = candidates.sort_by("vec_id")
        self.queries = queries
        self.query_ids = queries["query_id"].to_numpy()
        self.ids = candidates["vec_id"].to_numpy()
        self._left, parts = (
            side["part"].combine_chunks().flatten().to_numpy().reshape(len(side), -1)
            for side in (queries, candidates)
        )
        self._right = parts - centre

    def _score_lists(self) -> Iterator[tuple[slice, np.ndarray]]:
        """All partial scores, a few queries at a time. Doubles serve only where exact."""
        largest = int(np.abs(self._left).max()) * int(np.abs(self._right).max())
        kind = np.float64 if largest * self._left.shape[1] < 2**53 else np.int64
        right = self._right.T.astype(kind)
        for some in batch_by_size(
            np.full(len(self.query_ids), len(self.ids)), _CELLS_PER_BATCH
        ):
            yield some, (self._left[some].astype(kind) @ right).astype(np.int64)

    def best(self, depth: int) -> Entries:
        """The ``depth`` best entries of each query."""
        depth = min(depth, len(self.ids))
        for some, scores in self._score_lists():
            columns = np.argpartition(scores, -depth, axis=1)[:, -depth:].ravel()
            rows = np.repeat(np.arange(len(scores)), depth)
            yield some.start + rows, columns, scores[rows, columns]

    def reaching(self, shards: int) -> Entries:
        """The entries that reach their query's cutoff.

        A candidate after the floor's own in id order loses a tie, so it must exceed the floor. That
        keeps the entries few even when all scores are equal.
        """
        floors, last_ids = (
            self.queries[name].to_numpy() for name in ("floor", "floor_id")
        )
        for some, scores in self._score_lists():
            needed = floors[some, None] + (self.ids > last_ids[some, None])
            rows, columns = np.nonzero(scores * shards >= needed)
            yield some.start + rows, columns, scores[rows, columns]

    def wanted(self) -> Entries:
        """The entries that each query asks for by id."""
        wanted = self.queries["wanted"].combine_chunks()
        rows = wanted.value_parent_indices().to_numpy()
        columns = np.searchsorted(self.ids, wanted.flatten().to_numpy())
        for some in batch_by_size(
            np.full(len(rows), self._left.shape[1]), _CELLS_PER_BATCH
        ):
            products = np.einsum(
                "ij,ij->i", self._left[rows[some]], self._right[columns[some]]
            )
            yield rows[some], columns[some], products


class _ShardedVectors:
    """The sharded vectors, and the requests that the phases put to them."""

    def __init__(
        self, queries: DataFrame, candidates: DataFrame, settings: SearchSettings
    ) -> None:
        (n_queries, *query_sizes), (n_candidates, *sizes) = _get_vector_stats(
            queries
        ), _get_vector_stats(candidates)
        self.count = settings.shards
        width = max(1, math.ceil(max(query_sizes[0], sizes[0]) / self.count))
        if width * self.count * query_sizes[1] * sizes[1] >= 2**61:
            raise ValueError(
                "the components are so large that a score may not fit in 64 bits"
            )
        self.blocks = max(1, math.ceil(n_candidates / settings.candidates_per_block))
        self._query_blocks = max(1, math.ceil(n_queries / settings.queries_per_block))
        padded = F.concat(
            "vector", F.array_repeat(F.lit(0).cast("long"), width * self.count)
        )
        slices = [
            F.slice(padded, shard * width + 1, width) for shard in range(self.count)
        ]
        parts = F.posexplode(F.array(*slices)).alias("shard", "part")
        self.queries = queries.select(F.col("vec_id").alias("query_id"), parts)
        self._candidates = candidates.select(
            "vec_id", parts, self._block().alias("block")
        )
        means = (
            candidates.select(F.posexplode(padded))
            .groupBy("pos")
            .agg(F.avg("col"))
            .collect()
        )
        centre = [round(mean) for _, mean in sorted(means)] + [0] * width * self.count
        self._centre = np.array(centre[: width * self.count], np.int64).reshape(
            self.count, width
        )
        products = F.zip_with(
            "vector", F.lit(self._centre.ravel()), lambda x, y: or_zero(x * y)
        )
        shift = F.aggregate(
            products, F.lit(0).cast("long"), lambda total, more: total + more
        )
        self.shifts = queries.select(
            F.col("vec_id").alias("query_id"), shift.alias("shift")
        )

    def _block(self) -> Column:
        return _hash_to_block("vec_id", self.blocks)

    def ask_all(
        self, queries: DataFrame, answer: Callable[[_Tile], Entries]
    ) -> DataFrame:
        """Put the same request to every block of every shard."""
        return self._ask(
            queries.withColumn("block", _explode_block_ids(self.blocks)), answer
        )

    def _ask(
        self, requests: DataFrame, answer: Callable[[_Tile], Entries]
    ) -> DataFrame:
        centre = self._centre

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(list(batches))
            queries, candidates = (
                rows.filter(rows[id_].is_valid()) for id_ in _ENTRY_SCHEMA.names[:2]
            )
            if len(queries) and len(candidates):
                shard = queries["shard"][0].as_py()
                tile = _Tile(queries, candidates, centre[shard])
                for asking, found, scores in answer(tile):
                    ids = tile.query_ids[asking], tile.ids[found]
                    yield pa.record_batch(
                        [*ids, np.full(len(scores), shard), scores], _ENTRY_SCHEMA
                    )

        tasks = min(self._query_blocks * self.blocks * self.count, _MOST_TASKS)
        requests = requests.withColumn(
            "query_block", _hash_to_block("query_id", self._query_blocks)
        )
        candidates = self._candidates.withColumn(
            "query_block", _explode_block_ids(self._query_blocks)
        )
        both = requests.unionByName(candidates, allowMissingColumns=True)
        schema = ", ".join(f"{name} long" for name in _ENTRY_SCHEMA.names)
        entries = (
            both.repartition(tasks, *_TILE_KEY)
            .groupBy(*_TILE_KEY)
            .applyInArrow(work, schema)
        )
        return entries.filter(F.col("query_id") != F.col("vec_id"))

    def resolve(self, pairs: DataFrame) -> DataFrame:
        """The exact ``score`` of pairs from :func:`_summed`, whose missing parts are looked up."""
        pairs = materialize(pairs)
        missing = F.array_except(F.sequence(F.lit(0), F.lit(self.count - 1)), "seen")
        requests = (
            pairs.select("query_id", "vec_id", F.explode(missing).alias("shard"))
            .groupBy("query_id", "shard", self._block().alias("block"))
            .agg(F.collect_list("vec_id").alias("wanted"))
            .join(self.queries, ["query_id", "shard"])
        )
        parts = (
            self._ask(requests, _Tile.wanted)
            .drop("shard")
            .unionByName(pairs.drop("seen"))
        )
        return parts.groupBy("query_id", "vec_id").agg(F.sum("partial").alias("score"))


def _hash_to_block(id_col: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int")


def _explode_block_ids(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def _get_vector_stats(vectors: DataFrame) -> list[float]:
    """The number of vectors, their greatest length and their largest component."""
    extremes = F.array_max("vector").cast("double"), -F.array_min("vector").cast(
        "double"
    )
    row = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(F.greatest(*extremes))
    ).first()
    return [value or 0 for value in row]


def _summed(entries: DataFrame) -> DataFrame:
    """Per pair, the sum of the ``partial`` scores that were reported and the shards ``seen``."""
    return entries.groupBy("query_id", "vec_id").agg(
        F.sum("partial").alias("partial"),
        F.collect_list(F.col("shard").cast("int")).alias("seen"),
    )


def _top_n_per_key(
    rows: DataFrame, count: int, key: str, *order: Column | str
) -> DataFrame:
    """The first ``count`` rows per key, with their ``rank``. Each task drops its own surplus."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= count)


def _get_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = rows.select(
        column(id_col).cast("long").alias("vec_id"),
        column(vector_col).cast("array<long>").alias("vector"),
    )
    is_whole = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return _top_n_per_key(vectors.filter(is_whole), 1, "vec_id", "vector").drop("rank")


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Each query's ``k`` best candidates, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors hold integers; see :func:`quantized`. A candidate with the query's own id is skipped,
    ties go to the smaller id, and a query with fewer than ``k`` candidates gets them all. Rows with
    a null id, vector or component take no part. A repeated id counts once, with its least vector.
    Shorter vectors are padded with zeros. An empty table on either side gives an empty result.
    """
    ship_package(queries.sparkSession)

    def best(scores: DataFrame) -> DataFrame:
        return _top_n_per_key(scores, k, "query_id", F.desc("score"), "vec_id")

    def build() -> DataFrame:
        # Copies of a vector tie, so only the first k can be returned, besides the query itself.
        contenders = _top_n_per_key(
            _get_valid_vectors(candidates, id_col, vector_col),
            k + 1,
            "vector",
            "vec_id",
        )
        asking = materialize(_get_valid_vectors(queries, id_col, vector_col))
        shards = _ShardedVectors(asking, materialize(contenders.drop("rank")), settings)

        depth = max(k + 1, math.ceil(settings.depth * k / shards.blocks))
        leaders = shards.ask_all(shards.queries, lambda tile: tile.best(depth))
        floors = materialize(
            best(shards.resolve(_summed(leaders)))
            .groupBy("query_id")
            .agg(
                F.min("score").alias("floor"),
                F.max_by("vec_id", "rank").alias("floor_id"),
            )
        )

        with_floors = shards.queries.join(floors, "query_id")
        sufficient = shards.ask_all(
            with_floors, lambda tile: tile.reaching(settings.shards)
        )

        # A part that wasn't reported is at most the floor's m-th, rounded down.
        most = F.expr(f"(floor - pmod(floor, {shards.count})) div {shards.count}")
        upper_bound = F.col("partial") + (shards.count - F.size("seen")) * most
        hopeful = (
            _summed(sufficient)
            .join(floors, "query_id")
            .filter(upper_bound >= F.col("floor"))
        )
        scores = shards.resolve(hopeful.drop("floor", "floor_id"))
        score = (F.col("score") + F.col("shift")).alias("score")
        shifted = best(scores).join(shards.shifts, "query_id")
        return shifted.select("query_id", "rank", "vec_id", score)

    return materialize_with_cleanup(build)
