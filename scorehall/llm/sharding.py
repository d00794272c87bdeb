"""Shuffle rows into shards reproducibly, with built-in functions only.

Rows are numbered in the order of their ids, and a keyed Feistel network permutes the numbers
(Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Position p of the shuffled order
is slot p div n of shard p mod n. So a row's place follows from its number, and the row at a place
from that place, by arithmetic alone: a loader can resume anywhere without a stored permutation.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from scorehall.llm.frames import content_hash, add_row_numbers

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class ShardPermutation:
    """A permutation of the numbers below `n_rows`, dealt into `n_shards`."""

    n_rows: int
    n_shards: int
    seed: int = 0

    def position(self, row_number: Column) -> Column:
        """Where a row comes in the shuffled order."""
        return self._walk(row_number, self._encipher)

    def shard(self, position: Column) -> Column:
        """The shard of a position."""
        return (position % self.n_shards).cast("int")

    def slot(self, position: Column) -> Column:
        """The place of a position within its shard."""
        return _integer_divide(position, self.n_shards)

    def row_number_at(self, shard: Column, slot: Column) -> Column:
        """The number of the row in a shard's slot."""
        return self._walk(slot.cast("bigint") * self.n_shards + shard, self._decipher)

    @property
    def _side(self) -> int:
        """The network permutes the smallest square that holds all rows."""
        return math.isqrt(max(self.n_rows - 1, 0)) + 1

    def _walk(self, number: Column, permute: Callable[[Column], Column]) -> Column:
        """Follow the number's cycle until it is back among the row numbers.

        A walk meets each spare number of the square at most once, so that many steps always
        suffice. There are under 2 √n of them, and no more rows than that have to walk at all.
        """
        spare_steps = sequence(lit(0), lit(self._side**2 - self.n_rows))

        def step(value: Column, _: Column) -> Column:
            return when(value < self.n_rows, value).otherwise(permute(value))

        def settle(value: Column) -> Column:
            walked = aggregate(spare_steps, value, step)
            return when(value < self.n_rows, value).otherwise(walked)

        return transform(array(permute(number.cast("bigint"))), settle)[0]

    def _encipher(self, number: Column) -> Column:
        def forward(value: Column, step: Column) -> Column:
            left = _integer_divide(value, self._side)
            right = value % self._side
            return right * self._side + pmod(left + self._mask(right, step), self._side)

        return aggregate(sequence(lit(1), lit(_FEISTEL_ROUNDS)), number, forward)

    def _decipher(self, number: Column) -> Column:
        def backward(value: Column, step: Column) -> Column:
            right = _integer_divide(value, self._side)
            masked = value % self._side
            return (
                pmod(masked - self._mask(right, step), self._side) * self._side + right
            )

        return aggregate(sequence(lit(_FEISTEL_ROUNDS), lit(1)), number, backward)

    def _mask(self, half: Column, step: Column) -> Column:
        return pmod(xxhash64(lit(self.seed).cast("bigint"), step, half), self._side)


def shard_rows(
    rows: DataFrame, n_shards: int, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add each row's `row_number` in id order, and its `shard` and `slot` after shuffling.

    Shards differ by at most one row, and their slots count from 0 without gaps. The result depends
    on the rows and the seed, but not on their order or partitioning.

    Null ids come first. Rows that share an id are ordered by a hash of their content, and repeated
    rows each get a slot. Other columns, null or long, pass through; any that have the three names
    are replaced. An empty table stays empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    numbered, n_rows = add_row_numbers(
        rows, [col(id_column), content_hash(rows)], "row_number"
    )
    shuffle = ShardPermutation(n_rows, n_shards, seed)
    position = col("slot")
    shuffled = numbered.withColumn("slot", shuffle.position(col("row_number")))
    return shuffled.withColumns(
        {"shard": shuffle.shard(position), "slot": shuffle.slot(position)}
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a Parquet folder per shard, whose files hold its slots in the order of their names.

    A shard is written by as many tasks as its size calls for. `folder` must not exist yet.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(folder, partitionBy="shard")


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
