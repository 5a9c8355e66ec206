"""A keyed permutation of the numbers 0 to n-1, as Spark expressions.

A Feistel network on pairs (left, right) permutes a rectangle that is slightly larger
than n. A number that lands at n or above is permuted again until it falls inside
(cycle walking), which leaves a permutation of exactly 0 to n-1.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8


def _sides(n: int) -> tuple[int, int]:
    width = isqrt(n - 1) + 1
    return width, -(-n // width)


def _feistel(number: Column, n: int, key: int) -> Column:
    width, height = _sides(n)

    def one_round(pair: Column, i: Column) -> Column:
        left, right = pair["left"], pair["right"]
        return F.when(i % 2 == 0, F.struct(
            F.pmod(left + F.pmod(F.xxhash64(right, i, F.lit(key)), F.lit(width)), F.lit(width)).alias("left"),
            right.alias("right"),
        )).otherwise(F.struct(
            left.alias("left"),
            F.pmod(right + F.pmod(F.xxhash64(left, i, F.lit(key)), F.lit(height)), F.lit(height)).alias("right"),
        ))

    number = number.cast("long")
    start = F.struct((number % width).cast("long").alias("left"),
                     F.floor(number / F.lit(width)).cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round,
                       lambda pair: pair["right"] * width + pair["left"])


def permute(rows: DataFrame, number: str, n: int, key: int, out: str) -> DataFrame:
    """Add ``out``: the place of ``number`` (0 to n-1) under the permutation of ``key``.

    The rectangle exceeds n by less than sqrt(n) + 1 numbers. Their walks are worked out
    once in a table of that size, which is small enough to broadcast at any n.
    """
    if n < 1:
        return rows.withColumn(out, F.lit(None).cast("long"))
    width, height = _sides(n)
    rows = rows.withColumn(out, _feistel(F.col(number), n, key))
    if width * height == n:
        return rows
    walks = (rows.sparkSession.range(n, width * height)
             .select(F.col("id").alias("_outside"), _feistel(F.col("id"), n, key).alias("_inside")))
    while not walks.filter(F.col("_inside") >= n).isEmpty():
        walks = walks.withColumn("_inside", F.when(
            F.col("_inside") >= n, _feistel(F.col("_inside"), n, key)).otherwise(F.col("_inside")))
    return (rows.join(F.broadcast(walks), F.col(out) == F.col("_outside"), "left")
            .withColumn(out, F.coalesce("_inside", out)).drop("_outside", "_inside"))
