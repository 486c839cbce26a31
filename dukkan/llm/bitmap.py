"""Probable membership of hashes in a large set, from a bitmap of two bytes per member."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dukkan.functions.joins import broadcast_if_small
from dukkan.sources.sinks import materialize

_BITS = 32_768  # bits in a bitmap of Spark's bitmap functions


class Bitmap:
    """The hashes in one column of a table, as bits.

    Every member is found, and about one in 16 other hashes. Rows that can't matter are left out this way
    before they are shuffled or stored. A bitmap that is too large to broadcast is joined like any table.
    """

    def __init__(self, members: DataFrame):
        self.chunks = max(1, -(-16 * members.count() // _BITS))
        (name,) = members.columns
        chunk, bit = self._place(F.col(name))
        bits = members.groupBy(chunk.alias("_chunk")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
        self.bits = broadcast_if_small(materialize(bits, "bitmap"))

    def _place(self, value: Column) -> tuple[Column, Column]:
        at = F.pmod(value, F.lit(self.chunks * _BITS))
        return F.shiftright(at, 15), at % _BITS

    def mark(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """Add whether each row's value may be a member; never for null."""
        chunk, bit = self._place(F.col(column))
        byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
        return rows.join(self.bits, chunk == F.col("_chunk"), "left").select(*rows.columns, found.alias(name))
