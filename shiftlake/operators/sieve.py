"""Prefilter a large table by a batch's keys, so that unaffected rows are not shuffled."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.operators import joins
from shiftlake.operators.joins import join_on, large
from shiftlake.runtime import checkpoint

BITS_PER_KEY = 16
WORDS_PER_BLOCK = 16
MAX_BLOCKS = 2**18


class KeyPrefilter:
    """Split rows into candidate key matches (``near``) and definite non-matches (``far``).

    Matching is null-safe and has no false negatives. A small key set is broadcast directly. A
    larger one becomes a Bloom filter of at most 32 MiB, whose false positive rate grows once the
    keys exceed its capacity. Candidates therefore still need an exact comparison.
    """

    def __init__(self, keys: DataFrame):
        self.keys, self.size = keys, keys.count()
        self._blocks = min(
            MAX_BLOCKS, ceil(self.size * BITS_PER_KEY / (64 * WORDS_PER_BLOCK))
        )
        self._filter = self._built() if self.size > joins.MAX_BROADCAST_ROWS else None

    def near(self, rows: DataFrame) -> DataFrame:
        return self._part(rows, is_near=True)

    def far(self, rows: DataFrame) -> DataFrame:
        return self._part(rows, is_near=False)

    def flagged(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that marks the rows matching one of the keys.

        The keys must be distinct. The flag is exact, and false for a null key.
        """
        flagged_keys = self.keys.withColumn(name, F.lit(True))
        key_cols = self.keys.columns
        if self._filter is None:
            joined = join_on(rows, F.broadcast(flagged_keys), key_cols, "left")
        else:
            candidates = join_on(self.near(rows), large(flagged_keys), key_cols, "left")
            joined = candidates.unionByName(self.far(rows), allowMissingColumns=True)
        return joined.withColumn(name, F.col(name).isNotNull())

    def _part(self, rows: DataFrame, is_near: bool) -> DataFrame:
        if self._filter is None:
            how = "semi" if is_near else "anti"
            return join_on(
                rows, F.broadcast(self.keys), self.keys.columns, how, nulls_match=True
            )
        probed = self._hashed(rows).join(F.broadcast(self._filter), "_block", "left")
        might_contain = F.expr("(_words[_word] & _bits) <=> _bits")
        return probed.filter(might_contain if is_near else ~might_contain).select(
            *rows.columns
        )

    def _built(self) -> DataFrame:
        def aggregate_word(index: int) -> Column:
            return F.expr(f"bit_or(IF(_word = {index}, _bits, 0L))")

        words = F.array(*map(aggregate_word, range(WORDS_PER_BLOCK))).alias("_words")
        # A task's keys rarely share a block, so shuffling hashes is cheaper than partial aggregates.
        hashes = self.keys.select(self._hash()).repartition(self._block())
        return checkpoint(self._placed(hashes).groupBy("_block").agg(words))

    def _hashed(self, rows: DataFrame) -> DataFrame:
        return self._placed(rows.select("*", self._hash()))

    def _hash(self) -> Column:
        typed_keys = (
            F.col(field.name).try_cast(field.dataType) for field in self.keys.schema
        )
        return F.xxhash64(*typed_keys).alias("_hash")

    def _block(self) -> Column:
        return F.shiftrightunsigned("_hash", 24) % self._blocks

    def _placed(self, hashed: DataFrame) -> DataFrame:
        """Map each hash to a Bloom filter block, a word in that block and three bits in that word."""
        masks = (
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (6, 12, 18)
        )
        return hashed.withColumns(
            {
                "_block": self._block(),
                "_word": F.pmod("_hash", WORDS_PER_BLOCK).cast("int"),
                "_bits": F.expr(" | ".join(masks)),
            }
        )
