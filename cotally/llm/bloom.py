"""Blocked Bloom filters, built and probed with SQL functions alone.

A 64-bit hash chooses one word of the filter and four bits in it (Putze, Sanders and Singler, 2007). A filter is
a table with one row per word in use, so an ample number of words costs nothing. For probing it is folded to as
many words as the broadcast limit allows. A fuller filter lets more rows through, but it never misses one.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from cotally import limits
from cotally.functions.columns import get_unused_column_name
from cotally.operators.joins import detect_lookup_hot_keys, salted_lookup
from cotally.sources.scratch import materialize

_BITS_PER_HASH = 4
# Six bits of the hash choose each bit of the word, and the rest of the hash chooses the word.
_WORD_SHIFT = 6 * _BITS_PER_HASH
_BYTES_PER_ROW = 24


class BloomFilter(NamedTuple):
    """``words`` has the rows ``(word_no, bits)``, at most ``n_words`` of them."""

    words: DataFrame
    n_words: int

    @classmethod
    def of_all(cls, rows: DataFrame, hashed: Column) -> "BloomFilter":
        """The filter of every hash in ``rows``."""
        return cls._folded(_build_filter_entries(rows, hashed))

    @classmethod
    def of_repeated(cls, rows: DataFrame, hashed: Column) -> "BloomFilter":
        """The filter of the hashes that may occur more than once.

        All hashes are entered, and each word counts how often a bit was set in it. A repeated hash sets bits that
        are set already, so only the words in which that happened are kept. Tasks merge their own entries first.
        """
        words = _build_filter_entries(rows, hashed).groupBy("word_no")
        filled = words.agg(
            expr("bit_or(bits) AS bits"), expr("sum(bit_count(bits)) AS n_settings")
        )
        return cls._folded(filled.filter("n_settings > bit_count(bits)"))

    def split(self, rows: DataFrame, hashed: Column) -> tuple[DataFrame, DataFrame]:
        """The rows whose hash may be in the filter, and those whose hash is not. Neither is shuffled."""
        value, word_no, bits = (
            get_unused_column_name(rows, stem) for stem in ("hashed", "word_no", "bits")
        )
        its_word = expr(f"{_word_index_sql(value)} % {self.n_words} = {word_no}")
        probed = rows.withColumn(value, hashed).join(
            broadcast(self.words.toDF(word_no, bits)), its_word, "left"
        )
        found = expr(f"({_bit_mask_sql(value)} & ~coalesce({bits}, 0L)) = 0")
        return probed.filter(found).drop(value, word_no, bits), probed.filter(
            ~found
        ).drop(value, word_no, bits)

    @classmethod
    def _folded(cls, words: DataFrame) -> "BloomFilter":
        n_words = max(
            limits.BROADCAST_BYTES.of(words.sparkSession) // _BYTES_PER_ROW, 1
        )
        folded = words.groupBy(expr(f"word_no % {n_words} AS word_no")).agg(
            expr("bit_or(bits) AS bits")
        )
        return cls(materialize(folded), n_words)


def filtered_lookup(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """An inner, left or anti join to a table with one row per key. Only rows that may have a match are shuffled."""
    table = materialize(table)
    hashed = xxhash64(*keys)
    likely, unmatched = BloomFilter.of_all(table, hashed).split(rows, hashed)
    joined = salted_lookup(
        likely, table, keys, detect_lookup_hot_keys(likely, keys), how
    )
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _build_filter_entries(rows: DataFrame, hashed: Column) -> DataFrame:
    hashes = rows.select(hashed.alias("hashed"))
    return hashes.selectExpr(
        f"{_word_index_sql('hashed')} AS word_no", f"{_bit_mask_sql('hashed')} AS bits"
    )


def _word_index_sql(hashed: str) -> str:
    return f"shiftrightunsigned({hashed}, {_WORD_SHIFT})"


def _bit_mask_sql(hashed: str) -> str:
    bits = (
        f"shiftleft(1L, int(shiftright({hashed}, {6 * number}) & 63))"
        for number in range(_BITS_PER_HASH)
    )
    return f"({' | '.join(bits)})"
