"""Looking up some keys in a large stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Key hashes are told apart up to this number: a million longs, however many keys there are.
HASHES = 1 << 26


def rows_of_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among those of ``keys``.

    Every task first gets a bitmap of the keys' hashes and drops the rows that it rules out, so
    that a few keys are found without shuffling the whole table. ``keys`` is read twice."""
    place = F.pmod(F.xxhash64(key), F.lit(HASHES))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    likely = rows.join(F.broadcast(bitmap), (word == F.col("_word")) & (F.getbit("_bits", bit) == 1), "left_semi")
    return likely.join(keys.select(key), key, "left_semi")
