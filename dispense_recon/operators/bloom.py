"""Pre-filter rows before a shuffle using a Bloom filter on their keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A block is eight 64-bit words, so this many take about 100 MB when broadcast. The false positive
# rate is 1 in 50,000 with 16 million keys and 1 in 100 with 48 million.
MAX_BLOCKS = 1_000_000

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 16


class BloomFilter:
    """A split-block Bloom filter over the `key` column of `members`, stored as a broadcast table.

    One hash of a key selects its block, and another selects a bit in each word of that block.
    Blocks are partially aggregated before the shuffle, and the table never exceeds `max_blocks`
    rows: extra members only raise the false positive rate. The filtered rows are not shuffled.

    Args:
        expected_count: Approximate number of members, used to size the filter.
    """

    def __init__(
        self,
        members: DataFrame,
        key: str,
        expected_count: int,
        max_blocks: int = MAX_BLOCKS,
    ) -> None:
        block_index = f"pmod(xxhash64({key}), {min(expected_count // _KEYS_PER_BLOCK + 1, max_blocks)})"
        bit_positions = (
            f"int((xxhash64({key}, 1) >> {6 * word}) & 63)"
            for word in range(_WORDS_PER_BLOCK)
        )
        bit_masks = {
            f"_word{word}": f"shiftleft(1L, {position})"
            for word, position in enumerate(bit_positions)
        }
        word_aggs = (
            F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()
        )
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in bit_masks.items()
        )
        self._blocks = F.broadcast(
            members.groupBy(F.expr(f"{block_index} AS _block")).agg(*word_aggs)
        )
        self._holds_key = F.expr(f"{block_index} = _block AND {all_bits_set}")

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is a member, plus a few false positives."""
        return df.join(self._blocks, self._holds_key, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows that `passing` excludes, whose keys are definitely not members."""
        return df.join(self._blocks, self._holds_key, "left_anti")
