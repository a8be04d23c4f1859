"""A Bloom filter implemented with built-in expressions, for key sets too large to broadcast.

Each key sets four bits of one 64-bit word. Words are stored in pages, one array per row, which
keeps storage overhead low and lets a broadcast join probe the filter within a scan's generated
code.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from coursetrail.functions.columns import named_exprs
from coursetrail.storage.scratch import materialize

WORD_BYTES = 8

_KEYS_PER_WORD = 4
_PAGE_WORDS = 512


@dataclass(frozen=True)
class BloomFilter:
    """An approximate set of integers with a false positive rate of about 0.5%.

    The rate rises if the size is capped below two bytes per key. There are no false negatives.
    """

    pages: DataFrame
    words: int

    @classmethod
    def of(
        cls, keys: DataFrame, column: str, num_keys: int, max_bytes: int
    ) -> "BloomFilter":
        """Build and materialize a filter for a column of roughly ``num_keys`` distinct integers."""
        num_words = max(
            1, min(math.ceil(num_keys / _KEYS_PER_WORD), max_bytes // WORD_BYTES)
        )
        word_index_sql, mask_sql = _word_index_and_mask_sql(column, num_words)
        pages = (
            keys.selectExpr(f"{word_index_sql} AS word", f"{mask_sql} AS bits")
            .union(keys.sparkSession.range(num_words).selectExpr("id", "0L"))
            .groupBy("word")
            .agg(*named_exprs(bits="bit_or(bits)"))
            .groupBy(*named_exprs(_page=f"word DIV {_PAGE_WORDS}"))
            .agg(*named_exprs(_words="sort_array(collect_list((word, bits))).bits"))
        )
        return cls(materialize(pages), num_words)

    def admit(self, rows: DataFrame, column: str) -> DataFrame:
        """Keep rows whose integer ``column`` value might be in the filter, without a shuffle."""
        word_index_sql, mask_sql = _word_index_and_mask_sql(column, self.words)
        page_match_sql = f"{word_index_sql} DIV {_PAGE_WORDS} = _page"
        all_bits_set_sql = (
            f"({mask_sql} & ~_words[int({word_index_sql} % {_PAGE_WORDS})]) = 0"
        )
        return rows.join(
            broadcast(self.pages),
            expr(f"{page_match_sql} AND {all_bits_set_sql}"),
            "left_semi",
        )


def _word_index_and_mask_sql(column: str, num_words: int) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and its bit mask within that word."""
    hash_sql = f"xxhash64(bigint({column}))"
    bit_exprs = (
        f"shiftleft(1L, int(({hash_sql} >>> {shift}) & 63))" for shift in (0, 6, 12, 18)
    )
    return f"(({hash_sql} >>> 24) % {num_words})", f"({' | '.join(bit_exprs)})"
