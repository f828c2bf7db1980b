"""An exact set similarity join that compares only a small fraction of all pairs.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008) and Sandes et al., "Bitmap Filter"
(2020). Under a global token order, two similar sets must share a token in their prefixes. Tokens that generate the
fewest pairs are ordered first, and the prefixes are joined on token. A candidate pair is pruned during the join if the
set sizes, token positions or bitmap signatures rule out sufficient overlap. The filters have no false negatives.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    bit_count,
    call_function,
    ceil,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    when,
    xxhash64,
)

from shelfspark.operators.joins import lookup
from shelfspark.scratch import checkpoint

# A token in more sets than this on either side is salted into a grid of cells with about this many sets per side.
SETS_PER_CELL = 2000

_SIGNATURE_WORDS = 2
_SIDES = ("left", "right")


def _signature(tokens_col: str) -> Column:
    """Build a bitmap where each token flips one bit. Hamming distance is a lower bound on the differing tokens."""

    def flip_bit(word: int, bits: Column, token: Column) -> Column:
        bit_index = pmod(F.hash(token), lit(64 * _SIGNATURE_WORDS)) - 64 * word
        mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        return when(bit_index.between(0, 63), bits.bitwiseXOR(mask)).otherwise(bits)

    zero = lit(0).cast("bigint")
    return array(
        *[
            aggregate(tokens_col, zero, partial(flip_bit, word))
            for word in range(_SIGNATURE_WORDS)
        ]
    )


def _side_counts() -> list[Column]:
    return [count_if(col("side") == side) for side in _SIDES]


def _prefix_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix tokens, with `remaining`, the inclusive token count from each to the end of the set.

    A match shares at least `threshold` of a set's tokens, so that many must remain at the first shared token. Tokens
    found on only one side count as first in the order and are dropped, since they cannot match.
    """
    occurrences = sets.select(
        "side", "set_no", "size", "signature", explode("tokens").alias("token")
    )
    left_count, right_count = _side_counts()
    pair_counts = occurrences.groupBy("token").agg(
        (left_count.cast("double") * right_count).alias("pairs")
    )
    shared_tokens = lookup(
        occurrences, checkpoint(pair_counts.filter(col("pairs") > 0)), ["token"]
    )
    reverse_window = Window.partitionBy("set_no").orderBy(desc("pairs"), desc("token"))
    ranked = shared_tokens.withColumn(
        "remaining", row_number().over(reverse_window).cast("bigint")
    ).drop("pairs")
    return ranked.filter(
        col("remaining") * threshold.denominator >= col("size") * threshold.numerator
    )


def _salt_prefixes(prefixes: DataFrame, sets_per_cell: int) -> list[DataFrame]:
    """Return the left and right prefixes, salting each hot token so that each of its pairs joins in one grid cell."""
    num_salts = [
        ceil(count / sets_per_cell).alias(f"{side}_strips")
        for side, count in zip(_SIDES, _side_counts())
    ]
    hot_tokens = (
        prefixes.groupBy("token")
        .agg(*num_salts)
        .filter(col("left_strips") * col("right_strips") > 1)
    )
    joined = lookup(prefixes, checkpoint(hot_tokens), ["token"], "left").fillna(
        1, ["left_strips", "right_strips"]
    )
    return [
        joined.filter(col("side") == side).select(
            "token",
            pmod(xxhash64("set_no"), f"{side}_strips").alias(f"{side}_strip"),
            explode(sequence(lit(0), col(f"{other}_strips") - 1)).alias(
                f"{other}_strip"
            ),
            *[
                col(name).alias(f"{side}_{name}")
                for name in ("set_no", "size", "signature", "remaining")
            ],
        )
        for side, other in (_SIDES, _SIDES[::-1])
    ]


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether `overlap` meets the Jaccard threshold. Integer arithmetic keeps pairs exactly at the threshold."""
    return (
        overlap * threshold.denominator
        >= (col("left_size") + col("right_size") - overlap) * threshold.numerator
    )


def prepare_sets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union and checkpoint the non-empty sets of both sides, adding `side`, `set_no`, `size` and `signature`."""
    sides = [
        df.select(lit(side).alias("side"), "set_id", "tokens")
        for side, df in zip(_SIDES, (left, right))
    ]
    sets = DataFrame.union(*sides).withColumn(
        "tokens", array_distinct(array_compact("tokens"))
    )
    new_cols = {
        "set_no": monotonically_increasing_id(),
        "size": size("tokens").cast("bigint"),
        "signature": _signature("tokens"),
    }
    return checkpoint(sets.withColumns(new_cols).filter(col("size") > 0))


def generate_candidate_pairs(
    sets: DataFrame, threshold: Fraction, sets_per_cell: int = SETS_PER_CELL
) -> DataFrame:
    """Return the distinct (`left_set_no`, `right_set_no`) pairs from `prepare_sets` output that pass all filters."""
    left, right = _salt_prefixes(
        checkpoint(_prefix_tokens(sets, threshold)), sets_per_cell
    )
    word_pairs = [
        (left["left_signature"][word], right["right_signature"][word])
        for word in range(_SIGNATURE_WORDS)
    ]
    hamming_distance = sum(
        bit_count(left_word.bitwiseXOR(right_word))
        for left_word, right_word in word_pairs
    )
    signature_bound = shiftright(
        col("left_size") + col("right_size") - hamming_distance, 1
    )
    max_overlap = least("left_remaining", "right_remaining", signature_bound)
    pairs = left.join(right, ["token", "left_strip", "right_strip"]).filter(
        _meets_threshold(max_overlap, threshold)
    )
    return pairs.select("left_set_no", "right_set_no").distinct()


def jaccard_similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: Fraction,
    sets_per_cell: int = SETS_PER_CELL,
) -> DataFrame:
    """Return every (`left_id`, `right_id`) pair with a Jaccard `similarity` of at least `threshold`.

    Both inputs need a `set_id` and a `tokens` array; null and duplicate tokens are ignored. Empty sets never match.
    Deduplicate the sets first and expand the result afterwards, since identical sets only multiply the work.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    sets = prepare_sets(left, right)
    pairs = checkpoint(generate_candidate_pairs(sets, threshold, sets_per_cell))
    for side in _SIDES:
        side_sets = sets.filter(col("side") == side).select(
            "set_no", "set_id", "size", "tokens"
        )
        columns = [f"{side}_{name}" for name in ("set_no", "id", "size", "tokens")]
        pairs = lookup(pairs, side_sets.toDF(*columns), columns[:1])
    overlap = size(array_intersect("left_tokens", "right_tokens")).cast("bigint")
    jaccard = overlap / (col("left_size") + col("right_size") - overlap)
    return pairs.filter(_meets_threshold(overlap, threshold)).select(
        "left_id", "right_id", jaccard.alias("similarity")
    )
