"""Near-duplicate detection with SimHash fingerprints.

Fingerprints within Hamming distance `radius` differ in at most `radius` of any set of disjoint bands (Manku et al.,
"Detecting Near-Duplicates for Web Crawling", 2007). Distinct fingerprints are therefore bucketed by every combination
of all but `radius` bands and compared within each bucket using `bit_slices`. Matches are then clustered into connected
components. Bucketing introduces no false negatives.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shelfspark.llm.batches import iter_bounded_slices
from shelfspark.llm.bit_slices import to_bit_matrix, find_spanning_edges
from shelfspark.llm.documents import (
    repartition_for_python,
    read_corpus_table,
    drop_flagged_documents,
)
from shelfspark.operators.graph.components import connected_components
from shelfspark.operators.joins import lookup
from shelfspark.scratch import checkpoint, checkpoint_with_metrics
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
STRIPE_SIZE = 4096

_SHINGLES_PER_SUM = 2**16 - 1
_FINGERPRINTS_PER_CALL = 1 << 16
# Longer keys would need too many hash tables; buckets that are still large are split instead.
_SUFFICIENT_KEY_BITS = 32


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_SUM):
        bit_counts += to_bit_matrix(hashes[start : start + _SHINGLES_PER_SUM]).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: a bit is set if it is set in more than half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with too few words forms a single
    shingle. Null or blank text returns 0.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _fingerprint(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return compute_fingerprints(text)


def build_key_masks(num_fingerprints: int, radius: int, bucket_size: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `radius` are equal under at least one mask.

    Uses the fewest bands that give at most `bucket_size` random fingerprints per key or reach `_SUFFICIENT_KEY_BITS`.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    for num_bands in range(radius + 1, 65):
        bounds = [64 * band // num_bands for band in range(num_bands + 1)]
        bands = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
        masks = [
            sum(key_bands) for key_bands in combinations(bands, num_bands - radius)
        ]
        key_bits = min(mask.bit_count() for mask in masks)
        if (
            num_fingerprints >> key_bits <= bucket_size
            or key_bits >= _SUFFICIENT_KEY_BITS
        ):
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_into_bands(bits: Column, num_bands: int) -> Column:
    """Distribute the set `bits` round-robin across an array of `num_bands` masks."""
    set_bits = F.filter(
        lit(1 << np.arange(64, dtype=np.int64)), lambda bit: bits.bitwiseAND(bit) != 0
    )

    def build_band_mask(band_idx: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, idx: idx % num_bands == band_idx)
        return aggregate(
            band_bits, lit(0).cast("bigint"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return transform(lit(list(range(num_bands))), build_band_mask)


def _find_hot_buckets(
    bucketed_df: DataFrame, radius: int, stripe_size: int
) -> DataFrame:
    """Find each `bucket` with more than two `stripes`, adding `bands` of its varying bits if it is worth splitting.

    Splitting is worthwhile if it replicates fingerprints far less than striping, and each band has more possible
    values than there are bands.
    """
    num_bands = radius + 1
    num_stripes = ceil(count("*") / stripe_size)
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    large_buckets = (
        bucketed_df.groupBy("bucket")
        .agg(num_stripes.alias("stripes"), varying_bits.alias("varying"))
        .filter(col("stripes") > 2)
    )
    should_split = (col("stripes") > 2 * num_bands) & (
        bit_count("varying") >= num_bands * num_bands.bit_length()
    )
    bands = when(should_split, _split_into_bands(col("varying"), num_bands))
    return large_buckets.select("bucket", "stripes", bands.alias("bands"))


def _split_hot_buckets(
    bucketed_df: DataFrame, radius: int, stripe_size: int
) -> Iterator[DataFrame]:
    """Split hot buckets repeatedly, yielding one DataFrame of `fingerprint`, `bucket` and `stripes` per level.

    Similar fingerprints in a hot bucket also match on one of its bands, so each band becomes a bucket key at the next
    level. Fewer bits vary at each level, so splitting terminates after a few levels.
    """
    while True:
        large_buckets, (num_hot,) = checkpoint_with_metrics(
            _find_hot_buckets(bucketed_df, radius, stripe_size), count("bands")
        )
        joined_df = lookup(bucketed_df, large_buckets, ["bucket"], "left")
        yield joined_df.filter(col("bands").isNull()).drop("bands").fillna(
            2, ["stripes"]
        )
        if not num_hot:
            return
        key = xxhash64("bucket", "band", col("fingerprint").bitwiseAND(col("band")))
        bucketed_df = checkpoint(
            joined_df.withColumn("band", explode("bands")).select(
                "fingerprint", key.alias("bucket")
            )
        )


def build_comparison_tiles(
    distinct_df: DataFrame, masks: list[int], radius: int, stripe_size: int
) -> DataFrame:
    """Build bounded-size lists of `fingerprints` (tiles) covering every pair that shares a key and is within `radius`.

    Hot buckets are split on additional bands. A bucket that is still large is hashed into a few stripes, and each pair
    of stripes forms a tile. Any other bucket is treated as two stripes, so it forms a single tile.
    """
    keys = [
        xxhash64(lit(table_id), col("fingerprint").bitwiseAND(mask))
        for table_id, mask in enumerate(masks)
    ]
    bucketed_df = distinct_df.select(
        "fingerprint", explode(array(*keys)).alias("bucket")
    )
    striped_df = reduce(
        lambda acc, df: acc.unionByName(df),
        _split_hot_buckets(bucketed_df, radius, stripe_size),
    )

    stripe = pmod(xxhash64("fingerprint"), "stripes")
    replicated_df = striped_df.withColumn(
        "other", explode(sequence(lit(0), col("stripes") - 1))
    )
    by_tile = replicated_df.filter(stripe != col("other")).groupBy(
        "bucket", least(stripe, "other"), greatest(stripe, "other")
    )
    tiles = by_tile.agg(collect_list("fingerprint").alias("fingerprints"))
    return tiles.select("fingerprints").filter(size("fingerprints") > 1)


def _find_similar_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    def compare_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["fingerprints"].value_lengths().to_numpy()
            for tile_slice in iter_bounded_slices(sizes, _FINGERPRINTS_PER_CALL):
                fingerprints = (
                    batch["fingerprints"][tile_slice]
                    .flatten()
                    .to_numpy()
                    .view(np.uint64)
                )
                a, b = find_spanning_edges(fingerprints, sizes[tile_slice], radius)
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    return tiles.mapInArrow(compare_fingerprints, "a bigint, b bigint").distinct()


def cluster_fingerprints(
    df: DataFrame, radius: int = RADIUS, stripe_size: int = STRIPE_SIZE
) -> DataFrame:
    """Return each `doc_id` and `fingerprint` with its `component_id`, the minimum id in its connected component.

    Fingerprints are connected if they are within Hamming distance `radius`, and are deduplicated before comparison.
    `stripe_size` bounds memory per task and does not affect the result.
    """
    df = checkpoint(df.select("doc_id", "fingerprint"))
    fingerprint_stats = df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    distinct_df, (num_distinct,) = checkpoint_with_metrics(
        fingerprint_stats, count("*")
    )
    tiles = build_comparison_tiles(
        distinct_df,
        build_key_masks(num_distinct, radius, stripe_size // 2),
        radius,
        stripe_size,
    )
    components = connected_components(_find_similar_pairs(tiles, radius)).toDF(
        "fingerprint", "component"
    )

    members = checkpoint(
        distinct_df.join(components, "fingerprint", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select(
            "fingerprint",
            "first_id",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    component_ids = checkpoint(
        lookup(members, min_ids, ["component"]).select("fingerprint", "component_id")
    )
    joined_df = lookup(df, component_ids, ["fingerprint"], "left")
    return joined_df.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's `doc_id`, full-text `fingerprint` and the `component_id` of its near-duplicate cluster.

    Null and blank texts have fingerprint 0, which is matched like any other. Duplicate rows get the same result. Rows
    with a null id still connect other rows, and `component_id` is null only if every id in the component is null.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = repartition_for_python(documents.select("doc_id", "text"))
    return cluster_fingerprints(
        texts.select("doc_id", simhash("text", shingle_words).alias("fingerprint")),
        radius,
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the minimum id in each `find_near_duplicates` component, preserving all columns.

    Null ids sort last. Rows that share an id are duplicates only if their texts are near-duplicates.
    """
    is_duplicate = col("doc_id") != col("component_id")
    return drop_flagged_documents(
        documents,
        lambda texts: find_near_duplicates(texts, shingle_words, radius).filter(
            is_duplicate
        ),
    )


def near_copy_components(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate cluster."""
    components = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, radius
    )
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )
