"""Detect benchmark passages in training documents with `spaced_seeds`, using only Spark expressions.

Document seeds are joined to benchmark item seeds, and each hit is verified by comparing the surrounding words. A hot
seed shared by many distinct passages, such as a question stem, would fan out each matching document to all of them.
Its hits are therefore rehashed with full-window masks, where equal hashes imply an overlap. Items that share a
passage or a window hash are joined as a single item set.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    bit_count,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfspark.llm.documents import read_corpus_table, drop_flagged_documents
from shelfspark.llm.spaced_seeds import SeedPlan, SeedScheme, mask_positions
from shelfspark.operators.joins import BloomFilter, lookup
from shelfspark.operators.sizing import repartition_small_input
from shelfspark.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_concurrently,
)

DEFAULT_SCHEME = SeedScheme()

# Maximum passages compared per hit. Seeds above this threshold take the hot-seed path; results are unaffected.
PASSAGES_PER_SEED = 8

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_PASSAGE_KEY = ("seed", "item_words", "width")


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)


def _generate_seeds(texts: DataFrame, key: str, plan: SeedPlan) -> DataFrame:
    """Generate a `seed` per word `position` and `mask`, along with `words`, the null-padded array of word hashes."""
    hashes = transform(_words(), lambda word: xxhash64(word))
    left_pad, right_pad = (
        array_repeat(lit(None).cast("bigint"), count)
        for count in (plan.reach, plan.scheme.window)
    )
    padded = texts.select(key, concat(left_pad, hashes, right_pad).alias("words"))
    last_position = greatest(
        F.size("words") - plan.span - min(map(len, plan.masks)), lit(0)
    )
    exploded = padded.withColumn("position", explode(sequence(lit(0), last_position)))

    def hash_seed(mask_index: int, mask: str) -> Column:
        seed_words = [
            get("words", col("position") + (plan.reach + offset))
            for offset in mask_positions(mask)
        ]
        return xxhash64(lit(mask_index), *seed_words)

    seeds = array(
        *[hash_seed(mask_index, mask) for mask_index, mask in enumerate(plan.masks)]
    )
    return exploded.select("*", posexplode(seeds).alias("mask", "seed"))


def _seed_context(plan: SeedPlan) -> Column:
    """Return the slice of words covering every window that can contain the seed."""
    return F.slice("words", col("position") + 1, plan.span)


def _build_item_passages(benchmark: DataFrame, plan: SeedPlan) -> DataFrame:
    """Build the distinct passages for each `item_id`: a seed, its context words and the window `width`."""
    word_count = F.size("words") - plan.span
    mask = col("mask")
    width = least(word_count, lit(plan.scheme.window))
    mask_applies = coalesce(
        *[
            when(width == size, mask.isin(masks))
            for size, masks in plan.masks_by_width.items()
        ]
    )
    in_bounds = (
        col("position") + get(lit(list(map(len, plan.masks))), mask) <= word_count
    )
    passage_cols = [
        "seed",
        "mask",
        _seed_context(plan).alias("item_words"),
        width.alias("width"),
    ]
    return (
        _generate_seeds(benchmark, "item_id", plan)
        .filter(mask_applies & in_bounds)
        .select("item_id", *passage_cols)
        .distinct()
    )


def _item_set_id() -> Column:
    """Aggregate a group's item IDs, which must be distinct, into an order-independent set ID."""
    return bit_xor(xxhash64("item_id")).alias("item_set")


def _pack_bits(conditions: list[Column]) -> Column:
    return sum(
        when(condition, 1 << bit).otherwise(0).cast("bigint")
        for bit, condition in enumerate(conditions)
    )


def _verified_windows(hits: DataFrame, plan: SeedPlan) -> DataFrame:
    """Expand each hit into a window per `shift`, keeping those within both texts and the `substitutions` limit."""
    word_matches = [
        get("doc_words", offset) == get("item_words", offset)
        for offset in range(plan.span)
    ]
    compared = hits.withColumns(
        {
            "differing": _pack_bits([~match for match in word_matches]),
            "outside": _pack_bits([match.isNull() for match in word_matches]),
        }
    )
    shift, width = col("shift"), col("width")
    window_mask = _bit_mask(shift + width) - _bit_mask(shift)
    max_substitutions = get(
        lit([plan.scheme.allowed(size) for size in range(plan.scheme.window + 1)]),
        width,
    )
    return (
        compared.withColumn("shift", explode(lit(list(range(plan.reach + 1)))))
        .withColumn(
            "substitutions", bit_count(col("differing").bitwiseAND(window_mask))
        )
        .filter(
            (col("outside").bitwiseAND(window_mask) == 0)
            & (col("substitutions") <= max_substitutions)
        )
    )


def _generate_window_seeds(seeds: DataFrame, words: str, plan: SeedPlan) -> DataFrame:
    """Emit one row per seed and in-bounds full-window mask, hashing the selected `words` into `window_seed`."""
    values_sql = ", ".join(
        f"({', '.join(map(str, fields))}, {bits}L)"
        for *fields, bits in plan.full_masks()
    )
    full_masks = seeds.sparkSession.sql(
        f"VALUES {values_sql} AS masks (mask, window_width, shift, substitutions, bits)"
    )
    context = [get(words, offset) for offset in range(plan.span)]
    shift = col("shift")
    window_mask = _bit_mask(shift + col("window_width")) - _bit_mask(shift)
    seed_words = [
        when(col("bits").bitwiseAND(1 << offset) != 0, word)
        for offset, word in enumerate(context)
    ]
    return (
        seeds.withColumn("outside", _pack_bits([word.isNull() for word in context]))
        .join(broadcast(full_masks), "mask")
        .filter(col("outside").bitwiseAND(window_mask) == 0)
        .withColumn("window_seed", xxhash64("seed", window_mask, "bits", *seed_words))
        .drop(words)
    )


class _BenchmarkIndex(NamedTuple):
    """Benchmark `passages` indexed by seed. Any `hot_seeds` are indexed by their `window_seeds` instead."""

    plan: SeedPlan
    all_seeds: BloomFilter
    passages: DataFrame
    hot_seeds: DataFrame | None = None
    window_seeds: DataFrame | None = None

    @classmethod
    def of(cls, benchmark: DataFrame, scheme: SeedScheme) -> Self:
        widths = benchmark.agg(
            collect_set(least(array_size(_words()), lit(scheme.window)))
        ).first()[0]
        plan = SeedPlan.of(scheme, set(widths) - {0})
        passages = checkpoint(_build_item_passages(benchmark, plan))
        passage_counts = (
            passages.select(*_PASSAGE_KEY).distinct().groupBy("seed").count()
        )
        frequent_seeds = passage_counts.filter(col("count") > PASSAGES_PER_SEED).select(
            "seed"
        )
        hot_seeds, (hot_count,) = checkpoint_with_metrics(frequent_seeds, F.count("*"))
        if not hot_count:
            return cls(plan, BloomFilter(passages, ["seed"]), passages)
        rehashed = _generate_window_seeds(
            lookup(passages, hot_seeds, ["seed"], "left_semi"), "item_words", plan
        )
        window_seeds = (
            rehashed.filter(col("window_width") == col("width"))
            .select("window_seed", "item_id")
            .distinct()
        )
        cold_passages, window_seeds = checkpoint_concurrently(
            lookup(passages, hot_seeds, ["seed"], "left_anti"), window_seeds
        )
        return cls(
            plan,
            BloomFilter(passages, ["seed"]),
            cold_passages,
            hot_seeds,
            window_seeds,
        )

    def members(self) -> DataFrame:
        """Return the distinct (`item_set`, `item_id`) membership pairs."""

        def get_set_members(df: DataFrame, *key: str) -> DataFrame:
            return lookup(df, df.groupBy(*key).agg(_item_set_id()), key).select(
                "item_set", "item_id"
            )

        members = get_set_members(self.passages, *_PASSAGE_KEY)
        return (
            members.union(get_set_members(self.window_seeds, "window_seed"))
            if self.hot_seeds
            else members
        ).distinct()

    def matching_windows(self, documents: DataFrame) -> DataFrame:
        """Return the document windows that match an `item_set`, with one row per matching seed.

        The benchmark's Bloom filter is applied in the scan stage, so only candidate seeds reach later stages.
        """
        plan = self.plan
        seeds = _generate_seeds(
            repartition_small_input(documents.select("doc_id", "text")),
            "doc_id",
            self.plan,
        )
        hit_cols = [
            "doc_id",
            "position",
            "mask",
            "seed",
            _seed_context(plan).alias("doc_words"),
        ]
        candidates = checkpoint(self.all_seeds.passing(seeds).select(*hit_cols))
        start = (col("position") - plan.reach + col("shift")).alias("start")
        output_cols = ["doc_id", "item_set", start, "width", "substitutions"]
        passage_sets = checkpoint(
            self.passages.groupBy(*_PASSAGE_KEY).agg(_item_set_id())
        )
        windows = _verified_windows(
            lookup(candidates, passage_sets, ["seed"]), plan
        ).select(*output_cols)
        if not self.hot_seeds:
            return windows
        window_sets = checkpoint(
            self.window_seeds.groupBy("window_seed").agg(_item_set_id())
        )
        rehashed = _generate_window_seeds(
            lookup(candidates, self.hot_seeds, ["seed"], "left_semi"), "doc_words", plan
        )
        hot_candidates = (
            BloomFilter(window_sets, ["window_seed"])
            .passing(rehashed)
            .withColumnRenamed("window_width", "width")
        )
        return windows.union(
            lookup(hot_candidates, window_sets, ["window_seed"]).select(*output_cols)
        )

    def set_overlaps(self, documents: DataFrame) -> DataFrame:
        """Aggregate matching windows per `doc_id` and `item_set` into their overall span and minimum substitutions."""
        return (
            self.matching_windows(documents)
            .groupBy("doc_id", "item_set")
            .agg(
                F.min("start").alias("first_word"),
                F.max(col("start") + col("width")).alias("end_word"),
                F.min("substitutions").alias("substitutions"),
                F.max("width").alias("width"),
            )
        )


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, scheme: SeedScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return each overlapping (`doc_id`, `item_id`) pair, its 0-based document span [`first_word`, `end_word`) and the
    minimum `substitutions` of any window. Words are case-insensitive runs of letters and digits.

    Every overlapping document is found, and texts are never truncated. A passage shared by several items produces a
    row for each, so use `mark_contaminated` if the pairs are not needed. Null and empty texts never match. Rows with
    the same ID, including null, are treated as one. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    index = _BenchmarkIndex.of(benchmark, scheme)
    overlaps, members = checkpoint_concurrently(
        index.set_overlaps(documents), index.members()
    )
    return (
        lookup(overlaps, members, ["item_set"])
        .groupBy("doc_id", "item_id")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("end_word").alias("end_word"),
            F.min("substitutions").alias("substitutions"),
        )
    )


def _count_distinct_items(found: DataFrame, members: DataFrame) -> DataFrame:
    """Count the distinct items (`n_items`) in each `combination` of `sets`, which are sorted by descending size.

    Documents with the same sets share one computation. The largest set contributes its size without being expanded.
    """
    combinations = found.select("combination", "sets").distinct()
    largest_set = get("sets", 0)
    other_sets = explode(F.slice("sets.item_set", 2, F.size("sets"))).alias("item_set")
    exploded = combinations.select(
        "combination", largest_set["item_set"].alias("largest"), other_sets
    )
    other_members = (
        lookup(exploded, members, ["item_set"])
        .select("combination", "largest", "member")
        .distinct()
    )
    extra_members = other_members.join(
        members.toDF("largest", "member"), ["largest", "member"], "left_anti"
    )
    partial_counts = combinations.select("combination", largest_set["size"]).union(
        extra_members.select("combination", lit(1))
    )
    return (
        partial_counts.toDF("combination", "items")
        .groupBy("combination")
        .agg(F.sum("items").alias("n_items"))
    )


def mark_contaminated(
    documents: DataFrame, benchmark: DataFrame, scheme: SeedScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the number of overlapping items (`n_items`) for every input row.

    Also returns the longest overlap (`item_id`, `first_word`, `end_word`, `substitutions`; ties go to the lowest
    `item_id`) and the maximum window `width`, which lets callers discount very short items. These are null for clean
    documents. Edge cases are handled as in `find_benchmark_overlaps`.
    """
    index = _BenchmarkIndex.of(benchmark, scheme)
    detail_cols = ["item_id", "first_word", "end_word", "substitutions"]
    overlaps, members = checkpoint_concurrently(
        index.set_overlaps(documents), index.members()
    )
    set_stats = members.groupBy("item_set").agg(
        F.count("*").alias("size"), F.min("item_id").alias("item_id")
    )
    per_document = (
        lookup(overlaps, set_stats, ["item_set"])
        .groupBy(col("doc_id").alias("found_id"))
        .agg(
            sort_array(collect_list(struct("size", "item_set")), asc=False).alias(
                "sets"
            ),
            min_by(
                struct(*detail_cols),
                struct(col("first_word") - col("end_word"), "item_id"),
            ).alias("longest"),
            F.max("width").alias("width"),
        )
    )
    contaminated = checkpoint(per_document.withColumn("combination", xxhash64("sets")))
    item_counts = checkpoint(
        _count_distinct_items(
            contaminated,
            members.select("item_set", xxhash64("item_id").alias("member")),
        )
    )
    with_counts = lookup(contaminated.drop("sets"), item_counts, ["combination"])
    joined = documents.select("doc_id").join(
        with_counts, col("doc_id").eqNullSafe(col("found_id")), "left"
    )
    n_items = coalesce("n_items", lit(0))
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "longest.*",
        "width",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme = DEFAULT_SCHEME,
    min_width: int = 1,
) -> DataFrame:
    """Drop rows whose own text overlaps a benchmark item of at least `min_width` words, preserving all columns.

    IDs may be null or duplicated. Rows with null or empty text are kept, and empty input returns no rows.
    """
    index = _BenchmarkIndex.of(benchmark, scheme)
    return drop_flagged_documents(
        documents,
        lambda texts: index.set_overlaps(texts).filter(col("width") >= min_width),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, allowing for a few word substitutions."""
    return mark_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
