"""Frequent sequential pattern mining by pattern growth, allowing gaps between items.

See Pei et al., "PrefixSpan" (2001). For each frequent pattern, a matching record is projected to the suffixes (`rests`)
after the pattern's first occurrence in each of its parts. Counting the items in those suffixes extends the pattern by
one item. All patterns of the same length are extended together. Tasks shuffle partial counts, and a `lookup` joins the
frequent extensions back to the suffixes, so even a pattern found in a third of all records never lands in one task.

An item takes about two bytes on disk, but a whole row in a sort and one row per following item in a table of counts.
Records and suffixes are therefore checkpointed with small splits, so more data means more tasks rather than larger ones.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shelfspark.operators.joins import lookup
from shelfspark.operators.merge import with_unique_ids
from shelfspark.operators.sizing import repartition_small_input, with_costly_column
from shelfspark.scratch import (
    checkpoint,
    checkpoint_with_small_splits,
    checkpoint_with_metrics,
    rebind_to_session,
    release_checkpoints,
)


def _distinct_items(column: str) -> Column:
    return array_distinct(flatten(column))


def _frequent_items(records: DataFrame, min_support: int) -> DataFrame:
    """Return each frequent item's `name`, `support` and integer ID (`item`)."""
    items = records.select(explode(_distinct_items("parts")).alias("name"))
    supports = (
        items.groupBy("name")
        .agg(count("*").alias("support"))
        .filter(col("support") >= min_support)
    )
    return with_unique_ids(supports, "item", ["name"]).withColumn(
        "item", col("item").cast("int")
    )


def _group_items_by_part(entries: Column) -> Column:
    """Split an array of structs sorted by `part_no` into one array of `item` values per part."""

    def is_part_start(index: Column) -> Column:
        return (index == 0) | (
            get(entries, index)["part_no"] != get(entries, index - 1)["part_no"]
        )

    starts = F.filter(sequence(lit(0), size(entries) - 1), is_part_start)
    ends = array_append(F.slice(starts, 2, size(entries)), size(entries))
    return zip_with(
        starts,
        ends,
        lambda start, end: F.slice(entries, start + 1, end - start)["item"],
    )


def _encoded(records: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode records as the suffixes (`rests`) of the empty `pattern`, keeping only the IDs of frequent items.

    Records that are identical after encoding are deduplicated, with their count in `copies`.
    """
    occurrences = records.select(
        "record_no", posexplode("parts").alias("part_no", "part")
    )
    occurrences = occurrences.select(
        "record_no", "part_no", posexplode("part").alias("place", "name")
    )
    return (
        lookup(occurrences, vocabulary.select("name", "item"), ["name"])
        .groupBy("record_no")
        .agg(
            sort_array(collect_list(struct("part_no", "place", "item"))).alias("found")
        )
        .groupBy(array_distinct(_group_items_by_part(col("found"))).alias("rests"))
        .agg(count("*").alias("copies"))
        .select(array().cast("array<int>").alias("pattern"), "copies", "rests")
    )


def _extend_patterns(projected: DataFrame, items: Column) -> DataFrame:
    """Explode `items`, appending each item to the row's pattern and trimming the suffixes to what follows it."""

    def get_suffix_after_item(suffix: Column) -> Column:
        position = array_position(suffix, col("item")).cast("int")
        return when(
            position.between(1, size(suffix) - 1),
            F.slice(suffix, position + 1, size(suffix)),
        )

    exploded = projected.withColumn("item", explode(items))
    suffixes = with_costly_column(
        exploded, "rests", array_compact(transform("rests", get_suffix_after_item))
    )
    pattern = array_append("pattern", col("item")).alias("pattern")
    return suffixes.filter(size("rests") > 0).select(pattern, "copies", "rests")


def _frequent_extensions(projected: DataFrame, min_support: int) -> DataFrame:
    """Return the frequent extensions of each `pattern` as `steps`, an array of `item` and `support` structs.

    Array size is bounded by the number of frequent items, at most the total item count divided by `min_support`.
    """
    suffix_items = projected.select(
        "pattern", explode(_distinct_items("rests")).alias("item"), "copies"
    )
    supports = suffix_items.groupBy("pattern", "item").agg(
        F.sum("copies").alias("support")
    )
    frequent = supports.filter(col("support") >= min_support)
    return frequent.groupBy("pattern").agg(
        collect_list(struct("item", "support")).alias("steps")
    )


def _project_suffixes(projected: DataFrame, extensions: DataFrame) -> DataFrame:
    """Return the extended patterns' suffixes, pruning infrequent items, which cannot extend a longer pattern either."""
    joined = lookup(
        projected,
        extensions.select("pattern", col("steps.item").alias("allowed")),
        ["pattern"],
    )
    candidates = with_costly_column(
        joined, "items", array_intersect("allowed", flatten("rests"))
    ).drop("allowed")
    pruned = transform(
        "rests",
        lambda suffix: F.filter(suffix, lambda item: array_contains("items", item)),
    )
    return _extend_patterns(
        candidates.filter(size("items") > 0).withColumn("rests", pruned), col("items")
    )


def _decode_patterns(patterns: DataFrame, vocabulary: DataFrame) -> DataFrame:
    prefix = F.slice("pattern", 1, size("pattern") - 1)
    names = vocabulary.select("item", "name")
    with_prefix = lookup(
        patterns.withColumn("parent", prefix),
        patterns.toDF("parent", "prefix_support"),
        ["parent"],
    )
    decoded = lookup(
        with_prefix.select("*", posexplode("pattern").alias("place", "item")),
        names,
        ["item"],
    )
    items = sort_array(collect_list(struct("place", "name")))["name"]
    return (
        decoded.groupBy("pattern", "support", "prefix_support")
        .agg(items.alias("items"))
        .drop("pattern")
    )


def mine_frequent_sequences(
    records: DataFrame, min_support: int, max_length: int | None = None
) -> DataFrame:
    """Return every sequence of two or more `items` found in at least `min_support` records, with its `support` and
    `prefix_support` (the support of the sequence without its last item).

    Each record has `parts`, an array of item arrays. It contains a sequence if a single part has the items in that
    order. Every subsequence of a frequent sequence is frequent, so the output doubles with each item of a part shared
    by many records; use `max_length` to limit it.
    """
    if min_support < 1:
        raise ValueError(f"min_support must be 1 or more, not {min_support}")
    indexed = checkpoint_with_small_splits(
        records.select("parts", monotonically_increasing_id().alias("record_no"))
    )
    vocabulary = rebind_to_session(
        checkpoint(_frequent_items(indexed, min_support)), records.sparkSession
    )
    checkpointed = checkpoint_with_small_splits(_encoded(indexed, vocabulary))
    # The single-item projection is by far the largest table and cheap to build, so compute it twice and don't store it.
    projected = _extend_patterns(
        repartition_small_input(checkpointed), _distinct_items("rests")
    )
    patterns_by_length = [vocabulary.select(array("item").alias("pattern"), "support")]
    while max_length is None or len(patterns_by_length) < max_length:
        extensions, (row_count,) = checkpoint_with_metrics(
            _frequent_extensions(projected, min_support), count("*")
        )
        if not row_count:
            break
        exploded = extensions.select("pattern", inline("steps"))
        patterns_by_length.append(
            exploded.select(array_append("pattern", col("item")), "support")
        )
        checkpointed, previous = (
            checkpoint_with_small_splits(_project_suffixes(projected, extensions)),
            checkpointed,
        )
        projected = checkpointed
        release_checkpoints(previous)
    release_checkpoints(checkpointed, indexed)
    return _decode_patterns(reduce(DataFrame.union, patterns_by_length), vocabulary)
