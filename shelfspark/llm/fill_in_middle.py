"""Fill-in-the-middle (FIM) examples: move the middle span of a text to the end so that a model learns infilling.

See Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Texts are split only at unit
boundaries, where a unit is a run of ASCII letters or any other single code point. Each task stores the unit start
offsets for a slice of texts in one `RoaringSet`. Rank queries count the units in each text, and select queries convert
the two sampled unit indices to byte offsets. Only those three numbers are returned to Spark, which splits and
concatenates the texts. No shuffle is needed.
"""

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    greatest,
    length,
    lit,
    octet_length,
    sha2,
    substring,
    substring_index,
    when,
)

from shelfspark.llm.batches import get_bytes_and_offsets, iter_text_slices
from shelfspark.llm.documents import (
    repartition_for_python,
    read_corpus_table,
    sanitize_utf8,
    seeded_random_columns,
)
from shelfspark.llm.roaring import RoaringSet
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Example formats: unchanged, prefix-suffix-middle, and suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: `percent` of the documents are transformed, and `spm_percent` of those use the SPM format.

    All random choices derive from `seed` and the document id, so task retries reproduce them. Use a new seed per epoch.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        has_nested_marks = any(
            mark in other for mark, other in permutations(self.marks, 2)
        )
        suffix_pairs = [
            (mark[start:], other)
            for mark, other in product(self.marks, repeat=2)
            for start in range(1, len(mark))
        ]
        if has_nested_marks or any(
            other.startswith(suffix) for suffix, other in suffix_pairs
        ):
            raise ValueError(
                "marks must not hold or overlap each other, or a text could not be restored"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        """The prefix, suffix and middle sentinel tokens."""
        return self.prefix_mark, self.suffix_mark, self.middle_mark


DEFAULT_INFILLING_CONFIG = InfillingConfig()


def find_unit_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> RoaringSet:
    """Return the byte offsets at which units start in concatenated UTF-8 texts, plus the final end offset."""
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.append(data & 0xC0 != 0x80, True)
    is_boundary[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_boundary[text_offsets] = True
    return RoaringSet.of(is_boundary)


def compute_split_offsets(texts: pa.Array, random_values: np.ndarray) -> np.ndarray:
    """Return three rows: each text's unit count n and the two sorted byte offsets of units `random_values % (n + 1)`."""
    data, text_offsets = get_bytes_and_offsets(texts)
    boundaries = find_unit_boundaries(data, text_offsets)
    cumulative_units = boundaries.rank(text_offsets)
    unit_counts = np.diff(cumulative_units)
    split_offsets = boundaries.select(
        cumulative_units[:-1] + np.sort(random_values % (unit_counts + 1), axis=0)
    )
    return np.vstack([unit_counts, split_offsets - text_offsets[:-1]])


def _split_offsets_column(
    text: Column, split_rand_a: Column, split_rand_b: Column
) -> Column:
    @arrow_udf("n int, first int, second int")
    def split_offsets_udf(
        texts: pa.Array, rand_a: pa.Array, rand_b: pa.Array
    ) -> pa.Array:
        random_values = np.stack([rand_a.to_numpy(), rand_b.to_numpy()])
        results = []
        for text_slice in iter_text_slices(texts):
            results.append(
                compute_split_offsets(text_slice, random_values[:, : len(text_slice)])
            )
            random_values = random_values[:, len(text_slice) :]
        return pa.StructArray.from_arrays(
            list(np.hstack(results).astype(np.int32)), ["n", "first", "second"]
        )

    return split_offsets_udf(text, split_rand_a, split_rand_b)


def fill_in_middle(
    documents: DataFrame, config: InfillingConfig = DEFAULT_INFILLING_CONFIG
) -> DataFrame:
    """Build one FIM example per row, returning `doc_id`, the unit count `n`, `form`, the `output` text, and
    `prefix_chars` and `middle_chars`, which are lengths in code points and are null for plain examples.

    A text stays plain if it is not sampled, contains a sentinel token, or is null or empty. Equal split points give an
    empty middle. Splits can fall anywhere in a text, regardless of its length. Rows with the same id, including null,
    get the same random values. Other columns are ignored, and empty input returns no rows.
    """
    text, form = col("text"), col("form")
    split_rand_a, split_rand_b, form_rand, order_rand = seeded_random_columns(
        config.seed, 4
    )
    is_plain = greatest(
        text == "", form_rand % 100 >= config.percent, *map(text.contains, config.marks)
    )
    sampled_form = (
        when(is_plain, PLAIN)
        .when(order_rand % 100 < config.spm_percent, SPM)
        .otherwise(PSM)
    )
    texts = repartition_for_python(
        documents.select("doc_id", sanitize_utf8("text").alias("text"))
    )
    with_splits = texts.withColumns(
        {
            "form": sampled_form,
            "cuts": _split_offsets_column(text, split_rand_a, split_rand_b),
        }
    )

    middle_start = col("cuts.first")
    middle_end = col("cuts.second")
    prefix, middle, suffix = (
        substring(text.cast("binary"), start + 1, end - start).cast("string")
        for start, end in [
            (lit(0), middle_start),
            (middle_start, middle_end),
            (middle_end, octet_length(text)),
        ]
    )
    marked_prefix, marked_suffix, marked_middle = (
        concat(lit(mark), span)
        for mark, span in zip(config.marks, (prefix, suffix, middle))
    )
    output = when(
        form == PSM, concat(marked_prefix, marked_suffix, marked_middle)
    ).when(form == SPM, concat(marked_suffix, marked_prefix, marked_middle))
    return with_splits.select(
        "doc_id",
        col("cuts.n").cast("bigint").alias("n"),
        "form",
        when(form != PLAIN, length(prefix)).cast("bigint").alias("prefix_chars"),
        when(form != PLAIN, length(middle)).cast("bigint").alias("middle_chars"),
        output.otherwise(text).alias("output"),
    )


def restore_original_text(
    output: Column, form: Column, config: InfillingConfig = DEFAULT_INFILLING_CONFIG
) -> Column:
    """Reconstruct the original text of an example from only its `output` and `form`."""
    prefix_mark, suffix_mark, middle_mark = config.marks

    def extract_between(start_mark: str, end_mark: str) -> Column:
        return substring_index(substring_index(output, end_mark, 1), start_mark, -1)

    middle = substring_index(output, middle_mark, -1)
    from_psm = concat(
        extract_between(prefix_mark, suffix_mark),
        middle,
        extract_between(suffix_mark, middle_mark),
    )
    from_spm = concat(
        extract_between(prefix_mark, middle_mark),
        middle,
        extract_between(suffix_mark, prefix_mark),
    )
    return when(form == PSM, from_psm).when(form == SPM, from_spm).otherwise(output)


def infilling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a FIM example for each document and report checksums of the output and the restored text."""
    examples = fill_in_middle(read_corpus_table(spark, data_dir, "documents"))
    restored = restore_original_text(col("output"), col("form"))
    checksums = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restored, 256),
    }
    return examples.withColumns(checksums).drop("output")
