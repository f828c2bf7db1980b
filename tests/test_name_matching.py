"""Test the similarity join and fuzzy name matching against a brute-force comparison of all pairs."""

import random
from fractions import Fraction

import pytest

from shelfspark.analysis.name_matching import (
    select_best_candidates,
    name_candidates,
    unknown_name_matches,
)
from shelfspark.operators.similarity import (
    generate_candidate_pairs,
    prepare_sets,
    jaccard_similarity_join,
)
from shelfspark.queries import load_sql
from tests.support import by_hand
from tests.support.samples import product
from tests.support.tables import make_df, collect_tuples

TOKEN_SET_SCHEMA = "set_id int, tokens array<int>"


def char_trigrams(name):
    normalised = "".join(char for char in name.lower() if char not in " \t\r\n")
    return {normalised[start : start + 3] for start in range(len(normalised) - 2)}


def brute_force_similar_pairs(left, right, threshold):
    for left_id, left_tokens in left:
        for right_id, right_tokens in right:
            if (
                overlap := len(left_tokens & right_tokens)
            ) and overlap >= threshold * len(left_tokens | right_tokens):
                yield left_id, right_id, overlap / len(left_tokens | right_tokens)


def reference_matches(names, products):
    product_trigrams = [
        ((row["prd_id"], row["name"]), char_trigrams(row["name"])) for row in products
    ]
    for name in sorted(names):
        matches = sorted(
            brute_force_similar_pairs(
                [(name, char_trigrams(name))], product_trigrams, 0.5
            ),
            key=lambda pair: (-pair[2], pair[1]),
        )
        yield (
            (name, len(matches), *matches[0][1], matches[0][2])
            if matches
            else (name, 0, None, None, None)
        )


@pytest.mark.parametrize(
    ("threshold", "sets_per_cell"), [(Fraction(1, 2), 7), (Fraction(4, 5), 2000)]
)
def test_similarity_join_matches_brute_force_with_skewed_tokens(
    no_broadcast, threshold, sets_per_cell
):
    rng = random.Random(5)
    sizes = [0, 1, 2, 3, 6, 12, 300]
    left, right = (
        [
            (i, [int(rng.expovariate(4 / (size + 9))) for _ in range(size)])
            for i, size in enumerate(sizes * 30)
        ]
        for _ in range(2)
    )
    expected = list(
        brute_force_similar_pairs(
            *([(i, set(tokens)) for i, tokens in side] for side in (left, right)),
            threshold,
        )
    )
    assert (
        any(similarity == threshold for *_, similarity in expected) or threshold > 0.5
    )
    left += [(-1, None), (-2, [None])]
    assert (
        collect_tuples(
            jaccard_similarity_join(
                make_df(TOKEN_SET_SCHEMA, left),
                make_df(TOKEN_SET_SCHEMA, right),
                threshold,
                sets_per_cell,
            )
        )
        == expected
    )


def test_tokens_common_to_all_sets_generate_no_extra_candidates():
    sets_df = make_df(
        TOKEN_SET_SCHEMA,
        [(i, [-1, -2, -3, *range(4 * i, 4 * i + 4)]) for i in range(500)],
    )
    assert (
        generate_candidate_pairs(prepare_sets(sets_df, sets_df), Fraction(1, 2)).count()
        == 500
    )


def test_unknown_name_matches_agree_with_brute_force(
    spark, data_dir, tables, sql, tmp_path
):
    names = {row["name"] for row in by_hand.product_page_records(tables)}
    names |= {
        root.text_of("div.product-bar strong")
        for _, root in by_hand.pages(tables, "review")
    }
    names |= {row["title"] for row in sql(load_sql("listing_catalog_match"))}
    unknown_names = names - {None, "", *(row["name"] for row in tables["products"])}
    expected = list(reference_matches(unknown_names, tables["products"]))
    assert (
        collect_tuples(unknown_name_matches(spark, data_dir, output_dir=str(tmp_path)))
        == expected
    )
    assert spark.read.parquet(f"{tmp_path}/name_candidates").count() == sum(
        row[1] for row in expected
    )


def test_name_matching_handles_case_whitespace_ties_short_names_and_non_bmp_characters():
    product_names = [
        "Green Tea",
        "green tea",
        "GreenTeapot",
        "ab",
        "😀😁😂😃",
        "abcd",
        "x y\x85z",
    ]
    names = [
        "GREEN\tTEA",
        " Green Tea",
        "AB",
        "😀😁😂",
        "😁😁😂",
        "abc",
        "abcx",
        "X y\x85z",
    ]
    products = [product(9 - i, name) for i, name in enumerate(product_names)]
    names_df = make_df("name string", list(zip(names)))
    matches_df = select_best_candidates(
        names_df, name_candidates(names_df, make_df("products", products))
    )
    assert collect_tuples(matches_df) == list(reference_matches(names, products))
