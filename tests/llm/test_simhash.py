import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from shelfspark.llm.bit_slices import find_spanning_edges
from shelfspark.llm.simhash import (
    build_comparison_tiles,
    drop_near_duplicates,
    cluster_fingerprints,
    build_key_masks,
    find_near_duplicates,
    near_copy_components,
)
from tests.llm.support import DOCUMENT_SCHEMA, documents, prose, with_clashing_columns
from tests.support.tables import make_df, collect_tuples


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: dict[int, int], has_edge) -> dict[int, int]:
    component_ids = {}
    for start in sorted(fingerprints):
        queue = [start] if component_ids.setdefault(start, start) == start else []
        for node in queue:
            unvisited = fingerprints.keys() - component_ids
            neighbors = [
                other
                for other in unvisited
                if has_edge(fingerprints[node], fingerprints[other])
            ]
            component_ids |= dict.fromkeys(neighbors, start)
            queue += neighbors
    return component_ids


def within_hamming_distance(radius: int):
    return lambda a, b: (a ^ b).bit_count() <= radius


def generate_nearby_fingerprints(count: int, seed: int) -> list[int]:
    """Generate fingerprints by flipping a few bits of earlier ones, so many pairs have a small Hamming distance."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 9)))
        )
    return fingerprints


def make_fingerprint_df(values: list[int]):
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    return make_df("doc_id bigint, fingerprint bigint", list(enumerate(signed)))


def test_fingerprints_and_components_match_brute_force(spark, corpus_dir, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_components(fingerprints, within_hamming_distance(4))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(texts)
    ]
    assert collect_tuples(near_copy_components(spark, corpus_dir)) == expected


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_edges_form_spanning_forest_within_radius_per_group(radius):
    values = list(dict.fromkeys(generate_nearby_fingerprints(600, radius)))
    sizes = np.array([1, 63, 64, 130, 2, len(values) - 260])
    group = dict(zip(values, np.repeat(range(len(sizes)), sizes)))
    edges = set(
        map(
            frozenset,
            np.transpose(
                find_spanning_edges(np.array(values, np.uint64), sizes, radius)
            ).tolist(),
        )
    )
    nodes = dict(enumerate(values))
    expected = reference_components(
        nodes,
        lambda a, b: group[a] == group[b] and within_hamming_distance(radius)(a, b),
    )
    assert reference_components(nodes, lambda a, b: {a, b} in edges) == expected
    assert len(edges) == len(values) - len(set(expected.values()))


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 63), max_size=5), st.integers(0, 40))
def test_some_key_mask_excludes_all_differing_bits_at_any_corpus_size(
    differing_bits, size_bits
):
    diff_mask = sum(1 << bit for bit in differing_bits)
    assert any(
        mask & diff_mask == 0
        for mask in build_key_masks(2**size_bits, len(differing_bits), 2048)
    )


def test_striping_hot_buckets_preserves_components(no_broadcast):
    values = generate_nearby_fingerprints(400, seed=1)
    components_df = cluster_fingerprints(make_fingerprint_df(values), stripe_size=4)
    assert dict(
        collect_tuples(components_df, "doc_id", "component_id")
    ) == reference_components(dict(enumerate(values)), within_hamming_distance(4))


@pytest.mark.parametrize("free_bits, most_copies", [(51, 15), (25, 130)])
def test_banding_hot_bucket_preserves_close_pairs_and_limits_replication(
    free_bits, most_copies
):
    rng = random.Random(free_bits)
    free_positions = range(64 - free_bits, 64)
    centres = [rng.getrandbits(free_bits) << free_positions.start for _ in range(1000)]
    values = list(
        {
            *centres,
            *(
                centre ^ sum(1 << bit for bit in rng.sample(free_positions, 4))
                for centre in centres
            ),
        }
    )
    tiles_df = build_comparison_tiles(
        make_fingerprint_df(values), masks=[2**13 - 1], radius=4, stripe_size=4
    )
    tiles = [sorted(value % 2**64 for value in tile) for (tile,) in tiles_df.collect()]

    def find_close_pairs(fingerprints):
        return {
            (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 4
        }

    assert set().union(*map(find_close_pairs, tiles)) == find_close_pairs(
        sorted(values)
    )
    # Striping alone would replicate every fingerprint about 500 times.
    assert sum(map(len, tiles)) <= most_copies * len(values)


def test_handles_blank_texts_duplicate_rows_and_null_ids():
    text = prose(1, 2000)
    rows = [
        (None, text),
        (9, text),
        (9, text),
        (8, f"{text.upper()} more"),
        (None, prose(2)),
        (3, None),
        (4, " "),
    ]
    components_df = find_near_duplicates(
        with_clashing_columns(make_df(DOCUMENT_SCHEMA, rows))
    )
    assert collect_tuples(components_df, "doc_id", "component_id") == [
        (None, None),
        (None, 8),
        (3, 3),
        (4, 3),
        (8, 8),
        (9, 8),
        (9, 8),
    ]
    assert collect_tuples(
        drop_near_duplicates(make_df(DOCUMENT_SCHEMA, [*rows, (9, prose(3))])), "doc_id"
    ) == [(None,), (3,), (8,), (9,)]


def test_empty_input_returns_no_rows():
    assert find_near_duplicates(documents()).isEmpty()
