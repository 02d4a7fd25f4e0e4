import random
from itertools import combinations

import pytest
import xxhash

from tests.compare import collect_as_dict, assert_same_rows
from tests.llm.corpus import (
    create_df,
    collect_doc_ids,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from tillscope.llm import queries, simhash

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius=3):
    """Map each fingerprint to its connected component, linking pairs within the Hamming radius."""
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(components, 2):
        if (
            (left ^ right) & ALL_BITS
        ).bit_count() <= radius and right not in components[left]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components(fingerprint for _, fingerprint in fingerprints)

    def min_doc_id(fingerprint):
        return min(
            {
                doc_id
                for doc_id, other in fingerprints
                if other in components[fingerprint]
            }
            - {None},
            default=None,
        )

    return [
        (doc_id, f"{fingerprint:016x}", min_doc_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    ]


def test_sample_corpus_with_edit_chain_matches_brute_force(
    spark, corpus_tables, tmp_path
):
    rows = read_rows(corpus_tables, "documents", "doc_id", "text")
    rows += [(5000 - n, generate_text("growing", 1000 + 4 * n)) for n in range(100)]
    expected = reference_groups(rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert_same_rows(
        queries.near_duplicates(spark, write_tables(tmp_path, rows)), expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for shared_bits in (0, simhash.build_covering_masks(radius)[-1]):
        masks = simhash.build_covering_masks(radius, shared_bits)
        free_bits = [1 << bit for bit in range(64) if not shared_bits >> bit & 1]
        assert all(mask & shared_bits == shared_bits for mask in masks)
        for differing_bits in map(sum, combinations(free_bits, radius)):
            assert not all(mask & differing_bits for mask in masks)


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(3)
    base_fingerprint = -rng.getrandbits(62)
    variable_bits = [1 << bit for bit in rng.sample(range(63), 22)]
    fingerprints = {
        base_fingerprint ^ sum(rng.sample(variable_bits, rng.randint(0, 7)))
        for _ in range(400)
    }
    components = reference_components(fingerprints)
    expected = {
        fingerprint: min(members)
        for fingerprint, members in components.items()
        if len(members) > 1
    }
    assert 100 < len(expected) < len(fingerprints)
    fingerprints_df = create_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "bits long"
    )
    components_df = simhash.find_fingerprint_components(fingerprints_df, bucket_limit=8)
    assert collect_as_dict(components_df, "bits", "root") == expected


def test_groups_and_deduplicates_edge_case_rows(spark):
    original = generate_text(1, 3000)
    rows = [
        *make_edge_case_rows(),
        (7, original),
        (3, original.upper() + " more"),
        (None, original),
    ]
    documents_df = with_conflicting_columns(create_df(spark, rows))
    assert_same_rows(
        simhash.find_near_duplicate_groups(documents_df), reference_groups(rows)
    )

    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_doc_ids(deduplicated_df) == [
        -5,
        3,
        9001,
        9004,
        9005,
        9006,
        9007,
        9008,
        None,
    ]
