import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from adweir.llm import queries
from adweir.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    collect_multiset,
    make_documents_df,
    mutate_text,
    make_df,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
)


def compute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_expected_components(fingerprints, max_distance=4):
    return find_connected_components(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def test_edge_case_rows_get_expected_fingerprints_and_groups(spark):
    result = find_near_duplicate_groups(make_documents_df(spark, make_edge_case_rows()))
    blank_doc_components = {1_000: 1_000, 1_001: 1_000, 1_002: 1_000}
    expected = [
        (
            doc_id,
            to_signed_int64(compute_fingerprint(text)),
            blank_doc_components.get(doc_id, doc_id),
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_multiset(result) == Counter(expected)


@pytest.mark.parametrize(("distance", "shard_rows"), [(4, 60), (4, 5_000), (1, 400)])
def test_finds_all_pairs_within_hamming_distance_across_shards(
    spark, no_broadcasts, distance, shard_rows
):
    rng = random.Random(distance)

    def flip_random_bits(bits, count, bit_width=64):
        return bits ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    fingerprints = [rng.getrandbits(64) for _ in range(600)]
    fingerprints += [
        flip_random_bits(bits, distance + i % 2) for i, bits in enumerate(fingerprints)
    ]
    fingerprints += [
        flip_random_bits(fingerprints[0], 3, bit_width=12) for _ in range(400)
    ]
    rows = [(doc_id, to_signed_int64(bits)) for doc_id, bits in enumerate(fingerprints)]
    fingerprints_df = make_df(spark, rows, doc_id="int64", fingerprint="int64")[
        "doc_id", "fingerprint"
    ]
    result = group_fingerprints(fingerprints_df, distance, shard_rows)[
        "doc_id", "component_id"
    ]
    assert dict(result.collect()) == compute_expected_components(
        dict(enumerate(fingerprints)), distance
    )


def test_deduplication_keeps_one_unmodified_document_per_group(spark):
    text = generate_text(1, 4_000)
    expected_rows = [
        (1, text),
        (4, generate_text(2, 50)),
        (5, None),
        (7, "twice"),
        (None, text),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *expected_rows,
            (2, text.upper()),
            (3, mutate_text(text, 1, 1)),
            (6, ""),
            expected_rows[3],
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df.select(docs_df.columns[::-1]))
    assert deduplicated_df.columns == docs_df.columns[::-1]
    assert collect_multiset(deduplicated_df, *docs_df.columns) == collect_multiset(
        make_documents_df(spark, expected_rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    fingerprints = {
        doc_id: compute_fingerprint(row["text"]) for doc_id, row in corpus.items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in compute_expected_components(fingerprints).items()
    ]
    assert collect_multiset(queries.simhash_groups(spark, corpus_dir)) == Counter(
        expected
    )
