"""Tests that Golay keys cover all near-duplicate pairs and groups match an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from knotwork.llm import queries
from knotwork.llm.kernels.golay import GolayKeyGenerator
from knotwork.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from knotwork.plans.joins import Lookup
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    prose,
    add_conflicting_columns,
    split_words,
)
from tests.support import brute_force
from tests.support.frames import make_df


def plain_fingerprint(text):
    words = split_words(text.encode().lower().decode())
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(fingerprints):
    return brute_force.components(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )


@pytest.mark.parametrize(
    "center", [0, 2**64 - 1, *map(random.Random(0).getrandbits, [64] * 10)]
)
def test_every_fingerprint_within_three_bits_shares_a_key(center):
    bit_masks = [1 << bit for bit in range(64)]
    neighbors = [
        center ^ sum(masks) for n in range(4) for masks in combinations(bit_masks, n)
    ]
    keys, owners = GolayKeyGenerator().keys(
        np.array(neighbors, np.uint64).view(np.int64)
    )
    assert len(set(owners[np.isin(keys, keys[owners == owners[0]])])) == len(neighbors)


def test_unrelated_fingerprints_rarely_share_a_key():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 50_000)
    keys, _ = GolayKeyGenerator().keys(fingerprints)
    assert len(keys) < 35 * len(fingerprints)
    assert len(keys) - len(np.unique(keys)) < 50


def test_components_are_those_of_all_pairs(spark, corpus):
    fingerprints = {
        doc_id: plain_fingerprint(text) for doc_id, text in corpus.texts.items()
    }
    groups = reference_duplicate_groups(fingerprints)
    expected = [
        (doc_id, f"{fingerprint:016x}", groups[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert (
        sorted(queries.simhash_components(spark, corpus.folder).collect()) == expected
    )


def test_skewed_buckets_preserve_components_with_few_edges(spark):
    rng = random.Random(1)
    bit_masks = [1 << bit for bit in rng.sample(range(63), 22)]
    fingerprints = {sum(rng.sample(bit_masks, rng.randint(0, 9))) for _ in range(700)}
    fingerprint_lookup = Lookup.of(make_df(spark, zip(fingerprints), "id bigint"))
    edges = link_fingerprints(fingerprint_lookup, block_size=8).collect()

    expected = reference_duplicate_groups(dict(zip(fingerprints, fingerprints)))
    assert 1 < len(set(expected.values())) < len(fingerprints) / 2
    assert (
        brute_force.components([*edges, *zip(fingerprints, fingerprints)]) == expected
    )
    assert len(edges) < 3 * len(fingerprints)


def test_keeps_one_document_per_near_duplicate_group(spark, large_joins):
    base_words = prose(5, 300).split()
    texts = [
        " ".join([*base_words[:n], "edit", *base_words[n + 1 :]]) for n in range(100)
    ]
    texts += [texts[0]] * 50 + [prose(n) for n in range(10, 20)]
    groups = reference_duplicate_groups(dict(enumerate(map(plain_fingerprint, texts))))
    deduplicated_rows = drop_near_duplicates(
        make_docs_df(spark, list(enumerate(texts)))
    ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        set(groups.values())
    )


def test_assigns_components_to_edge_case_rows(spark):
    actual = find_near_duplicates(
        add_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))
    ).collect()
    assert Counter((row.doc_id, row.component_id) for row in actual) == Counter(
        [
            (1, 1),
            (1, 1),
            (1, 1),
            (None, None),
            (None, 5),
            (5, 5),
            (None, 6),
            (6, 6),
            (7, 7),
        ]
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 3"):
        link_fingerprints(Lookup(spark.range(1), 1), max_distance=4)
