import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from stubmill.llm import simhash
from stubmill.llm.simhash import (
    find_hamming_components,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash_components,
)
from stubmill.session import create_local_df
from tests.llm.corpus_data import EDGE_CASE_DOCS, documents, generate_text, write_corpus
from tests.support import assert_rows_equal, to_sorted_tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(fingerprints, max_distance=4):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


def generate_near_duplicates(seed, count):
    """Yield chains of texts with successive one-word edits, including some exact duplicates."""
    rng = Random(seed)
    for _ in range(count):
        words = generate_text(rng, 300).split()
        for _ in range(rng.randint(1, 8)):
            yield from [" ".join(words)] * rng.randint(1, 2)
            words[rng.randrange(300)] = "edited"


def test_components_match_brute_force_comparison(spark, tmp_path):
    rows = [
        *EDGE_CASE_DOCS,
        *enumerate(
            [*generate_near_duplicates(0, 25), "ÉTÉ  Ab\x0bc", "ÉtÉ aB c", "été ab c"],
            start=100,
        ),
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    clusters = brute_force_clusters({value for _, value in fingerprints})
    assert max(map(len, clusters.values())) > 3

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in clusters[value] and doc_id is not None
            ),
            default=None,
        )

    actual_df = simhash_components(
        spark, write_corpus(tmp_path, documents=documents(spark, rows))
    )
    assert_rows_equal(
        actual_df,
        [
            (doc_id, f"{value:016x}", get_min_doc_id(value))
            for doc_id, value in fingerprints
        ],
    )


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(4, 1024), (4, 60), (1, 3), (0, 5)]
)
def test_splitting_oversized_buckets_preserves_components(
    spark, monkeypatch, distance, bucket_rows
):
    rng = Random(distance)
    fingerprints = set()
    max_bucket_sizes = []
    original_verified = simhash._verified
    for centre in (0, -1, rng.getrandbits(63)):
        for _ in range(200):
            value = centre ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 7))
            )
            fingerprints.add((value + 2**63) % 2**64 - 2**63)

    def record_max_bucket_size(members_df, max_distance):
        max_bucket_sizes.append(
            members_df.groupBy("bucket").count().agg(F.max("count")).first()[0]
        )
        return original_verified(members_df, max_distance)

    monkeypatch.setattr(simhash, "_verified", record_max_bucket_size)
    edges_df = find_hamming_components(
        create_local_df(spark, zip(fingerprints), "fingerprint bigint"),
        distance,
        bucket_rows,
    )
    assert reference_components(
        fingerprints, to_sorted_tuples(edges_df)
    ) == brute_force_clusters(fingerprints, distance)
    assert max(max_bucket_sizes) <= bucket_rows


def test_components_are_independent_of_links_per_task(spark, as_if_large, monkeypatch):
    docs_df = documents(spark, enumerate(generate_near_duplicates(1, 8)))
    expected = to_sorted_tuples(near_duplicate_groups(docs_df))
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", 2)
    assert_rows_equal(near_duplicate_groups(docs_df), expected)


def test_deduplication_keeps_one_unmodified_row_per_group(spark, as_if_large):
    text = generate_text(Random(3), 2000)
    duplicates = [(doc_id, text + " more" * (doc_id % 2)) for doc_id in range(100, 400)]
    docs_df = documents(spark, [*EDGE_CASE_DOCS, *duplicates, (None, text)])
    retained_rows = [
        row for row in dict.fromkeys(EDGE_CASE_DOCS) if row[0] not in (2, 3)
    ]
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        to_sorted_tuples(documents(spark, [*retained_rows, duplicates[0]])),
    )


def test_empty_input_returns_empty_results(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
