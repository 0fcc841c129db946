from fractions import Fraction
from itertools import islice
from random import Random

import pytest

from stubmill.operators.overlap import find_most_similar_sets, probe
from stubmill.session import create_local_df
from tests.support import assert_rows_equal, measure_shuffle_rows


def brute_force_nearest_neighbors(sets, top_n):
    for set_id, members in sets.items():
        candidates = [
            (
                -Fraction(len(members & other_members), len(members | other_members)),
                other_id,
                len(members & other_members),
            )
            for other_id, other_members in sets.items()
            if other_id != set_id and members & other_members
        ]
        for rank, (neg_jaccard, other_id, intersection_size) in enumerate(
            sorted(candidates)[:top_n], start=1
        ):
            yield set_id, rank, other_id, intersection_size, -float(neg_jaccard)


@pytest.mark.parametrize("busy_above", [1000, 20, 4, 1])
def test_result_is_independent_of_frequent_member_threshold(spark, busy_above):
    rng = Random(busy_above)
    probabilities = [0.95, 0.6, 0.3, 0.2] + [0.03] * 90
    sets = {
        set_id: {
            member for member, prob in enumerate(probabilities) if rng.random() < prob
        }
        for set_id in range(90)
    }
    rows = [
        (set_id, member * 2**33)
        for set_id, members in sets.items()
        for member in members
    ]
    neighbors_df = find_most_similar_sets(
        create_local_df(spark, rows, "id bigint, member bigint"), 3, busy_above
    )
    assert_rows_equal(neighbors_df, brute_force_nearest_neighbors(sets, 3))


def test_member_shared_by_all_sets_does_not_cause_cartesian_product(spark):
    """An all-pairs comparison of these sets would produce five billion pairs."""
    common_member_df = spark.range(100_000).selectExpr("id", "-1L AS member")
    pair_members_df = spark.range(100_000).selectExpr("id", "id DIV 2 AS member")
    neighbors_df = find_most_similar_sets(common_member_df.union(pair_members_df), 2)
    assert_rows_equal(
        neighbors_df.filter("id = 777"), [(777, 1, 776, 2, 1.0), (777, 2, 0, 1, 1 / 3)]
    )
    assert neighbors_df.count() == 200_000


def test_prunes_most_candidate_pairs_from_frequent_members(spark, monkeypatch):
    """Each of 80 members appears in about half of the sets, which form clusters of six near-duplicates."""
    rng, candidate_counts = Random(1), []
    base_sets = [
        {member for member in range(80) if rng.random() < 0.5} for _ in range(100)
    ]
    sets = {
        set_id: base_sets[set_id // 6] ^ {rng.randrange(80)} | {100 + set_id // 6}
        for set_id in range(600)
    }

    def probe_spy(*args):
        candidate_counts.append(probe(*args).count())
        return probe(*args)

    monkeypatch.setattr("stubmill.operators.overlap.probe", probe_spy)
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    neighbors_df = find_most_similar_sets(
        create_local_df(spark, rows, "id bigint, member bigint"), 5, busy_above=50
    )
    assert_rows_equal(neighbors_df, brute_force_nearest_neighbors(sets, 5))
    unpruned_count = sum(
        sum(member in members for members in sets.values()) ** 2 for member in range(80)
    )
    assert candidate_counts[0] < 0.12 * unpruned_count


def test_pairs_from_infrequent_members_are_not_shuffled_individually(spark):
    """Sixty members each appear in 200 of 1,500 sets, two appear in 300, and one extra set contains them all."""
    rng = Random(2)
    degrees = [200] * 60 + [300] * 2
    rows = [
        (set_id, member)
        for member, degree in enumerate(degrees)
        for set_id in (-1, *rng.sample(range(1500), degree))
    ]
    sets = {}
    for set_id, member in rows:
        sets.setdefault(set_id, set()).add(member)
    memberships_df = create_local_df(spark, rows, "id bigint, member bigint")
    neighbors, shuffle_rows = measure_shuffle_rows(
        spark, lambda: find_most_similar_sets(memberships_df, 2).toArrow()
    )
    assert shuffle_rows < 0.2 * sum(degree * degree / 2 for degree in degrees)
    sample_rows = [
        row
        for row in zip(*neighbors.to_pydict().values())
        if row[0] in list(sets)[:100]
    ]
    assert sorted(sample_rows) == sorted(
        islice(brute_force_nearest_neighbors(sets, 2), 200)
    )
    assert len(neighbors) == 2 * len(sets)
