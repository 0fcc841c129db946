"""Exact top-k set similarity join: for each set, find the k sets most similar to it.

Two sets are compared only if they share a member. A cold member occurs in few sets, so pairing those has a
bounded cost per membership. These pairs are generated, counted and ranked within a task, which emits only the top ones.
Hot members would produce nearly all possible pairs, so their candidates are pruned without changing the result:

1. Cheap seed candidates are scored in full. A set's k-th best gives a lower bound on the similarity of its top k.
2. Prefix filter: with a set's hot members ordered from rare to common, a member is probed only if it and
   all later ones could still reach this bound.
3. Size filter: a probe matches only those of the member's sets that are neither too small nor too large to reach it.
4. The skipped members (the suffix) are checked only for the pairs that they could still lift to the bound.

Pruning is most effective when sets have close neighbours. When many hot members overlap at random and nothing else
distinguishes the sets, the bound is low, and the cost is still that of pairing all sets of each member.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, xxhash64

from stubmill.operators.joins import lookup
from stubmill.operators.ordering import top_n_per_group
from stubmill.operators.scratch import materialize

HOT_MEMBER_THRESHOLD = 256

# Members are ordered by tier: by the log2 bucket of their set count, then by hash. This keeps the tiers per set few.
_TIER_EXPR = "32 * floor(log2(count)) + pmod(xxhash64(member), 32) AS tier"
_PAIR_COLUMNS = ("id", "size", "other_id", "other_size")
_SIGNATURE_HASHES = 6
_PAIRS_PER_TASK = 4_000_000
_BLOCKS_PER_TASK = 8


class _Workload(NamedTuple):
    """The ``memberships`` and estimated ``pairs`` of the cold members: those in at most ``most_sets`` sets."""

    most_sets: int
    memberships: int
    pairs: int
    any_busy: bool


def _estimate_workload(degrees: DataFrame, busy_above: int) -> _Workload:
    """Classify members as cold, from rare to common, while the average cost per membership is within ``busy_above``."""
    degree_bucket = expr(f"IF(count <= {busy_above}, -1, floor(log2(count)))")
    aggs = (F.max("count"), F.sum("count"), expr("sum(double(count) * count)"))
    buckets = sorted(degrees.groupBy(degree_bucket).agg(*aggs).collect())
    budget = busy_above * sum(
        bucket_memberships for _, _, bucket_memberships, _ in buckets
    )
    max_cold_degree = memberships = cost = 0
    for _, max_degree, bucket_memberships, bucket_cost in buckets:
        if cost + bucket_cost > budget:
            return _Workload(max_cold_degree, memberships, int(cost / 2), any_busy=True)
        max_cold_degree = max_degree
        memberships = memberships + bucket_memberships
        cost = cost + bucket_cost
    return _Workload(max_cold_degree, memberships, int(cost / 2), any_busy=False)


def _select_most_similar(pairs: DataFrame, k: int) -> DataFrame:
    scored = pairs.withColumn(
        "similarity", expr("shared / (size + other_size - shared)")
    )
    return top_n_per_group(scored, ["id"], [desc("similarity"), "other_id"], k)


def _sum_overlaps(*dfs: DataFrame) -> DataFrame:
    combined = reduce(
        DataFrame.union, (df.select(*_PAIR_COLUMNS, "shared") for df in dfs)
    )
    return (
        combined.filter("id <> other_id")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )


def _alias_as_other(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "member", "id AS other_id", "size AS other_size", "1L AS shared"
    )


def _keep_max_overlap(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.max("shared").alias("shared"))


def _make_block_counter(k: int) -> Callable[[pa.Table], pa.Table]:
    """Build a function that maps all memberships of a block of sets to the pairs that may be in either set's top k."""

    def count_block(block: pa.Table) -> pa.Table:
        ids, first_rows, row_to_set = np.unique(
            block["id"].to_numpy(), return_index=True, return_inverse=True
        )
        sizes = block["size"].to_numpy()[first_rows]
        has_hot = block["has_busy"].to_numpy()[first_rows]
        id_lists = block["other_ids"].combine_chunks()
        encoded = id_lists.flatten().dictionary_encode()
        other_ids = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        other_sizes = np.empty_like(other_ids)
        other_sizes[codes] = block["other_sizes"].combine_chunks().flatten().to_numpy()

        by_size = np.lexsort((other_ids, other_sizes))
        pair_keys = (
            np.repeat(row_to_set << 32, id_lists.value_lengths().to_numpy())
            | np.argsort(by_size)[codes]
        )
        pair_keys, shared = np.unique(pair_keys, return_counts=True)
        set_idx = pair_keys >> 32
        other_idx = by_size[pair_keys & 0xFFFFFFFF]

        def first_n_mask(groups: np.ndarray, n: int) -> np.ndarray:
            mask = np.ones(len(groups), bool)
            mask[n:] = groups[n:] != groups[: max(len(groups) - n, 0)]
            return mask

        # A candidate sharing only one member is outranked by all earlier ones, one of which may be the set itself.
        is_candidate = (
            (shared > 1) | first_n_mask(set_idx, k + 1) | has_hot[set_idx]
        ) & (ids[set_idx] != other_ids[other_idx])
        set_idx, other_idx, shared = (
            set_idx[is_candidate],
            other_idx[is_candidate],
            shared[is_candidate],
        )
        similarity = shared / (sizes[set_idx] + other_sizes[other_idx] - shared)
        must_keep = has_hot[set_idx]
        sides = [
            (ids[set_idx], sizes[set_idx]),
            (other_ids[other_idx], other_sizes[other_idx]),
        ]
        tables = []
        for left, right in (sides, sides[::-1]):
            order = np.lexsort((right[0], -similarity, left[0]))
            selected = order[first_n_mask(left[0][order], k) | must_keep[order]]
            tables.append(
                pa.table(
                    [column[selected] for column in (*left, *right, shared)],
                    names=[*_PAIR_COLUMNS, "shared"],
                )
            )
        return pa.concat_tables(tables)

    return count_block


def _count_cold_overlaps(
    memberships: DataFrame, k: int, workload: _Workload
) -> DataFrame:
    """Count the ``shared`` cold members for candidate pairs that include each set's top k.

    With a member's sets ordered by size and id, each is paired with those before it, so every pair is fully counted
    once. It is also paired with the first k + 1, as they outrank all later sets that share only this member with it.
    A set with hot members (``has_busy``) cannot be ranked yet and keeps all its pairs. Sets too large for a block
    are counted with a Spark aggregation instead.
    """
    num_tasks = max(
        memberships.sparkSession.sparkContext.defaultParallelism,
        workload.pairs // _PAIRS_PER_TASK,
    )
    num_blocks = num_tasks * _BLOCKS_PER_TASK
    slice_length = f"greatest(place, {k + 1})"
    candidates = (
        memberships.repartition(num_tasks, "member")
        .groupBy("member")
        .agg(expr("sort_array(collect_list(struct(size, id, has_busy))) AS sets"))
        .filter("size(sets) > 1")
        .selectExpr("sets", "sets.id AS ids", "sets.size AS sizes")
        .selectExpr("ids", "sizes", "posexplode(sets) AS (place, one)")
        .selectExpr(
            "one.*",
            f"slice(ids, 1, {slice_length}) AS other_ids",
            f"slice(sizes, 1, {slice_length}) AS other_sizes",
        )
    )
    is_large = col("size") * num_blocks > workload.memberships
    block_overlaps = (
        candidates.filter(~is_large)
        .withColumn("block", pmod(xxhash64("id"), lit(num_blocks)))
        .repartition(num_tasks, "block")
        .groupBy("block")
        .applyInArrow(
            _make_block_counter(k),
            ", ".join(f"{name} bigint" for name in (*_PAIR_COLUMNS, "shared")),
        )
    )
    large_set_overlaps = (
        candidates.filter(is_large)
        .selectExpr(
            "id",
            "size",
            "inline(arrays_zip(other_ids, other_sizes)) AS (other_id, other_size)",
        )
        .filter("id <> other_id")
        .groupBy(*_PAIR_COLUMNS)
        .count()
        .selectExpr(
            f"stack(2, id, size, other_id, other_size, other_id, other_size, id, size) AS ({', '.join(_PAIR_COLUMNS)})",
            "count AS shared",
        )
    )
    return _keep_max_overlap(block_overlaps.union(large_set_overlaps))


def _find_shared_members(
    pairs: DataFrame, left_memberships: DataFrame, hot_memberships: DataFrame
) -> DataFrame:
    """Return a row for each member that a pair's first set has in ``left_memberships`` and shares with the other set.

    The members of the smaller set are looked up in the larger, so a huge set is not expanded once for each of its pairs.
    """
    members = {
        "id": left_memberships.select("id", "member"),
        "other_id": hot_memberships.selectExpr("id AS other_id", "member"),
    }

    def match_members(predicate: str, smaller_key: str, larger_key: str) -> DataFrame:
        probes = materialize(
            lookup(
                pairs.filter(predicate).select(*_PAIR_COLUMNS),
                members[smaller_key],
                smaller_key,
                "inner",
            )
        )
        return lookup(
            probes, members[larger_key], [larger_key, "member"], "semi"
        ).selectExpr(*_PAIR_COLUMNS, "1 AS shared")

    return match_members("size <= other_size", "id", "other_id").union(
        match_members("size > other_size", "other_id", "id")
    )


def _pair_with_smallest_sets(memberships: DataFrame, k: int) -> DataFrame:
    """Pair every membership with the k + 1 smallest sets that contain its member."""
    smallest_sets = _alias_as_other(
        top_n_per_group(memberships, ["member"], ["size", "id"], k + 1)
    )
    return lookup(memberships, materialize(smallest_sets), "member", "inner")


def _find_seed_pairs(
    cold_overlaps: DataFrame, hot_memberships: DataFrame, k: int
) -> DataFrame:
    """Return each set's top k among cheap candidates, scored on their full overlap.

    The candidates are its best matches by cold members, the smallest sets containing its hot members, and sets
    whose hot members have the same MinHash signature. The second group outranks every set that shares just one
    hot member with it, so those sets can be pruned.
    """
    signature = xxhash64(
        *(F.min(xxhash64("member", lit(seed))) for seed in range(_SIGNATURE_HASHES))
    )
    minhash_pairs = _pair_with_smallest_sets(
        materialize(
            hot_memberships.groupBy("id", "size").agg(signature.alias("member"))
        ),
        k,
    )
    candidates = materialize(
        _sum_overlaps(
            _select_most_similar(cold_overlaps, k),
            _select_most_similar(
                _sum_overlaps(_pair_with_smallest_sets(hot_memberships, k)), k
            ),
            minhash_pairs,
        )
    )
    scored = _sum_overlaps(
        lookup(cold_overlaps, candidates, _PAIR_COLUMNS, "semi"),
        _find_shared_members(candidates, hot_memberships, hot_memberships),
    )
    return materialize(_select_most_similar(scored, k).select(*_PAIR_COLUMNS, "shared"))


def _with_bounds(hot_memberships: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add the set's ``bound``, its hot member count from this tier on (``rest``), and the prefix flag ``followed``."""
    remaining = F.sum("count").over(Window.partitionBy("id").orderBy(desc("tier")))
    remaining_by_tier = (
        hot_memberships.groupBy("id", "tier")
        .count()
        .select("id", "tier", remaining.alias("rest"))
    )
    bounded = lookup(
        hot_memberships,
        materialize(remaining_by_tier.join(bounds, "id")),
        ["id", "tier"],
        "inner",
    )
    return materialize(
        bounded.withColumn("followed", expr("rest > 1 AND rest >= bound * size"))
    )


def probe(prefix_memberships: DataFrame, hot_memberships: DataFrame) -> DataFrame:
    """Pair each prefix membership with every set that contains its member and passes the size filter.

    Sizes are matched by log2 bucket as part of the join key, so pairs outside those buckets are never generated.
    """
    size_buckets = "sequence(floor(log2(greatest(bound * size, 1))), floor(log2(size / greatest(bound, 1e-12))))"
    probes = prefix_memberships.selectExpr(
        "id", "size", "member", f"explode({size_buckets}) AS magnitude"
    )
    inverted_index = _alias_as_other(hot_memberships).withColumn(
        "magnitude", expr("floor(log2(other_size))")
    )
    return lookup(
        probes.repartition("id"),
        inverted_index,
        ["member", "magnitude"],
        "inner",
        skewed_like=probes,
    )


def _add_hot_overlaps(
    cold_overlaps: DataFrame, hot_memberships: DataFrame, k: int
) -> DataFrame:
    """Return candidate pairs that include each set's top k, with the full overlap counted for those top pairs."""
    seeds = _find_seed_pairs(cold_overlaps, hot_memberships, k)
    # Set the bound slightly below the required similarity, so that floating-point rounding does not drop ties.
    bound = f"IF(count(*) < {k}, 0, min(shared / (size + other_size - shared)) * (1 - 1e-9)) AS bound"
    bounds = seeds.groupBy("id").agg(expr(bound))
    flagged = _with_bounds(hot_memberships, bounds)
    suffix_memberships = flagged.filter("NOT followed")
    limits = materialize(
        bounds.join(suffix_memberships.groupBy("id").count(), "id", "left").fillna(
            {"count": 0}
        )
    )
    partial_overlaps = lookup(
        materialize(
            _sum_overlaps(
                cold_overlaps, probe(flagged.filter("followed"), hot_memberships)
            )
        ),
        limits,
        "id",
        "inner",
    )
    max_overlap = "least(shared + count, other_size)"
    candidates = materialize(
        partial_overlaps.filter(
            f"{max_overlap} >= bound * (size + other_size - {max_overlap})"
        )
    )
    scored = _sum_overlaps(
        candidates,
        _find_shared_members(candidates, suffix_memberships, hot_memberships),
    )
    return _keep_max_overlap(scored.union(seeds))


def find_most_similar_sets(
    memberships: DataFrame, k: int, busy_above: int = HOT_MEMBER_THRESHOLD
) -> DataFrame:
    """Find each set's ``k`` nearest neighbours by Jaccard similarity, given distinct rows of set ``id`` and ``member``.

    Returns ``id``, ``position``, ``other_id``, ``shared`` and ``similarity``; ties go to the smaller id. A member
    of more than ``busy_above`` sets is hot, unless such members are too few to matter. The threshold affects only the
    execution strategy, never the result.
    """
    df = materialize(memberships.select("id", "member"))
    degrees = df.groupBy("member").count()
    workload = _estimate_workload(degrees, busy_above)
    if workload.any_busy:
        tiers = materialize(
            degrees.filter(col("count") > workload.most_sets).selectExpr(
                "member", _TIER_EXPR
            )
        )
        with_tiers = lookup(df, tiers, "member")
    else:
        with_tiers = df.withColumn("tier", lit(None))
    sizes = materialize(
        with_tiers.groupBy("id").agg(
            expr("count(*) AS size"), expr("count(tier) > 0 AS has_busy")
        )
    )
    with_sizes = lookup(with_tiers, sizes, "id", skewed_like=df)
    pairs = _count_cold_overlaps(with_sizes.filter("tier IS NULL"), k, workload)
    if workload.any_busy:
        pairs = _add_hot_overlaps(
            materialize(pairs), materialize(with_sizes.filter("tier IS NOT NULL")), k
        )
    return _select_most_similar(pairs, k).select(
        "id", "position", "other_id", "shared", "similarity"
    )
