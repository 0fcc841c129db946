import pytest
from pyspark.sql.functions import spark_partition_id

from stubmill.operators.changes import apply_changes
from stubmill.operators.joins import (
    HotKeys,
    lookup,
    find_orphan_keys,
    filter_by_keys,
    filter_by_ranges,
)
from stubmill.session import create_local_df
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    setting,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a third have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )


@pytest.fixture(scope="module")
def names(spark):
    rows = [(7, "seven"), (7, "VII"), (10, "ten"), (None, "none"), (-1, "unused")]
    return create_local_df(spark, rows, "k int, v string")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(as_if_large, skewed, names, how):
    salted_df = lookup(skewed, names, "k", how)
    assert "_salt" in get_executed_plan(salted_df)
    assert_rows_equal(salted_df, to_sorted_tuples(skewed.join(names, "k", how)))


def test_null_safe_lookup_matches_null_keys(as_if_large, skewed, names):
    assert (
        lookup(skewed, names, "k", "inner", null_safe=True).filter("v = 'none'").count()
        == 1000
    )


def test_small_lookup_table_is_broadcast_without_salting(skewed, names):
    plan = get_executed_plan(lookup(skewed, names, "k"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_hot_keys_are_spread_across_partitions(spark, as_if_large, skewed, names):
    with setting(spark, "spark.sql.shuffle.partitions", "16"):
        partition_sizes_df = (
            lookup(skewed, names, "k").groupBy(spark_partition_id()).count()
        )
        assert partition_sizes_df.selectExpr("max(count) / sum(count)").first()[0] < 0.2


def test_uniform_and_empty_tables_have_no_hot_keys(spark):
    assert HotKeys.of(spark.range(1000), ["id"]).hashes == []
    assert HotKeys.of(spark.range(0), ["id"]).hashes == []


def test_lookup_rejects_join_types_incompatible_with_salting(skewed, names):
    with pytest.raises(ValueError):
        lookup(skewed, names, "k", "full")


def test_filter_by_keys_pushes_down_range_predicates(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr("stubmill.operators.joins.MAX_RANGES", 2)
    spark.range(100).write.parquet(str(tmp_path / "ids"))
    keys_df = create_local_df(spark, [(3,), (40,), (42,), (42,)], "id bigint")
    filtered_df = filter_by_keys(
        spark.read.parquet(str(tmp_path / "ids")), keys_df, "id"
    )
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        assert (
            "LessThanOrEqual(id,3)),And(GreaterThanOrEqual(id,40),LessThanOrEqual(id,42))"
            in get_executed_plan(filtered_df)
        )
    assert_rows_equal(filtered_df, [(3,), (40,), (42,)])


@pytest.mark.parametrize(
    "value",
    [
        "(id - 500) * 18000000000000000",
        "DATE '2025-01-01' + int(id)",
        "TIMESTAMP_NTZ '2025-03-09' + id * INTERVAL 7.5 SECONDS",
    ],
)
def test_filter_by_ranges_retains_all_matching_rows(spark, as_if_large, value):
    df = spark.range(1000).selectExpr("id", f"IF(id = 77, NULL, {value}) AS k")
    keys_df = df.filter("id % 7 = 0 AND id NOT BETWEEN 100 AND 900")
    filtered_df = filter_by_ranges(df, keys_df, "k")
    assert keys_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() < 200


def test_hot_key_threshold_scales_with_partition_count(spark):
    df = spark.range(100_000).selectExpr("IF(id < 40, 0, id) AS k")
    with setting(spark, "spark.sql.shuffle.partitions", "8000"):
        assert len(HotKeys.of(df, ["k"]).hashes) == 1


def test_find_orphan_keys_counts_orphans_and_ignores_nulls(spark, names):
    child_df = create_local_df(spark, [(7,), (8,), (8,), (None,)], "ref int")
    assert_rows_equal(find_orphan_keys(child_df, "ref", names, "k"), [(8, 2)])


def test_latest_change_replaces_all_rows_for_key_even_with_null_value(spark):
    base_df = create_local_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (2, "c")], "k int, v string"
    )
    changes_df = create_local_df(
        spark,
        [(1, None, 9), (1, "z", 3), (3, "n", 4), (3, "n", 4)],
        "k int, v string, no int",
    )
    assert_rows_equal(
        apply_changes(base_df, changes_df, "k", "no"),
        [(1, None, 9), (2, "c", None), (2, "c", None), (3, "n", 4)],
    )
