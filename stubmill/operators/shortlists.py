"""Per-user top-N recommendations from shared rankings, excluding items already seen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from stubmill.operators.joins import lookup
from stubmill.operators.ordering import add_row_numbers, top_n_per_group
from stubmill.operators.scratch import materialize_for_size_stats

# Page size as a multiple of the number of recommendations per user.
PAGE_FACTOR = 5


def _paginate(
    scored_df: DataFrame, lists: Sequence[str], item: str, page_size: int
) -> DataFrame:
    """Add a global row number (``place``) and a zero-based ``page`` index within each list."""
    ranked_df = add_row_numbers(
        scored_df.select(*lists, item, "score"), [*lists, desc("score"), item], "place"
    )
    offsets_df = materialize_for_size_stats(
        ranked_df.groupBy(*lists).agg(F.min("place").alias("start"))
    )
    return lookup(ranked_df, offsets_df, lists).withColumn(
        "page", expr(f"(place - start) DIV {page_size}")
    )


def recommend_top_unseen(
    scored_df: DataFrame,
    user_lists_df: DataFrame,
    seen_df: DataFrame,
    lists: Sequence[str],
    user: str,
    item: str,
    count: int,
) -> DataFrame:
    """Return the top ``count`` unseen items for each user, across all of that user's lists.

    ``scored_df`` has ``lists``, ``item`` and ``score``; ``user_lists_df`` has ``user`` and ``lists``; ``seen_df`` has
    distinct ``user`` and ``item`` pairs. List keys must be non-null. An item in several of a user's lists takes
    its highest score, and ties are broken by ascending item. Returns ``user``, ``position``, ``item`` and ``score``.

    Users are never joined to entire lists. Each user is joined to a list's first page, and to a later page only
    if they have seen nearly all of the previous one. Array lengths are bounded by the page size, and the cost
    stays linear even for a user who has seen almost every item.
    """
    page_size = PAGE_FACTOR * count
    page_keys = [*lists, "page"]
    paginated_df = materialize_for_size_stats(
        _paginate(scored_df, lists, item, page_size)
    )
    pages_df = paginated_df.groupBy(*page_keys).agg(
        sort_array(collect_list(struct("place", item, "score"))).alias("entries")
    )
    seen_by_page_df = (
        lookup(
            lookup(seen_df, user_lists_df, user, "inner"),
            paginated_df.select(*page_keys, item),
            [*lists, item],
            "inner",
        )
        .groupBy(user, *page_keys)
        .agg(collect_list(item).alias("seen"))
    )
    next_pages_df = seen_by_page_df.filter(size("seen") > page_size - count).select(
        user, *lists, col("page") + 1
    )
    user_pages_df = (
        user_lists_df.select(user, *lists, lit(0).alias("page"))
        .union(next_pages_df)
        .join(seen_by_page_df, [user, *page_keys], "left")
        .withColumn("seen", coalesce("seen", array()))
    )
    unseen_df = (
        lookup(materialize_for_size_stats(user_pages_df), pages_df, page_keys, "inner")
        .select(user, "seen", inline(F.slice("entries", 1, size("seen") + count)))
        .filter(~array_contains("seen", col(item)))
        .groupBy(user, item)
        .agg(F.max("score").alias("score"))
    )
    return top_n_per_group(unseen_df, [user], [desc("score"), item], count).select(
        user, "position", item, "score"
    )
