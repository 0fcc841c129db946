"""Boilerplate removal using a log-template tree, including lines in which a name, date or number varies.

As in Drain (He et al., 2017), value-like tokens are masked, and a fixed-depth tree groups lines by token count
and then by leading tokens. Within a leaf, fields that vary become wildcards. Drain finds them by scanning a
leaf's lines sequentially; this module uses frequency counts, so leaves can be any size and the result does not
depend on row order. A short line keeps the fields that are most frequent in its leaf. Longer lines do not match
by chance, so any two similar ones share a template. Lines whose template recurs across documents are dropped.

Only hashes are aggregated. Lines are split into fields only in leaves where they differ, and document text is
shuffled at most once, to join it with the line numbers to drop. Individual fields are shuffled only for large leaves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stubmill.llm.corpus import (
    ROW_KEY,
    with_row_key,
    let,
    read_table,
    row_key_columns,
    split_on_whitespace,
)
from stubmill.operators.graphs import connected_components
from stubmill.operators.joins import lookup
from stubmill.operators.scratch import materialize, release

WILDCARD = "<*>"
MIN_DOCUMENTS = 5
# A line this long is a passage rather than a common phrase, so a second occurrence implies copying.
PASSAGE_TOKENS = 51
MIN_PASSAGE_DOCUMENTS = 2
# With this few fields, unrelated lines can match by chance and would merge transitively into one template.
SHORT_LINE_FIELDS = 12

_HASH_BUCKETS = 1 << 20
# Leaves with more lines are distributed across tasks. This affects how fields are counted, never the result.
_CROWDED_ABOVE = 1024
# Matches URLs and short tokens containing a digit or "@". Long tokens may be prose in a script without spaces.
_VALUE_TOKEN_PATTERN = r"(?<!\S)(?:\S{1,12}://\S+|(?=\S{0,63}[0-9@])\S{1,64}+(?!\S))"


@dataclass(frozen=True)
class TemplateTree:
    """Fixed-depth parse tree that groups similar lines into templates.

    Lines are similar if they share their token count, their first ``depth`` tokens and at least a ``similarity``
    fraction of their fields. Every token after the leading ones is a field, regardless of line length.
    """

    depth: int = 2
    similarity: float = 0.6

    def tokens(self, line: Column) -> Column:
        """Tokenize a line, masking values. A line containing only values is treated as data and left unmasked."""
        masked = regexp_replace(line, _VALUE_TOKEN_PATTERN, WILDCARD)
        normalized = let(
            masked, lambda text: when(text.rlike(r"\p{L}"), text).otherwise(line)
        )
        return split_on_whitespace(
            when(line.rlike("[0-9@]") | line.contains("://"), normalized).otherwise(
                line
            )
        )

    def leaf(self, tokens: Column) -> Column:
        return xxhash64(size(tokens), F.slice(tokens, 1, self.depth))

    def fields(self, tokens: Column) -> Column:
        """Hash each token after the first ``depth`` tokens."""
        return transform(
            F.slice(tokens, self.depth + 1, size(tokens)), lambda field: F.hash(field)
        )

    def parse(self, docs_df: DataFrame) -> DataFrame:
        """Return one row per non-blank line, with its ``tokens``, ``leaf`` and ``shape`` (a hash of all tokens)."""
        lines_df = docs_df.select("doc_id", *row_key_columns(), "text").select(
            "doc_id", *ROW_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        lines_df = lines_df.filter(col("line").rlike(r"\S")).withColumn(
            "tokens", self.tokens(col("line"))
        )
        tokens = col("tokens")
        return lines_df.withColumns(
            {"leaf": self.leaf(tokens), "shape": xxhash64(tokens)}
        )

    def needed(self) -> Column:
        """Return the minimum number of fields, out of ``width``, that must match for lines to be similar."""
        return greatest(ceil(F.round(col("width") * self.similarity, 9)), lit(1)).cast(
            "int"
        )

    def _taken_apart(self, lines_df: DataFrame, leaves_df: DataFrame) -> DataFrame:
        """Return ``leaf``, ``shape`` and ``fields`` for lines in the given leaves, plus a few false positives."""
        prefiltered_df = _prefilter_by_hash_bucket(
            lines_df, leaves_df, "leaf"
        ).withColumn("tokens", self.tokens(col("line")))
        return prefiltered_df.select(
            "leaf", "shape", self.fields(col("tokens")).alias("fields")
        )

    def generalise(self, lines_df: DataFrame) -> DataFrame:
        """Map each ``shape`` to its ``template``, omitting shapes that are their own template.

        Skips leaves with a single shape (nothing to generalise) or fewer than ``quorum`` lines (cannot recur).
        """
        is_mixed = expr("min(shape) < max(shape) AND count(*) >= min(quorum) AS mixed")
        leaves_df = lines_df.groupBy("leaf").agg(
            is_mixed, expr(f"count(*) > {_CROWDED_ABOVE} AS crowded")
        )
        mixed_leaves_df = materialize(
            leaves_df.filter("mixed").select("leaf", "crowded")
        )
        large_leaves_df, small_leaves_df = (
            mixed_leaves_df.filter(condition).select("leaf")
            for condition in ("crowded", "NOT crowded")
        )
        prefiltered_df = materialize(
            self._taken_apart(lines_df, large_leaves_df).distinct()
        )
        shapes_df = materialize(lookup(prefiltered_df, large_leaves_df, "leaf", "semi"))
        agg_exprs = (count("*").alias("support"), F.min("shape").alias("first"))
        shared_cells_df = materialize(
            _explode_field_hashes(shapes_df)
            .groupBy("cell")
            .agg(*agg_exprs)
            .filter("support > 1")
        )
        large_ranked_df = _rank_by_frequency(
            lookup(_explode_field_hashes(shapes_df), shared_cells_df, "cell", "inner")
        )
        small_leaf_lines_df = self._taken_apart(lines_df, small_leaves_df).join(
            small_leaves_df.hint("shuffle_hash"), "leaf", "semi"
        )
        ranked_df = large_ranked_df.union(_rank_within_leaves(small_leaf_lines_df))
        ranked_df = materialize(
            ranked_df.withColumn("needed", self.needed()).filter(
                "size(cells) >= needed"
            )
        )

        # Fields whose support ties with the last required field also count as constant.
        constant_cells = expr(
            "filter(cells, cell -> cell.support >= get(cells, needed - 1).support)"
        )
        short_shapes_df = ranked_df.filter(
            col("width") <= SHORT_LINE_FIELDS
        ).withColumn("kept", constant_cells)
        short_templates_df = short_shapes_df.filter("size(kept) < width").selectExpr(
            "shape", "xxhash64(sort_array(kept.cell)) AS template"
        )
        templates_df = materialize(
            short_templates_df.union(
                _cluster_similar_shapes(
                    ranked_df.filter(col("width") > SHORT_LINE_FIELDS)
                )
            )
        )
        for intermediate_df in (
            mixed_leaves_df,
            prefiltered_df,
            shapes_df,
            shared_cells_df,
            ranked_df,
        ):
            release(intermediate_df)
        return templates_df


def _prefilter_by_hash_bucket(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Return rows whose hash ``key`` may be in ``keys_df``; ``how="anti"`` returns the rest, which can skip a join.

    The distinct hash buckets of ``keys_df`` are few enough to broadcast.
    """
    bucket = pmod(key, lit(_HASH_BUCKETS)).alias("bucket")
    return (
        df.select("*", bucket)
        .join(broadcast(keys_df.select(bucket).distinct()), "bucket", how)
        .drop("bucket")
    )


def _explode_field_hashes(shapes_df: DataFrame) -> DataFrame:
    """Explode each shape into one row per field. ``cell`` is a hash of the leaf, field position and field value."""
    # With an inner explode, Spark would infer a filter that tokenizes every line at the scan.
    fields_df = shapes_df.selectExpr(
        "leaf", "shape", "size(fields) AS width", "fields"
    ).selectExpr("leaf", "shape", "width", "posexplode_outer(fields) AS (place, field)")
    return fields_df.filter("place >= 0").selectExpr(
        "leaf", "shape", "width", "xxhash64(leaf, place, field) AS cell"
    )


def _rank_by_frequency(cells_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Collect each shape's ``cells`` in descending order of frequency."""
    sorted_cells = sort_array(
        collect_list(struct("support", "cell", "first")), asc=False
    )
    return (
        cells_df.groupBy(*partition_cols, "shape", "width")
        .agg(sorted_cells.alias("cells"))
        .drop(*partition_cols)
    )


def _rank_within_leaves(lines_df: DataFrame) -> DataFrame:
    """Rank each shape's shared cells. The input is already partitioned by leaf, so no further shuffle is needed."""
    cell_window = Window.partitionBy("leaf", "cell")
    window_exprs = {
        "support": count("*").over(cell_window),
        "first": F.min("shape").over(cell_window),
    }
    return _rank_by_frequency(
        _explode_field_hashes(lines_df.distinct())
        .withColumns(window_exprs)
        .filter("support > 1"),
        "leaf",
    )


def _filter_similar_pairs(pairs_df: DataFrame, shapes_df: DataFrame) -> DataFrame:
    """Keep the (``shape``, ``other``) pairs that have at least ``needed`` cells in common."""
    pairs_df = materialize(pairs_df.distinct())
    left_df = _prefilter_by_hash_bucket(
        shapes_df.selectExpr("shape", "needed", "cells.cell AS own"), pairs_df, "shape"
    )
    right_df = _prefilter_by_hash_bucket(
        shapes_df.selectExpr("shape AS other", "cells.cell AS theirs"),
        pairs_df,
        "other",
    )
    joined_df = lookup(
        lookup(pairs_df, left_df, "shape", "inner"),
        right_df,
        "other",
        "inner",
        skewed_like=pairs_df,
    )
    similar_df = materialize(
        joined_df.filter("size(array_intersect(own, theirs)) >= needed").select(
            "shape", "other"
        )
    )
    release(pairs_df)
    return similar_df


def _cluster_similar_shapes(shapes_df: DataFrame) -> DataFrame:
    """Find the connected components of similar shapes, given their shared ``cells`` in descending frequency.

    Uses prefix filtering: the last cell that two similar shapes share is at position ``needed`` or later in both,
    so only these rare cells generate candidate pairs. Each shape is compared with the first shape containing the
    cell, which merges most clusters at linear cost. The remaining pairs are compared only if they are still in
    different clusters, so no connection is missed.
    """
    rare_cells_df = shapes_df.selectExpr(
        "shape", "inline(slice(cells, needed, size(cells)))"
    ).filter("shape != first")
    edges_df = _filter_similar_pairs(
        rare_cells_df.selectExpr("shape", "first AS other"), shapes_df
    )
    clusters_df = connected_components(edges_df, "shape", "other").toDF(
        "shape", "other"
    )
    members_df = materialize(
        lookup(rare_cells_df, clusters_df, "shape").selectExpr(
            "cell", "shape", "nvl(other, shape) AS family"
        )
    )
    sizes_df = members_df.groupBy("cell", "family").agg(count("*").alias("size"))
    split_cells_df = sizes_df.groupBy("cell").agg(
        expr("max(struct(size, family)).family AS largest"), count("*").alias("ways")
    )
    split_cells_df = materialize(split_cells_df.filter("ways > 1"))
    minority_df = lookup(members_df, split_cells_df, "cell", "inner").filter(
        "family != largest"
    )
    pairs_df = lookup(
        members_df,
        minority_df.selectExpr("cell", "shape AS other", "family AS other_family"),
        "cell",
        "inner",
    )
    edge_exprs = ("greatest(shape, other) AS shape", "least(shape, other) AS other")
    cross_edges_df = _filter_similar_pairs(
        pairs_df.filter("family != other_family").selectExpr(*edge_exprs), shapes_df
    )
    if not cross_edges_df.isEmpty():
        clusters_df = connected_components(
            clusters_df.union(cross_edges_df), "shape", "other"
        )
    for intermediate_df in (edges_df, members_df, split_cells_df, cross_edges_df):
        release(intermediate_df)
    return clusters_df


def _find_recurring_lines(
    docs_df: DataFrame, tree: TemplateTree, min_documents: int
) -> DataFrame:
    """Return lines of recurring templates, with each template's ``documents`` count and ``first`` text hash."""
    is_passage = size("tokens") >= PASSAGE_TOKENS
    min_support = when(is_passage, min(min_documents, MIN_PASSAGE_DOCUMENTS)).otherwise(
        min_documents
    )
    parsed_df = materialize(
        tree.parse(docs_df).withColumn("quorum", min_support).drop("tokens")
    )
    templates_df = tree.generalise(parsed_df)
    prefiltered_df, unmatched_df = (
        _prefilter_by_hash_bucket(
            parsed_df.drop("leaf", "line"), templates_df, "shape", how
        )
        for how in ("semi", "anti")
    )
    templated_df = lookup(prefiltered_df, templates_df, "shape").unionByName(
        unmatched_df, allowMissingColumns=True
    )
    lines_df = materialize(
        templated_df.withColumn("template", coalesce("template", "shape")).drop("shape")
    )
    release(parsed_df)
    release(templates_df)
    template_docs_df = lines_df.groupBy("template", "quorum", "text_hash").agg(
        F.min("doc_id").alias("doc_id")
    )
    first_hash = F.min(struct(col("doc_id").isNull(), "doc_id", "text_hash"))[
        "text_hash"
    ]
    counts_df = template_docs_df.groupBy("template", "quorum").agg(
        count("*").alias("documents"), first_hash.alias("first")
    )
    recurring_df = materialize(counts_df.filter("documents >= quorum").drop("quorum"))
    return lookup(
        _prefilter_by_hash_bucket(lines_df, recurring_df, "template"),
        recurring_df,
        "template",
        "inner",
    )


def find_recurring_templates(
    docs_df: DataFrame,
    tree: TemplateTree = TemplateTree(),
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Preview ``drop_recurring_lines``: return each ``template`` as text, with ``documents`` and ``lines`` counts."""
    recurring_df = _find_recurring_lines(docs_df, tree, min_documents)
    counts_df = recurring_df.groupBy("template", "documents").agg(
        count("*").alias("lines")
    )
    line_keys_df = recurring_df.select(*ROW_KEY, "line_no", "template").distinct()
    lines_df = (
        tree.parse(docs_df)
        .select(*ROW_KEY, "line_no", "tokens")
        .join(line_keys_df, [*ROW_KEY, "line_no"])
    )
    template_token = (
        when(F.min("token") == F.max("token"), F.min("token"))
        .otherwise(WILDCARD)
        .alias("token")
    )
    tokens_df = lines_df.selectExpr("template", "posexplode(tokens) AS (place, token)")
    text = array_join(sort_array(collect_list(struct("place", "token")))["token"], " ")
    rendered_df = (
        tokens_df.groupBy("template", "place")
        .agg(template_token)
        .groupBy("template")
        .agg(text.alias("text"))
    )
    return rendered_df.join(counts_df, "template").selectExpr(
        "text AS template", "documents", "lines"
    )


def _clean_documents(
    docs_df: DataFrame, tree: TemplateTree, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return each row as a ``doc`` struct, with its cleaned ``text`` and zero-based ``dropped`` line numbers."""
    recurring_df = _find_recurring_lines(docs_df, tree, min_documents)
    to_drop_df = (
        recurring_df.filter("text_hash != first") if keep_first else recurring_df
    )
    line_numbers_df = materialize(
        to_drop_df.groupBy(*ROW_KEY).agg(
            sort_array(collect_set("line_no")).alias("dropped")
        )
    )

    def remove_dropped_lines(lines: Column) -> Column:
        kept_line_numbers = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(
            transform(kept_line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    cleaned_text = let(split("doc.text", "\n"), remove_dropped_lines)
    text = when(col("dropped").isNull(), col("doc.text")).otherwise(cleaned_text)
    joined_df = with_row_key(docs_df).join(line_numbers_df, ROW_KEY, "left")
    return joined_df.select(
        "doc", text.alias("text"), coalesce("dropped", array()).alias("dropped")
    )


def drop_recurring_lines(
    docs_df: DataFrame,
    tree: TemplateTree = TemplateTree(),
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_documents`` distinct texts.

    For passages (lines of at least ``PASSAGE_TOKENS`` tokens), two distinct texts are enough.
    Identical texts and duplicate rows count once and produce the same output. With ``keep_first``, each template
    is kept in the text with the lowest ``doc_id`` that contains it (nulls last, ties broken by hash), so that a
    passage with many near-duplicates is not removed entirely.

    All rows and columns are returned; ``n_chars``, if present, is recomputed where lines were removed.
    Blank lines are kept, null and empty texts are unchanged, and a text may become empty. Lines and texts are
    never truncated.
    """
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs_df.columns:
        length = F.length("text").cast(docs_df.schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars", when(size("dropped") > 0, length).otherwise(col("doc.n_chars"))
        )
    return (
        _clean_documents(docs_df, tree, min_documents, keep_first)
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with recurring lines removed, along with the dropped line numbers."""
    cleaned_df = _clean_documents(
        read_table(spark, data_dir, "documents"),
        TemplateTree(),
        MIN_DOCUMENTS,
        keep_first=False,
    )
    stats_exprs = (
        "bigint(length(text)) AS n_chars",
        "size(dropped) AS n_dropped",
        "dropped AS dropped_lines",
    )
    return cleaned_df.selectExpr("doc.doc_id", "text", *stats_exprs)
