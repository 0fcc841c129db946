"""Pipeline that cleans, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables.
All but the last preserve the ``documents`` schema. Results are written to Parquet between stages, so losing an
executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stubmill.files import HadoopFileSystem
from stubmill.llm import language, lines, packing, quality, simhash
from stubmill.llm.corpus import read_table
from stubmill.operators.scratch import temporary_results
from stubmill.session import build_session, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model fitted on the ``labels`` table. Keep all if there are no labels."""
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not clearly in one of the corpus languages.

    Documents with a null ``lang`` are classified like any other. If every ``lang`` is null, keep all texts with letters.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first document containing them, then drop blank documents."""
    return lines.drop_recurring_lines(docs, keep_first=True).filter(
        col("text").rlike(r"\S")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group, also removing repeated rows."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, one row per segment. Null text yields only the EOS token."""
    return packing.compute_packing_layout(docs)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def _count_completed_stages(spark: SparkSession, run_dir: str) -> int:
    """Return the number of stages up to and including the last with a ``_SUCCESS`` marker in ``run_dir``."""
    fs = HadoopFileSystem(spark, run_dir)
    success_markers = (f"{run_dir}/{name}.parquet/_SUCCESS" for name, _ in STAGES)
    return max(
        (
            stage_number
            for stage_number, marker in enumerate(success_markers, start=1)
            if fs.exists(marker)
        ),
        default=0,
    )


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packing layout.

    Each stage writes ``<stage>.parquet`` to ``output_dir``, which defaults to a new directory in the cluster's
    shared scratch space. The layout references the texts in ``near_dedup.parquet``. Set ``resume_from`` to the output
    directory of an interrupted run to resume after its last completed stage; that directory is not modified.
    """
    run_dir = output_dir or new_scratch_path(spark, "corpus")
    num_completed = _count_completed_stages(spark, resume_from) if resume_from else 0
    docs = (
        read_table(spark, resume_from, STAGES[num_completed - 1][0])
        if num_completed
        else read_table(spark, sf_dir, "documents")
    )
    for name, stage in STAGES[num_completed:]:
        with temporary_results():
            stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}.parquet")
        docs = read_table(spark, run_dir, name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Clean, deduplicate and pack a corpus.")
    parser.add_argument("data", help="folder of the tables documents and labels")
    parser.add_argument("output", help="new folder for the result of each stage")
    parser.add_argument(
        "--resume-from",
        help="output folder of a run that stopped; its finished stages are kept",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output, arguments.resume_from)
