"""Fingerprints for detecting changes to model definitions since the last deployment.

A model's fingerprint is based on its logical plan. This captures every helper and constant it uses,
directly or transitively, and ignores cosmetic edits such as comments and variable renames.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from stubmill.plans.project import Project
from stubmill.session import create_local_df, clone_session

_MAX_PLAN_FIELDS = 2**31 - 1


def _get_normalized_plan(df: DataFrame) -> str:
    """Return the full canonicalized plan as text, without column names or session-specific expression IDs."""
    plan = df._jdf.queryExecution().analyzed().canonicalized()
    return plan.treeString(True, False, _MAX_PLAN_FIELDS, False, False)


def compute_fingerprints(spark: SparkSession, project: Project) -> dict[str, str]:
    """Hash each model's settings, checks and logical plan. Plans are built on empty inputs, so no data is read."""
    # Pin the broadcast threshold: it affects the plans that helpers build but is not part of a model's definition.
    spark = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"})
    empty_dfs: dict[str, DataFrame] = {}
    fingerprints = {}
    for model in project:
        if model.source:
            plan, schema = "", model.source.staged_schema
        else:
            df = model.build(*(empty_dfs[name] for name in model.inputs))
            plan, schema = _get_normalized_plan(df), df.schema
        empty_dfs[model.name] = create_local_df(spark, [], schema)
        definition = (
            model.spec,
            model.inputs,
            model.source,
            model.key,
            model.incremental,
            model.checks,
            plan,
            schema,
        )
        fingerprints[model.name] = hashlib.sha256(repr(definition).encode()).hexdigest()
    return fingerprints
