"""The fifteen model definitions, their dependency graph and model selection."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from stubmill.models import intermediate, marts
from stubmill.models.staging import STAGED_SOURCES
from stubmill.quality.checks import Check, Relationship
from stubmill.quality.suites import CHECKS
from stubmill.sources import SourceTable
from stubmill.warehouse import TableSpec


@dataclass(frozen=True)
class Model:
    """A view over a ``source``, or a table produced by calling ``build`` with its ``inputs`` in order.

    ``key`` lists the columns expected to uniquely identify a row. After its initial load, an ``incremental``
    table only upserts recent rows by that key.
    """

    spec: TableSpec
    inputs: tuple[str, ...] = ()
    build: Callable[..., DataFrame] | None = None
    source: SourceTable | None = None
    key: tuple[str, ...] = ()
    incremental: bool = False
    checks: tuple[Check, ...] = ()

    @property
    def name(self) -> str:
        return self.spec.name

    @property
    def layer(self) -> str:
        return self.spec.namespace

    @property
    def parents(self) -> set[str]:
        """The names of the models referenced by this model's relationship checks."""
        return {
            check.parent for check in self.checks if isinstance(check, Relationship)
        }


class Project:
    """A DAG of models in topological order."""

    def __init__(self, models: Iterable[Model]):
        self._models: dict[str, Model] = {}
        for model in models:
            missing_inputs = [name for name in model.inputs if name not in self._models]
            if missing_inputs:
                raise ValueError(
                    f"{model.name} comes before its inputs {', '.join(missing_inputs)}."
                )
            self._models[model.name] = model

    def __iter__(self) -> Iterator[Model]:
        return iter(self._models.values())

    def __getitem__(self, name: str) -> Model:
        return self._models[name]

    def with_model(self, name: str, **overrides) -> Project:
        """Return a copy of the project with ``overrides`` applied to the named model."""
        updated_model = replace(self[name], **overrides)
        return Project(updated_model if model.name == name else model for model in self)

    def in_order(self, names: Iterable[str]) -> list[Model]:
        selected = {self[name].name for name in names}
        return [model for model in self if model.name in selected]

    def readers(self, names: Iterable[str]) -> set[str]:
        """Return the names of the models that depend directly on any of ``names``."""
        input_names = set(names)
        return {model.name for model in self if input_names.intersection(model.inputs)}

    def with_downstream(self, names: Iterable[str]) -> set[str]:
        reachable = set(names)
        for model in self:
            if reachable.intersection(model.inputs):
                reachable.add(model.name)
        return reachable

    def with_upstream(self, names: Iterable[str]) -> set[str]:
        reachable = set(names)
        for model in reversed(list(self)):
            if model.name in reachable:
                reachable.update(model.inputs)
        return reachable

    def select(self, selector: str | Iterable[str] | None = None) -> list[Model]:
        """Select ``model``, ``+model`` (with upstream models), ``model+`` (with downstream models) or a layer.

        Multiple selectors, in a list or separated by spaces, are unioned. None selects all models.
        """
        if selector is None:
            return list(self)
        selected: set[str] = set()
        for term in selector.split() if isinstance(selector, str) else selector:
            matched = {
                model.name
                for model in self
                if term.strip("+") in (model.name, model.layer)
            }
            if not matched:
                raise ValueError(f"No model or layer is named {term.strip('+')!r}.")
            selected |= matched
            if term.startswith("+"):
                selected |= self.with_upstream(matched)
            if term.endswith("+"):
                selected |= self.with_downstream(matched)
        return self.in_order(selected)


def _make_view_model(name: str, source: SourceTable) -> Model:
    return Model(
        TableSpec("staging", name),
        source=source,
        key=(source.key,),
        checks=CHECKS[name],
    )


def _make_table_model(
    spec: TableSpec, build: Callable[..., DataFrame], *inputs: str, **settings
) -> Model:
    return Model(spec, inputs, build, checks=CHECKS[spec.name], **settings)


_ENRICHMENT_INPUTS = (
    "stg_sales",
    "stg_events",
    "stg_categories",
    "stg_venues",
    "stg_dates",
)
_USER_STATS_INPUTS = ("int_sales_enriched", "stg_users", "stg_listings")

MARKETPLACE = Project(
    [
        *(_make_view_model(name, source) for name, source in STAGED_SOURCES.items()),
        _make_table_model(
            intermediate.SALES_ENRICHED,
            intermediate.enrich_sales,
            *_ENRICHMENT_INPUTS,
            key=("sale_id",),
        ),
        _make_table_model(
            intermediate.USER_STATS,
            intermediate.user_stats,
            *_USER_STATS_INPUTS,
            key=("user_id",),
        ),
        _make_table_model(
            marts.SALES_FACT,
            marts.sales_fact,
            "int_sales_enriched",
            key=("sale_id",),
            incremental=True,
        ),
        _make_table_model(
            marts.USER_DIMENSION,
            marts.user_dimension,
            "int_user_stats",
            key=("user_id",),
        ),
        _make_table_model(
            marts.SALES_BY_CATEGORY,
            marts.sales_by_category,
            "fct_sales",
            key=marts.CATEGORY_WEEK_KEYS,
        ),
        _make_table_model(
            marts.TOP_EVENTS,
            marts.top_events,
            "int_sales_enriched",
            key=("event_id", "sale_year"),
        ),
        _make_table_model(
            marts.VENUE_PERFORMANCE,
            marts.venue_performance,
            "int_sales_enriched",
            key=("venue_id",),
        ),
        _make_table_model(
            marts.USER_SEGMENTS, marts.user_segments, "int_user_stats", key=("user_id",)
        ),
    ]
)
