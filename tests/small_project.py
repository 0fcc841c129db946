"""A minimal project with a few lightweight models, for testing project execution."""

from stubmill.plans.project import Model, Project
from stubmill.quality.checks import is_positive
from stubmill.sources.tables import SALES
from stubmill.warehouse import TableSpec


def prices(sales):
    return sales.select("sale_id", "price_paid")


def _make_table_model(layer, name, source, checks=()):
    spec = TableSpec(layer, name, control_column="price_paid")
    return Model(spec, (source,), prices, key=("sale_id",), checks=checks)


SMALL_PROJECT = Project(
    [
        Model(TableSpec("staging", "sales"), source=SALES, key=("sale_id",)),
        _make_table_model("middle", "first", "sales", is_positive("price_paid")),
        _make_table_model("middle", "aside", "sales"),
        _make_table_model("top", "second", "first"),
        _make_table_model("top", "third", "second"),
    ]
)
