"""A column that files had all along, adopted by its landing table, staged rows and dimension."""

import csv
import io

import pytest
from shelfstar.plans import columns, landing, loads
from shelfstar.session import configure, read_table
from shelfstar.sinks.warehouse import Warehouse
from tests.conftest import data_root

STAMP = "2024-07-01 15:13:00"


def test_unknown_sources_and_known_columns_are_refused(spark):
    manifest = read_table(configure(spark), f"{data_root()}/sf0.01", "source_manifest")
    wh = Warehouse.fresh(spark, "test_refused")
    with pytest.raises(LookupError):
        columns.adopt_column(wh, manifest, "no_such_source", "tier", "string")
    with pytest.raises(ValueError):
        columns.adopt_column(wh, manifest, "customers_csv", "email", "string")
