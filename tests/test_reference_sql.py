"""Every job with reference SQL returns exactly the rows the SQL states, on the
regular tables and on the small tables with NULLs, repeats and repeated keys."""

import pytest

from shelfstar import jobs, reference_sql
from tests.conftest import data_root
from tests.oracle import assert_same_rows

NAMES = sorted(reference_sql.available())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    source = f"{data_root()}/{folder}"
    df = getattr(jobs, name)(spark, source)
    assert_same_rows(df, reference_sql.statement(name), source)
