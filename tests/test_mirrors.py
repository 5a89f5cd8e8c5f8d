"""Mirror tables: declared columns agree with DuckDB; added columns follow
the evolution rules."""

import pytest

from tidemark.plans import cdc
from tidemark.plans.oracle_sql import DECLARED_COLUMNS_SQL
from tests.compare import assert_same

DECLARED = {
    "customers": ["id", "name", "email", "country", "created_at", "phone"],
    "drivers": ["id", "name", "license_number", "rating", "city", "active", "created_at", "phone"],
}


def _declared(name):
    return DECLARED["drivers" if "drivers" in name else "customers"]


@pytest.mark.parametrize("name", sorted(DECLARED_COLUMNS_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_declared_columns_match_sql(spark, name, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = getattr(cdc, name)(spark, folder)
    assert_same(df.select(*_declared(name)), DECLARED_COLUMNS_SQL[name], folder)


def test_added_columns_are_safe_and_sorted(spark, sf001):
    df = cdc.cdc_silver_customers(spark, sf001)
    cols = df.columns
    assert cols[:5] == ["id", "name", "email", "country", "created_at"]
    added = cols[5:]
    assert added == sorted(added)
    assert "phone" in added
    assert "Email" not in cols and "bad-name" not in cols
    lower = [c.lower() for c in cols]
    assert len(lower) == len(set(lower))


def test_silver_columns_describe_the_tables(spark, sf001):
    described = cdc.silver_columns(spark, sf001).orderBy("table_name", "position").collect()
    for table, job in (("cdc_silver_customers", cdc.cdc_silver_customers),
                       ("cdc_silver_drivers", cdc.cdc_silver_drivers)):
        schema = job(spark, sf001).schema
        rows = [r for r in described if r["table_name"] == table]
        assert [r["column_name"] for r in rows] == schema.names
        kinds = {"LongType()": "BIGINT", "DoubleType()": "DOUBLE", "BooleanType()": "BOOLEAN", "StringType()": "STRING"}
        assert [r["data_type"] for r in rows] == [kinds[repr(f.dataType)] for f in schema.fields]
