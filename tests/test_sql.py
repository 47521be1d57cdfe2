"""The SQL surface runs the original procedures and manual queries."""

from tally.plans import lookup
from tally.plans.sql import register_sql
from tests.oracle import assert_same


def test_procedures_and_manual_queries(spark, tables):
    d = tables("sf0.01")
    register_sql(spark, d)
    got = spark.sql("SELECT * FROM getdailyforcountry('vh ')")
    expected = lookup.daily_for_code(spark, d, "VH").drop("reading_id").toPandas()
    assert_same(got, expected)
    assert spark.sql("SELECT * FROM getrecent").count() == lookup.entity_snapshot(spark, d).count()
    top = spark.sql("SELECT id, country, confirmed, deaths, date FROM cumulative ORDER BY date DESC LIMIT 20")
    assert top.count() == 20
    assert spark.sql("SELECT * FROM countries WHERE name ILIKE '%isle%'").count() > 0
    assert spark.sql("SELECT * FROM daily").count() > 0
