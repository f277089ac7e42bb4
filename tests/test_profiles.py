import pytest

from roadlens.operators import profile as P
from roadlens.plans import profiles as PR
from tests.conftest import assert_same_rows

CASES = [
    (PR.table_shape, PR.TABLE_SHAPE_SQL),
    (PR.column_profile, PR.COLUMN_PROFILE_SQL),
    (PR.null_counts, PR.NULL_COUNTS_SQL),
    (PR.missing_value_report, PR.MISSING_VALUE_REPORT_SQL),
    (PR.exact_duplicate_report, PR.EXACT_DUPLICATE_REPORT_SQL),
    (PR.distinct_positions, PR.DISTINCT_POSITIONS_SQL),
    (PR.source_profile, PR.SOURCE_PROFILE_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), sql, small_dir)


def test_position_sample_is_repeatable_and_from_population(spark, small_dir):
    a = sorted(map(tuple, PR.position_sample(spark, small_dir).collect()), key=str)
    b = sorted(map(tuple, PR.position_sample(spark, small_dir).repartition(5).collect()), key=str)
    assert a == b
    population = {tuple(r[:3]) for r in PR.distinct_positions(spark, small_dir).collect()}
    per_table = {}
    for t, lon, lat in a:
        assert (t, lon, lat) in population
        per_table[t] = per_table.get(t, 0) + 1
    for t in {p[0] for p in population}:
        assert per_table.get(t, 0) == min(25, sum(1 for p in population if p[0] == t))


def test_record_preview_shape(spark, small_dir):
    rows = PR.record_preview(spark, small_dir).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r["table_name"], set()).add(r["row_no"])
        assert r["hidden"] == 0
    assert all(nos == set(range(1, 11)) for nos in by_table.values())


def test_distinct_values_copy_no_rows(spark, small_dir):
    odd = spark.createDataFrame([(1, float("nan"), "a"), (1, float("nan"), "A"), (2, 0.0, None), (None, -0.0, "a ")],
                                "id long, x double, name string")
    assert {r.column_name: r.distinct_values for r in P.distinct_values(odd, "t").collect()} == {"id": 2, "x": 2, "name": 3}
    plan = PR.source_profile(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
