import pytest

from marketlens.plans import indicators
from tests.compare import assert_same


@pytest.mark.parametrize("name,sql", [
    ("regional_access_scan", indicators.REGIONAL_ACCESS_SCAN_SQL),
    ("development_series_scan", indicators.DEVELOPMENT_SERIES_SCAN_SQL),
    ("digital_indicators_scan", indicators.DIGITAL_INDICATORS_SCAN_SQL),
    ("access_ratio", indicators.ACCESS_RATIO_SQL),
])
def test_indicator_job_matches_sql(spark, sf001, duck001, name, sql):
    assert_same(getattr(indicators, name)(spark, sf001), duck001, sql)


def test_key_conflicts_and_load_agree(spark, sf001):
    conflicts = indicators.indicator_key_conflicts(spark, sf001).collect()
    assert any(r.n_distinct > 1 for r in conflicts)
    assert any(r.n_distinct == 1 for r in conflicts)
    load = {r.file_name: r for r in indicators.indicator_load(spark, sf001).collect()}
    assert set(load) == {"regional_access.csv", "development_series.csv", "digital_indicators.csv"}
    for name, r in load.items():
        assert r.n_conflicts == sum(1 for c in conflicts if c.file_name == name and c.n_distinct > 1)
        assert r.n_rows <= r.n_lines


def test_yearly_change_skips_conflicting_keys(spark, sf001):
    rows = indicators.indicator_yearly_change(spark, sf001).collect()
    keys = [(r.file_name, r.indicator, r.geo, r.yr) for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        if r.previous_value is None:
            assert r.change is None
        else:
            assert r.change == r.value - r.previous_value


def test_csv_file_reader_matches_line_parser(spark, sf001, scratch):
    import os

    from marketlens.sources.indicators import INDICATOR_FILES, PARSERS, read_indicator_file
    from marketlens.sources.tables import read_table
    from tests.compare import norm_rows, spark_rows

    lines = read_table(spark, sf001, "indicator_lines")
    for name in INDICATOR_FILES:
        rows = sorted((r.line_no, r.line) for r in lines.where(lines.file_name == name).collect())
        path = os.path.join(scratch, name)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("\r\n".join(text for _, text in rows))
        from_file = read_indicator_file(spark, "file://" + path, name)
        from_lines = PARSERS[name](lines).drop("line_no")
        assert norm_rows(spark_rows(from_file)) == norm_rows(spark_rows(from_lines))


def test_a_separator_inside_a_value_joins_no_keys(spark):
    # made up: two keys that read alike once their fields are joined
    parsed = spark.createDataFrame([("a|b", "c", 2020, 1), ("a", "b|c", 2020, 2), ("a", "b|c", 2020, 2)], "indicator string, geo string, yr int, line_no int")
    keyed = indicators._keyed("development_series.csv", parsed)
    assert keyed.select("natural_key").distinct().count() == 1 and keyed.select("key").distinct().count() == 2
