"""Yearly indicator files: typed scans, ratio checks, key conflicts and
year-over-year changes.

Repeated lines and conflicting keys are reported, never repaired, and
geographies (regional aggregates included) are never summed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.money import round_half_away
from marketlens.session import fresh_dir
from marketlens.sources.indicators import (DEVELOPMENT_SERIES, DIGITAL_INDICATORS, INDICATOR_FILES,
                                           NATURAL_KEYS, PARSERS, parse_development_series,
                                           parse_digital_indicators, parse_regional_access)
from marketlens.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "indicator_lines")


def regional_access_scan(spark: SparkSession, root: str) -> DataFrame:
    """The regional access file as typed rows: locality, year, accesses, population, stated ratio."""
    return parse_regional_access(_lines(spark, root))


def development_series_scan(spark: SparkSession, root: str) -> DataFrame:
    """The development series file as typed rows: year, indicator, geography, value."""
    return parse_development_series(_lines(spark, root))


def digital_indicators_scan(spark: SparkSession, root: str) -> DataFrame:
    """The digital indicators file as typed rows: indicator, geography, year, value, unit."""
    return parse_digital_indicators(_lines(spark, root))


def access_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Accesses divided by population, exact and rounded half away from zero to
    four places, against the stated ratio. Nothing is clamped or scaled."""
    rows = regional_access_scan(spark, root)
    computed = round_half_away(F.col("accesses"), F.col("population"), 4).try_cast("decimal(10,4)")
    return rows.select(
        "line_no", "locality", "yr", computed.alias("computed_ratio"), F.col("ratio").alias("stated_ratio"),
        (computed == F.col("ratio")).alias("matches"))


def _keyed(file_name: str, parsed: DataFrame) -> DataFrame:
    keys = NATURAL_KEYS[file_name]
    natural = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    row = F.struct(*[F.col(c) for c in parsed.columns if c != "line_no"])
    exact = F.to_json(F.array(*[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]))  # a separator inside a value can't join two keys
    return parsed.select(F.lit(file_name).alias("file_name"), natural.alias("natural_key"), exact.alias("key"), row.alias("row"))


def keyed_rows(lines: DataFrame) -> DataFrame:
    """file_name, natural_key, row (all parsed columns but line_no) for the three files."""
    parts = [_keyed(name, PARSERS[name](lines)).withColumn("row", F.to_json("row")) for name in INDICATOR_FILES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def indicator_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys carried by several data lines, with how many distinct rows
    they carry (1 means exact repeats, more means conflicting values)."""
    keyed = keyed_rows(_lines(spark, root))
    return (keyed.groupBy("file_name", "natural_key", "key")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("row").alias("n_distinct"))
            .where(F.col("n_lines") > 1).drop("key"))


def indicator_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the three files as typed Parquet tables under ``target`` (a fresh
    folder when omitted) and report per file: data lines, distinct rows and
    conflicting keys. Repeated and conflicting rows are written as they are."""
    lines = _lines(spark, root)
    target = target or fresh_dir(spark, "indicators")
    for name in INDICATOR_FILES:
        PARSERS[name](lines).write.mode("overwrite").parquet(f"{target}/{name.removesuffix('.csv')}")
    typed = {name: spark.read.parquet(f"{target}/{name.removesuffix('.csv')}") for name in INDICATOR_FILES}
    counts = (lines.where(F.col("line_no") > 1).groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("n_lines")))
    stats = None
    for name in INDICATOR_FILES:
        keyed = _keyed(name, typed[name]).withColumn("row", F.to_json("row"))
        per_key = keyed.groupBy("key").agg(F.count_distinct("row").alias("_d"))
        one = per_key.agg(F.coalesce(F.sum("_d"), F.lit(0)).alias("n_rows"),
                          F.count(F.when(F.col("_d") > 1, 1)).alias("n_conflicts")) \
            .select(F.lit(name).alias("file_name"), "n_rows", "n_conflicts")
        stats = one if stats is None else stats.unionByName(one)
    return (stats.join(counts, "file_name", "left")
            .select("file_name", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.col("n_rows").cast("long"), F.col("n_conflicts").cast("long")))


def indicator_yearly_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change per file, indicator and geography; keys whose
    lines disagree on the value are dropped, exact repeats collapse."""
    lines = _lines(spark, root)
    series = None
    for name, parse in ((DEVELOPMENT_SERIES, parse_development_series),
                        (DIGITAL_INDICATORS, parse_digital_indicators)):
        part = parse(lines).select(F.lit(name).alias("file_name"), "indicator", "geo", "yr", "value")
        series = part if series is None else series.unionByName(part)
    clean = (series.where(F.col("indicator").isNotNull() & F.col("geo").isNotNull()
                          & F.col("yr").isNotNull() & F.col("value").isNotNull())
             .groupBy("file_name", "indicator", "geo", "yr")
             .agg(F.min("value").alias("value"), F.max("value").alias("_max"))
             .where(F.col("value") == F.col("_max")).drop("_max"))
    prev = clean.select("file_name", "indicator", "geo", (F.col("yr") + 1).alias("yr"),
                        F.col("value").alias("previous_value"))
    joined = clean.join(prev, ["file_name", "indicator", "geo", "yr"], "left")
    return joined.select("file_name", "indicator", "geo", F.col("yr").cast("int"), "value", "previous_value",
                         (F.col("value") - F.col("previous_value")).cast("decimal(21,9)").alias("change"))


def regional_access_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of each locality's recomputed access ratio.

    Keys (locality, year) carried by lines that disagree on the ratio are
    dropped rather than repaired; the previous value is the same locality's
    ratio one year earlier when that key remains."""
    ratios = access_ratio(spark, root).where(
        F.col("locality").isNotNull() & F.col("yr").isNotNull() & F.col("computed_ratio").isNotNull())
    clean = (ratios.groupBy("locality", "yr")
             .agg(F.min("computed_ratio").alias("ratio"), F.max("computed_ratio").alias("_max"))
             .where(F.col("ratio") == F.col("_max")).drop("_max"))
    prev = clean.select("locality", (F.col("yr") + 1).alias("yr"), F.col("ratio").alias("previous_ratio"))
    return (clean.join(prev, ["locality", "yr"], "left")
            .select("locality", "yr", "ratio", "previous_ratio",
                    (F.col("ratio") - F.col("previous_ratio")).cast("decimal(11,4)").alias("change")))


# --- SQL statements of the same results, used to test the jobs -----------------------------

_SPLIT_SQL = """
l AS (SELECT file_name, line_no, string_split(regexp_replace(line, '^﻿', ''), ';') AS f
      FROM indicator_lines WHERE line_no > 1 AND regexp_replace(line, '^﻿', '') <> '')
"""


def _num(i: int, t: str) -> str:
    return f"TRY_CAST(trim(f[{i}]) AS {t})"


def _txt(i: int) -> str:
    return f"nullif(f[{i}], '')"


def _yr(i: int) -> str:
    return f"CAST(year(try_strptime(trim(f[{i}]), '%d/%m/%Y')) AS INTEGER)"


REGIONAL_ACCESS_SCAN_SQL = f"""WITH {_SPLIT_SQL}
SELECT line_no, {_txt(1)} AS locality, {_yr(2)} AS yr, {_num(3, 'BIGINT')} AS accesses,
       {_num(4, 'BIGINT')} AS population, {_num(5, 'DECIMAL(9,4)')} AS ratio
FROM l WHERE file_name = 'regional_access.csv'
"""

DEVELOPMENT_SERIES_SCAN_SQL = f"""WITH {_SPLIT_SQL}
SELECT line_no, {_yr(1)} AS yr, {_txt(2)} AS indicator, {_txt(3)} AS geo, {_num(4, 'DECIMAL(20,9)')} AS value
FROM l WHERE file_name = 'development_series.csv'
"""

DIGITAL_INDICATORS_SCAN_SQL = f"""WITH {_SPLIT_SQL}
SELECT line_no, {_txt(1)} AS indicator, {_txt(2)} AS geo, {_num(3, 'INTEGER')} AS yr,
       {_num(4, 'DECIMAL(20,9)')} AS value, {_txt(5)} AS unit
FROM l WHERE file_name = 'digital_indicators.csv'
"""

ACCESS_RATIO_SQL = f"""WITH r AS ({REGIONAL_ACCESS_SCAN_SQL}),
c AS (SELECT *, CASE WHEN population <> 0 THEN
        CAST(sign(accesses) * sign(population) * floor((abs(accesses) * 20000.0 + abs(population))::HUGEINT
             // (2 * abs(population))::HUGEINT) / 10000 AS DECIMAL(10,4)) END AS computed_ratio FROM r)
SELECT line_no, locality, yr, computed_ratio, ratio AS stated_ratio, computed_ratio = ratio AS matches FROM c
"""

_PARSED_SQL = f"""
ra AS ({REGIONAL_ACCESS_SCAN_SQL}),
ds AS ({DEVELOPMENT_SERIES_SCAN_SQL}),
di AS ({DIGITAL_INDICATORS_SCAN_SQL}),
keyed AS (
  SELECT 'regional_access.csv' AS file_name,
         coalesce(locality, '') || '|' || coalesce(CAST(yr AS VARCHAR), '') AS natural_key,
         struct_pack(locality, yr, accesses, population, ratio) AS r FROM ra
  UNION ALL
  SELECT 'development_series.csv', coalesce(indicator, '') || '|' || coalesce(geo, '') || '|' || coalesce(CAST(yr AS VARCHAR), ''),
         struct_pack(yr, indicator, geo, value, unit := NULL::VARCHAR) FROM ds
  UNION ALL
  SELECT 'digital_indicators.csv', coalesce(indicator, '') || '|' || coalesce(geo, '') || '|' || coalesce(CAST(yr AS VARCHAR), ''),
         struct_pack(yr, indicator, geo, value, unit) FROM di)
"""

INDICATOR_KEY_CONFLICTS_SQL = f"""WITH {_PARSED_SQL.replace("struct_pack(locality, yr, accesses, population, ratio)", "CAST(struct_pack(locality, yr, accesses, population, ratio) AS VARCHAR)").replace("struct_pack(yr, indicator, geo, value, unit := NULL::VARCHAR)", "CAST(struct_pack(yr, indicator, geo, value) AS VARCHAR)").replace("struct_pack(yr, indicator, geo, value, unit)", "CAST(struct_pack(yr, indicator, geo, value, unit) AS VARCHAR)")}
SELECT file_name, natural_key, count(*) AS n_lines, count(DISTINCT r) AS n_distinct
FROM keyed GROUP BY 1, 2 HAVING count(*) > 1
"""

INDICATOR_LOAD_SQL = f"""WITH {_PARSED_SQL.replace("struct_pack(locality, yr, accesses, population, ratio)", "CAST(struct_pack(locality, yr, accesses, population, ratio) AS VARCHAR)").replace("struct_pack(yr, indicator, geo, value, unit := NULL::VARCHAR)", "CAST(struct_pack(yr, indicator, geo, value) AS VARCHAR)").replace("struct_pack(yr, indicator, geo, value, unit)", "CAST(struct_pack(yr, indicator, geo, value, unit) AS VARCHAR)")},
files AS (SELECT * FROM (VALUES ('regional_access.csv'), ('development_series.csv'), ('digital_indicators.csv')) f(file_name)),
lines AS (SELECT file_name, count(*) AS n_lines FROM indicator_lines WHERE line_no > 1 GROUP BY 1),
per_key AS (SELECT file_name, natural_key, count(DISTINCT r) AS d FROM keyed GROUP BY 1, 2),
stats AS (SELECT file_name, sum(d) AS n_rows, count(*) FILTER (WHERE d > 1) AS n_conflicts FROM per_key GROUP BY 1)
SELECT f.file_name, coalesce(l.n_lines, 0) AS n_lines, coalesce(s.n_rows, 0) AS n_rows, coalesce(s.n_conflicts, 0) AS n_conflicts
FROM files f LEFT JOIN lines l USING (file_name) LEFT JOIN stats s USING (file_name)
"""

INDICATOR_YEARLY_CHANGE_SQL = f"""WITH ds AS ({DEVELOPMENT_SERIES_SCAN_SQL}), di AS ({DIGITAL_INDICATORS_SCAN_SQL}),
s AS (SELECT 'development_series.csv' AS file_name, indicator, geo, yr, value FROM ds
      UNION ALL SELECT 'digital_indicators.csv', indicator, geo, yr, value FROM di),
c AS (SELECT file_name, indicator, geo, yr, min(value) AS value FROM s
      WHERE indicator IS NOT NULL AND geo IS NOT NULL AND yr IS NOT NULL AND value IS NOT NULL
      GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT value) = 1)
SELECT a.file_name, a.indicator, a.geo, a.yr, a.value, b.value AS previous_value, a.value - b.value AS change
FROM c a LEFT JOIN c b ON b.file_name = a.file_name AND b.indicator = a.indicator AND b.geo = a.geo AND b.yr = a.yr - 1
"""

REGIONAL_ACCESS_CHANGE_SQL = f"""WITH r AS ({ACCESS_RATIO_SQL}),
c AS (SELECT locality, yr, min(computed_ratio) AS ratio FROM r
      WHERE locality IS NOT NULL AND yr IS NOT NULL AND computed_ratio IS NOT NULL
      GROUP BY 1, 2 HAVING count(DISTINCT computed_ratio) = 1)
SELECT a.locality, a.yr, a.ratio, b.ratio AS previous_ratio, a.ratio - b.ratio AS change
FROM c a LEFT JOIN c b ON b.locality = a.locality AND b.yr = a.yr - 1
"""
