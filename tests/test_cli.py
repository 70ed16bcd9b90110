from marketlens import cli


def test_cli_writes_a_job_result(spark, sf0001, scratch):
    out = "file://" + scratch + "/top"
    cli.main(["top_sellers_monthly", sf0001, "--param", "year=2020", "--param", "k=3", "--out", out])
    rows = spark.read.parquet(out).collect()
    assert rows and all(r.posicao <= 3 for r in rows)
