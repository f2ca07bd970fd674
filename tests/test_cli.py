"""The command line lists the jobs and runs one into a Parquet folder."""

from spokewise.__main__ import job_names, main


def test_list_names_every_job(capsys):
    main(["list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "customer_report" in listed and "feed_warehouse" not in listed


def test_run_writes_the_result(spark, sf001, scratch):
    out = f"{scratch}/total_sales"
    main(["run", "total_sales", "--feeds", sf001, "--output", out])
    written = spark.read.parquet(out).collect()
    assert len(written) == 1 and written[0].total_sales > 0
