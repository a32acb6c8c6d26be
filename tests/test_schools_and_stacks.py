"""Delays per school, and latencies of two stacks, on hand-computed rows."""

from datetime import date

from tardy.plans import logs, schools


def table(spark, data_dir, folder, name, rows):
    """Write rows (dicts; columns left out are null) with the schema of the stored table."""
    schema = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").schema
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_school_delays(spark, data_dir, tmp_path):
    # reports made up for the test
    def report(served, time, delay):
        return {"school_year": "2015-2016", "report_id": "1", "schools_served": served, "occurred_on": time, "delay_text": delay}

    folder = table(spark, data_dir, tmp_path, "bus_reports", [
        report("A1;B2;A1", "2015-09-03T07:15:00.000", "10"),
        report("B2", "2015-09-30T23:59:59.000", "25"),
        report(";B2;", "2015-10-01T00:00:00.000", "0"),
        report(" B2", "2015-10-01T00:00:00.000", "5"),
        report(None, "2015-09-03T07:15:00.000", "10"),
        report("", "2015-09-03T07:15:00.000", "10"),
        report("A1", "no time", "10"),
        report("A1", "2015-09-03T07:15:00.000", "301"),
    ])
    found = schools.school_delays_month(spark, folder)
    assert {tuple(r) for r in found.collect()} == {
        (date(2015, 9, 1), "A1", 1, 10, 10),
        (date(2015, 9, 1), "B2", 2, 35, 25),
        (date(2015, 10, 1), "B2", 1, 0, 0),
        (date(2015, 10, 1), " B2", 1, 5, 5),
    }


def test_stack_latency(spark, data_dir, tmp_path):
    # log lines made up for the test
    def lines(path, *texts):
        return [{"source_file": path, "line_no": i, "line": x} for i, x in enumerate(texts, 1)]

    folder = table(spark, data_dir, tmp_path, "result_logs", [
        *lines("results/r1/alpha/query1/dayResult.txt", "2015-09-01; x; 9000000000", "2015-09-01; x; 1000000000", "2015-09-02; x; 4000000000"),
        *lines("results/r1/beta/query1/dayResult.txt", "2015-09-01; x; 2000000000", "2015-09-02; x; 4000000000", "2015-09-03; x; 1"),
        *lines("results/r2/alpha/query1/dayResult.txt", "2015-09-01; x; 7000000000", "2015-09-02; x; none"),
        *lines("results/r2/beta/query1/dayResult.txt", "2015-09-01; x; 3000000000", "2015-09-02; x; 1"),
        *lines("results/r2/beta/query1/weekResult.txt", "2015-09-03; x; 1"),
        *lines("notes/dayResult.txt", "2015-09-01; x; 1"),
    ])
    found = logs.compare_stack_latency(spark, folder)
    assert [tuple(r) for r in found.collect()] == [("query1", "day", "alpha", "beta", 3, 4.0, 3.0, 1, 1)]
