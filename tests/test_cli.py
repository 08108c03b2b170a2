import pytest

from orderflow.__main__ import find_job, main


def test_find_job():
    assert find_job("full_refresh") is not None
    assert find_job("customer_rfm_scores") is not None
    assert find_job("uk_stream_ingest") is not None
    assert find_job("no_such_job") is None
    assert find_job("stream_paths") is None


def test_main_writes_a_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "recon")
    assert main(["uk_load_reconciliation", sf0001, "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row["INPUT_LINES"] == row["LANDED_ROWS"] + row["REJECTED_LINES"]
    with pytest.raises(SystemExit):
        main(["no_such_job", sf0001])
