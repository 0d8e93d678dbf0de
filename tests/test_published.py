import pytest

from touchline.plans import published


def test_the_latest_complete_run_is_read(spark, odd_dir):
    with pytest.raises(FileNotFoundError):
        published.latest_rows(spark, "final_scores", odd_dir + "/elsewhere")
    rows = published.final_scores(spark, odd_dir)
    assert published.final_scores(spark, odd_dir).inputFiles() != rows.inputFiles()
    latest = published.latest_rows(spark, "final_scores", odd_dir)
    assert latest.inputFiles() != rows.inputFiles() and latest.exceptAll(rows).isEmpty() and latest.count() == rows.count()
