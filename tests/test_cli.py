import pytest

from shelfmart.cli import main
from tests.comparing import to_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert "Rank the n authors with the highest revenue." in capsys.readouterr().out


def test_run_writes_parquet_output(spark, tidy_source, target):
    options = ["--source", tidy_source, "--as-of", "2024-02-05", "--output", target]
    main(["run", "future_status_events", *options])
    assert to_sorted_rows(spark.read.parquet(target), "history_id") == [(3,)]


def test_invalid_arguments_exit_with_error_message(tidy_source, target):
    with pytest.raises(SystemExit, match="unknown measure 'profit'"):
        main(["query", "--source", tidy_source, "--measures", "sales.profit"])
    with pytest.raises(SystemExit, match="no mart"):
        main(["query", "--mart", target, "--measures", "sales.revenue"])
    with pytest.raises(SystemExit, match="takes no target_dir"):
        main(["run", "funnel_integrity", "--source", tidy_source, "--target", target])
