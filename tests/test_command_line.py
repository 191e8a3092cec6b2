import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripwell import LoadRequest, ingest
from tripwell.__main__ import main
from tripwell.jobs.registry import JOBS


def test_history_and_resume_print_same_report_as_ingest(
    spark, tmp_path, dataset, capsys
):
    pq.write_table(
        pa.table({"SR_Flag": [1, 2, 3]}), tmp_path / "fhv_tripdata_2023-01.parquet"
    )
    target_args = ["--root", str(tmp_path / "lake"), "--dataset", dataset]
    period_args = ["--start", "2023-01", "--end", "2023-02"]
    main(
        [
            "ingest",
            "fhv",
            f"--source={tmp_path}",
            "--pipeline-name=nightly",
            *period_args,
            *target_args,
        ]
    )
    assert spark.sql(f"SELECT sum(sr_flag) FROM {dataset}.fhv").first()[0] == 6
    report = capsys.readouterr().out
    assert "nightly" in report
    for command in ("history", "resume"):
        main([command, *target_args])
        assert capsys.readouterr().out == report


def test_interrupted_load_can_be_abandoned_only_once(publisher, folders, capsys):
    def interrupt_load(report):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        ingest(
            publisher.source,
            folders,
            LoadRequest("2023-01", "2023-01"),
            after_table=interrupt_load,
        )
    command = [
        "abandon",
        "--root",
        folders.root.uri,
        "--dataset",
        "tiny",
        "--reason",
        "obsolete",
    ]
    main(command)
    with pytest.raises(SystemExit, match="1"):
        main(command)
    assert "no stopped load" in capsys.readouterr().err


def test_invalid_request_exits_with_error_message(spark, tmp_path, capsys):
    path_args = ["--source", str(tmp_path), "--root", str(tmp_path)]
    with pytest.raises(SystemExit, match="1"):
        main(["ingest", "blue", "--start", "2023-01", *path_args])
    assert "unknown category 'blue'" in capsys.readouterr().err


def test_lists_and_runs_jobs(spark, odd_archive, tmp_path, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    output_path = str(tmp_path / "availability")
    main(
        [
            "run",
            "file_availability",
            "--archive",
            str(odd_archive),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 136
