"""The command line finds every job and runs one."""

from __future__ import annotations

import pytest

from tallywind.__main__ import STREAMS, main


def test_run_writes_output(spark, data_root, scratch_dir):
    assert main(["run", "wordcount_ascii", f"{data_root}/sf0.001", "--output", f"{scratch_dir}/o"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/o").count() > 0


def test_stream_takes_job_parameters(spark, data_root, scratch_dir):
    topic = f"{data_root}/sf0.001/vote_messages.parquet"
    assert main(["stream", "vote_tally_per_window", "--topic", topic, "--output-path", f"{scratch_dir}/out",
                 "--checkpoint", f"{scratch_dir}/ck", "--window-size-minutes", "720.5", "--drain"]) == 0
    rows = spark.read.parquet(f"{scratch_dir}/out").collect()
    assert rows and {(r.window_end - r.window_start).total_seconds() for r in rows} == {720.5 * 60}


def test_every_stream_describes_its_options(capsys):
    for job in STREAMS:
        with pytest.raises(SystemExit) as ended:
            main(["stream", job.__name__, "--help"])
        assert ended.value.code == 0 and "--checkpoint" in capsys.readouterr().out
