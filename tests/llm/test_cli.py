from __future__ import annotations

import pytest

from changelake.llm import cli
from tests.llm.support import pages
from tests.support.compare import collect_sorted_values


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(capsys.readouterr().out.split()) >= {job.__name__ for job in cli.JOBS}


def test_accepts_job_specific_options_and_writes_output(spark, tmp_path):
    pages(spark, [(1, "u", "text")]).write.parquet(str(tmp_path / "pages.parquet"))
    options = [
        f"--data={tmp_path}",
        f"--output={tmp_path}/index",
        f"--archive-dir={tmp_path}/archives",
    ]
    cli.main(["warc_round_trip", *options], spark)
    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/index"), "page_id", "payload_bytes"
    ) == [(1, 4)]
    assert list((tmp_path / "archives").glob("*.warc.gz"))
