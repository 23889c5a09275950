"""The command-line runner lists the jobs and checks its arguments."""

import datetime as dt

import pytest

from storeledger import __main__ as cli
from storeledger import jobs


def test_every_job_is_listed():
    names = cli.job_names()
    assert "sales_summary" in names and "report_bundle" in names
    assert all(callable(getattr(jobs, n)) for n in names)
    assert "default_tax_id" not in names


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "/nowhere"])


def test_a_day_is_a_period_of_one_day():
    def settings(*words):
        return cli.request_settings(cli.argument_parser().parse_args(["sales_summary", "/data", *words]))

    today = dt.date.today().isoformat()
    assert settings("--day", "2024-02-29") == {jobs.START_SETTING: "2024-02-29", jobs.END_SETTING: "2024-02-29"}
    assert settings("--day") == {jobs.START_SETTING: today, jobs.END_SETTING: today}
    assert settings("--tax-id", "", "--start", "2024-01-01") == {jobs.TAX_ID_SETTING: "", jobs.START_SETTING: "2024-01-01"}
    with pytest.raises(SystemExit):
        cli.main(["sales_summary", "/data", "--day", "--end", "2024-01-01"])
