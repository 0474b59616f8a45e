"""Tests for reading and settling CSV files. The files are synthetic, and some are intentionally malformed."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse import cli
from tallyhouse.jobs import csv_settlement, publishing
from tallyhouse.plans import common
from tallyhouse.sources.tables import SnapshotTable
from tests.logs import START, make_df

HEADER = "type,client,tx,amount\n"
ACCOUNT_HEADER = "client,available,held,total,locked"
CASH_OUT_CSV = HEADER + "deposit,3,10,80\nwithdraw,3,11,80\ndispute,3,10,\n"
CHARGEBACK_CSV = (
    HEADER
    + "deposit,3,10,80\ndeposit,3,11,12.5\nwithdrawal,3,12,2\ndispute,3,10,\nchargeback,3,10,\n"
)


def make_partner_files(spark, *contents):
    files = [
        {"file_id": file_id, "landed_at": START, "content": text}
        for file_id, text in enumerate(contents)
    ]
    return make_df(spark, files, "partner_files")


def read_export(output_dir):
    """Return the parent directory name and the lines of each exported CSV file."""
    return sorted(
        (file.parent.name, file.read_text().splitlines())
        for file in Path(output_dir, "accounts").rglob("*.csv")
    )


@pytest.mark.parametrize(
    "content, options, line",
    [
        (CASH_OUT_CSV, "--strict", "3,0.0000,80.0000,80.0000,false"),
        (CASH_OUT_CSV, "--hold none", "3,-80.0000,80.0000,0.0000,false"),
        (CHARGEBACK_CSV, "--hold end_of_input", "3,12.5000,0.0000,12.5000,true"),
        (
            CHARGEBACK_CSV,
            "--hold none --alias withdrawal withdraw",
            "3,10.5000,0.0000,10.5000,true",
        ),
        (
            HEADER + "deposit,65535,1,1\ndeposit,65536,1,1",
            "--narrow-ids",
            "65535,1.0000,0.0000,1.0000,false",
        ),
    ],
    ids=["held", "not held", "charged back", "alias", "narrow ids"],
)
def test_cli_settles_single_file(spark, tmp_path, content, options, line):
    (tmp_path / "my file.csv").write_text(content)
    cli.main(
        [
            "settle",
            str(tmp_path / "my file.csv"),
            str(tmp_path / "out"),
            *options.split(),
        ]
    )
    assert [
        lines for _, lines in read_export(tmp_path / "out") if lines != [ACCOUNT_HEADER]
    ] == [[ACCOUNT_HEADER, line]]


def test_cli_lists_and_runs_queries(spark, tiny_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "account_balances: Replay" in capsys.readouterr().out
    cli.main(["run", "validate_feed_headers", tiny_dir, str(tmp_path)])
    validation_df = SnapshotTable(spark, f"{tmp_path}/validate_feed_headers").read()
    assert validation_df.count() == common.read_partner_files(spark, tiny_dir).count()


def test_export_overwrites_previous_output_only_on_success(spark, tmp_path):
    def read_totals():
        return [
            row.total
            for row in spark.read.csv(f"{tmp_path}/out/accounts", header=True).collect()
        ]

    for content in CASH_OUT_CSV, CHARGEBACK_CSV:
        (tmp_path / "in.csv").write_text(content)
        accounts = csv_settlement.settle_folder(
            spark, f"{tmp_path}/in.csv", f"{tmp_path}/out"
        )
    assert read_totals() == ["12.5000"]
    failing_df = accounts.withColumn("locked", F.expr("boolean(raise_error('lost'))"))
    with pytest.raises(PySparkException, match="lost"):
        publishing.export_accounts(failing_df, f"{tmp_path}/out")
    assert read_totals() == ["12.5000"]
    assert len(list((tmp_path / "out/accounts.superseded").glob("*/_SUCCESS"))) == 1
