"""The command line runs a one-off profile and an ingest."""

import os

import pytest

from quire.__main__ import main
from tests import pdfs


def test_profile_and_ingest_from_the_command_line(spark, workdir):
    land = os.path.join(workdir, "land")
    os.makedirs(land)
    # made-up files
    with open(os.path.join(land, "a.pdf"), "wb") as fh:
        fh.write(pdfs.flat(3))
    with open(os.path.join(land, "b.txt"), "wb") as fh:
        fh.write(b"not a pdf, made up")
    out = os.path.join(workdir, "out")
    assert main(["profile", "--source", land, "--output", out]) == 0
    rows = {r.path.rsplit("/", 1)[1]: r for r in spark.read.parquet(out).collect()}
    assert rows["a.pdf"].total_pages == 3 and rows["b.txt"].error == "Path is not a PDF file."
    args = ["ingest", "--table", "cli_" + os.path.basename(workdir).replace("-", "_"),
            "--table-path", os.path.join(workdir, "t"), "--checkpoint", os.path.join(workdir, "c"),
            "--source", land]
    assert main(args) == 0
    assert main(args) == 0
    assert spark.table(args[2]).count() == 2
    with pytest.raises(ValueError):
        main(args[:-2] + ["--source", land, "--mode", "Profile"])
