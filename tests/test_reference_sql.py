"""Every job with a plain relational statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest
from comparison import assert_same_rows
from datadirs import data_root

from ledgerlens.plans import jobs
from ledgerlens.plans.models import BankModels
from ledgerlens.plans.reference_sql import MODELS, reference_statements

STATEMENTS = reference_statements()
ORDERED = {"retention_trend", "monthly_volume"}


def _folders():
    root = data_root()
    names = ["sf0.001", "odd"]
    return [f"{root}/{n}" for n in names if os.path.isdir(f"{root}/{n}")]


@pytest.fixture(scope="module")
def model_views(spark, tmp_path_factory):
    """For each folder, its models written out for DuckDB; hand-worked tests check the models themselves."""
    written = {}

    def views(folder):
        if folder not in written:
            bank = BankModels.from_dir(spark, folder)
            written[folder] = {name: str(tmp_path_factory.mktemp("models") / name) for name in MODELS}
            for name, path in written[folder].items():
                getattr(bank, name).write.parquet(path)
        return written[folder]

    return views


@pytest.mark.parametrize("folder", _folders(), ids=lambda f: f.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference(spark, model_views, folder, name):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, folder), folder, STATEMENTS[name], ordered=name in ORDERED, views=model_views(folder))
