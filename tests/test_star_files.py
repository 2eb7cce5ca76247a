"""How the star schema's tables are laid out and what they are computed from."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from cratewise.operators import planning as pl
from cratewise.plans import jobs, refresh
from cratewise.plans.pipeline import write_by_date
from tests.demo_star import demo_star


def test_a_date_has_one_file_however_many_tasks_wrote_it(spark, scratch_dir):
    path = os.path.join(scratch_dir, "fact")
    write_by_date(spark.range(0, 600, 1, 8).select("id", (F.col("id") % 3).alias("DateKey")), "DateKey", path)
    assert len(glob.glob(os.path.join(path, "DateKey=*", "*.parquet"))) == 3
    assert spark.read.parquet(path).count() == 600


def test_the_star_is_built_from_the_written_staged_reports(spark, small_dir, scratch_dir, monkeypatch):
    seen = []
    write = jobs.write_star
    monkeypatch.setattr(jobs, "write_star", lambda reports, out: (seen.append(reports), write(reports, out)))
    jobs.build_star_schema(spark, small_dir, scratch_dir)
    for staged in (seen[0].sales.clean, seen[0].inbound.clean):
        assert all(scratch_dir in file for file in staged.inputFiles())


def test_a_refresh_searches_for_the_newest_lines_once(spark, small_dir, scratch_dir, monkeypatch):
    seen = []
    build = refresh.build_dimensions
    monkeypatch.setattr(refresh, "build_dimensions", lambda reports: (seen.append(reports), build(reports))[1])
    refresh.incremental_star_refresh(spark, small_dir, scratch_dir)
    for lines in (seen[0].sales.clean, seen[0].inbound.clean):
        assert all("/Lines/" in file for file in lines.inputFiles())


def test_demand_is_summed_before_it_is_shuffled(spark):
    lines = pl.alert_customers(demo_star(spark))
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan


def test_allocation_reads_the_demand_lines_once(spark):
    allocation = pl.tier_allocation(pl.alert_customers(demo_star(spark)))
    assert allocation._jdf.queryExecution().optimizedPlan().toString().count("avg(") == 1
