"""Every job with expected-result SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shardflow.plans import record_jobs
from shardflow.plans.oracles import ORACLE_SQL
from shardflow.sources.tables import read_table
from tests.compare import assert_same, duck_connection

# Jobs that work day by day, which take their tables cut to a week.
DAILY_JOBS = {
    "append_landings": (record_jobs.append_landings, {"shard_records": "landed_at"}),
    "land_pull_rounds": (record_jobs.land_pull_rounds, {"pull_requests": None, "pull_pages": "called_at"}),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(DAILY_JOBS))
def test_daily_jobs_match_sql(spark, data_root, scratch, name, tables):
    job, reads = DAILY_JOBS[name]
    for table, time in reads.items():
        rows = read_table(spark, f"{data_root}/{tables}", table)
        if time:
            first = rows.agg(F.date_trunc("day", F.min(time))).first()[0]
            rows = rows.filter(F.col(time) < F.lit(first) + F.expr("interval 7 days"))
        rows.write.parquet(f"{scratch}/{table}.parquet")
    assert_same(job(spark, scratch), duck_connection(scratch), ORACLE_SQL[name])
