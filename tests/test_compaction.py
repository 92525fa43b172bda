"""Compacted logs serve every job as the full ones do, also after further loads."""

from syncweave import schemas
from syncweave.operators import snapshot
from syncweave.plans import snapshots
from syncweave.plans.compaction import StagingLog
from tests.util import assert_same, collect

CURRENT = {"deal_log": snapshots.current_deals, "lead_log": snapshots.current_leads, "stage_log": snapshots.current_stage_history}


def views(log, table):
    yield CURRENT[table.log_table](log)
    yield log.groupBy("project_id").agg({table.delta_column: "max"})
    if table is schemas.FACT_DEALS:
        yield snapshot.latest_versions_independent_max(log, ["id"], snapshots.DEAL_OUT)


def test_jobs_see_no_difference(spark, root, tmp_path):
    for table in schemas.DELTA_TABLES:
        full = spark.read.schema(schemas.schema(table.log_table)).parquet(f"{root}/{table.log_table}.parquet")
        log = StagingLog(f"{tmp_path}/{table.log_table}", full.schema, f"{root}/{table.log_table}.parquet")
        log.compact(spark, table.delta_column)
        compacted = collect(log.read(spark))
        assert max(compacted.values()) == 1 and not compacted - collect(full)
        log.compact(spark, table.delta_column)
        assert collect(log.read(spark)) == compacted

        load = full.sample(0.2, seed=1).selectExpr("* except (insert_date)", "insert_date + interval 400 days as insert_date")
        for _ in range(2):  # a repeated load replaces itself
            log.append(load, "next")
        for compact, plain in zip(views(log.read(spark), table), views(full.unionByName(load), table)):
            assert_same(collect(compact), collect(plain))


def test_stopped_compaction_leaves_the_log(spark, root, tmp_path, monkeypatch):
    stored, schema = f"{root}/deal_log.parquet", schemas.schema("deal_log")
    log = StagingLog(str(tmp_path), schema, stored)
    before = collect(log.read(spark))
    with monkeypatch.context() as patched:  # stops before the new log is named
        patched.setattr(type(spark), "range", lambda *_: 1 / 0)
        try:
            log.compact(spark, "date_modify")
        except ZeroDivisionError:
            pass
    assert collect(log.read(spark)) == before
    log.compact(spark, "date_modify")
    assert sum(collect(log.read(spark)).values()) < sum(before.values())
