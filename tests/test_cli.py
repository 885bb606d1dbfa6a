"""The command-line jobs, run in-process on the smallest tables."""

from __future__ import annotations

import os
import shutil

from cartflow.__main__ import main
from cartflow.session import new_run_dir


def test_jobs_chain_from_topic_to_views(spark, data_dir):
    run = new_run_dir(spark, "cli").replace("file:", "")
    records = f"{run}/records"
    os.makedirs(records)
    shutil.copy(f"{data_dir}/sf0.001/event_messages.parquet", records)

    seed = f"{data_dir}/sf0.001/seed_events.parquet"
    assert main(["publish", "--seed", seed, "--format", "parquet",
                 "--out", f"{run}/messages"]) == 0
    assert spark.read.text(f"{run}/messages").count() == spark.read.parquet(seed).count()

    assert main(["archive", "--records", records, "--archive", f"{run}/archive",
                 "--quarantine", f"{run}/quarantine", "--checkpoints", f"{run}/ck",
                 "--once"]) == 0
    archived = spark.read.parquet(f"{run}/archive")
    assert archived.count() == archived.select("visitor_id", "event_ts").distinct().count() > 0

    assert main(["batch-views", "--archive", f"{run}/archive", "--views", f"{run}/views",
                 "--database", "cli_views"]) == 0
    assert spark.table("cli_views.top_items").count() > 0
    assert spark.table("cli_views.funnel").count() == 1

    assert main(["compact", "--archive", f"{run}/archive", "--table", "cli_archive",
                 "--rewrite-root", f"{run}/compacted"]) == 0
    assert spark.table("cli_archive").count() == archived.count()

    assert main(["backfill-rate", "--archive", f"{run}/archive", "--views", f"{run}/views",
                 "--database", "cli_views", "--checkpoint", f"{run}/ck-backfill"]) == 0
    assert spark.table("cli_views.event_rate").count() > 0

    assert main(["live-views", "--records", records, "--views", f"{run}/live",
                 "--database", "cli_live", "--checkpoints", f"{run}/ck-live", "--once"]) == 0
    assert main(["compact-view", "--views", f"{run}/live", "--database", "cli_live"]) == 0
    assert spark.table("cli_live.event_rate").count() > 0


def test_report_command_writes_a_result(spark, data_dir):
    out = f"{new_run_dir(spark, 'cli_report')}/top_items"
    assert main(["report", "--name", "top_items", "--tables", f"{data_dir}/sf0.001",
                 "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
