"""Command line: run one job, e.g. with spark-submit.

    spark-submit --py-files starloom.zip -m starloom lake --songs s3a://b/song_data \
        --logs s3a://b/log_data --out s3a://b/star

Each job prints its result table (row counts or check results). The
``report`` command writes one listening report over the log as Parquet:

    spark-submit -m starloom report level-changes --logs s3a://b/log_data \
        --out s3a://b/reports/level_changes
"""

from __future__ import annotations

import argparse
import datetime
import sys

from pyspark.sql import SparkSession

from starloom import sinks
from starloom.jobs import music as music_jobs
from starloom.jobs import sessions as session_jobs
from starloom.jobs import travel as travel_jobs
from starloom.plans import batches, listening
from starloom.session import ensure_utc
from starloom.sources import read_log_events, read_song_records
from starloom.streaming import plays, upserts

# Reports over the activity log alone, by command-line name.
LOG_REPORTS = {
    "level-changes": listening.level_change_counts,
    "weekly-listeners": listening.weekly_listeners,
    "cohort-retention": listening.listener_cohort_retention,
    "session-activity": listening.session_activity,
    "late-log-rows": listening.late_log_rows,
    "log-file-counts": listening.log_file_counts,
    "daily-listeners": listening.approx_daily_listeners,
    "song-listeners": listening.approx_song_listeners,
    "top-played": listening.top_played_songs,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="starloom", description="Dimensional ETL jobs on Spark")
    sub = p.add_subparsers(dest="job", required=True)

    def music(name: str, help_: str) -> argparse.ArgumentParser:
        s = sub.add_parser(name, help=help_)
        s.add_argument("--songs", required=True, help="song records (JSON object per file) or landed Parquet")
        s.add_argument("--logs", required=True, help="activity log (JSON lines) or landed Parquet")
        s.add_argument("--out", required=True, help="output folder")
        s.add_argument("--format", default="json", choices=["json", "parquet"])
        return s

    music("lake", "partitioned Parquet star, lake rules")
    music("warehouse", "staged star, warehouse rules, co-located fact")
    music("keyed", "keyed tables loaded with insert-ignore and upsert rules")
    music("reload-check", "load twice and compare every table")
    hourly = music("hourly", "hourly hash-keyed refresh with a quality gate")
    hourly.add_argument("--append", action="store_true", help="skip the reset and append-dedupe dimensions")
    publish = sub.add_parser("publish", help="copy the lake star into a database over JDBC")
    publish.add_argument("--songs", required=True)
    publish.add_argument("--logs", required=True)
    publish.add_argument("--jdbc-url", required=True)
    publish.add_argument("--format", default="json", choices=["json", "parquet"])

    s = sub.add_parser("sessions", help="session lookup tables from event CSV files")
    s.add_argument("--events", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--format", default="csv", choices=["csv", "parquet"])

    t = sub.add_parser("travel", help="travel star from arrivals, labels and demographics")
    t.add_argument("--arrivals", required=True)
    t.add_argument("--labels", required=True)
    t.add_argument("--demographics", required=True)
    t.add_argument("--out", required=True)

    st = sub.add_parser("stage", help="stage one run date's log file")
    st.add_argument("--log-root", required=True)
    st.add_argument("--run-date", required=True, type=datetime.date.fromisoformat)
    st.add_argument("--out", required=True)

    inc = sub.add_parser("incremental", help="append plays of new log files to the hashed fact")
    inc.add_argument("--songs", required=True)
    inc.add_argument("--logs", required=True)
    inc.add_argument("--out", required=True)
    inc.add_argument("--checkpoint", help="defaults to <out>/_checkpoint, so reruns resume")
    inc.add_argument("--format", default="json", choices=["json", "parquet"])

    us = sub.add_parser("user-levels", help="stream log files into the keyed user table")
    us.add_argument("--logs", required=True)
    us.add_argument("--out", required=True)
    us.add_argument("--checkpoint", help="defaults to <out>/_checkpoint, so reruns resume")
    us.add_argument("--format", default="json", choices=["json", "parquet"])
    rep = sub.add_parser("report", help="write one listening report as Parquet")
    rep.add_argument("name", choices=[*LOG_REPORTS, "unmatched-plays"])
    rep.add_argument("--logs", required=True)
    rep.add_argument("--songs", help="song records; needed by unmatched-plays")
    rep.add_argument("--out", required=True, help="output folder, replaced")
    rep.add_argument("--format", default="json", choices=["json", "parquet"])
    return p


def _report(spark: SparkSession, args: argparse.Namespace):
    ensure_utc(spark)
    log = read_log_events(spark, args.logs, args.format)
    if args.name == "unmatched-plays":
        if not args.songs:
            raise SystemExit("unmatched-plays needs --songs")
        report = listening.unmatched_play_reasons(log, read_song_records(spark, args.songs, args.format))
    else:
        report = LOG_REPORTS[args.name](log)
    sinks.parquet_overwrite(report, args.out)
    return spark.read.parquet(args.out)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"starloom-{args.job}").getOrCreate()
    job = args.job
    if job == "lake":
        result = music_jobs.lake_star_job(spark, args.songs, args.logs, args.out, args.format)
    elif job == "warehouse":
        result = music_jobs.warehouse_star_job(spark, args.songs, args.logs, args.out, args.format)
    elif job == "keyed":
        result, _ = music_jobs.keyed_star_job(spark, args.songs, args.logs, args.out, args.format)
    elif job == "reload-check":
        result = music_jobs.reload_noop_check(spark, args.songs, args.logs, args.out, args.format)
    elif job == "hourly":
        result = music_jobs.scheduled_star_refresh(spark, args.songs, args.logs, args.out, args.format, args.append)
    elif job == "publish":
        result = music_jobs.publish_star_to_database(spark, args.songs, args.logs, args.jdbc_url, args.format)
    elif job == "sessions":
        result = session_jobs.session_tables_job(spark, args.events, args.out, args.format)
    elif job == "travel":
        result = travel_jobs.travel_star_job(spark, args.arrivals, args.labels, args.demographics, args.out)
    elif job == "stage":
        result = batches.stage_log_file(spark, args.log_root, args.run_date, args.out)
    elif job == "incremental":
        ckpt = args.checkpoint or f"{args.out}/_checkpoint"
        catalog = read_song_records(spark, args.songs, args.format)
        plays.incremental_play_load(spark, args.logs, catalog, args.out, ckpt, args.format)
        result = spark.read.parquet(args.out).groupBy().count()
    elif job == "report":
        result = _report(spark, args)
    else:
        ckpt = args.checkpoint or f"{args.out}/_checkpoint"
        result = upserts.streaming_user_levels(spark, args.logs, args.out, ckpt, args.format)
    result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
