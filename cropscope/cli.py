"""Command-line runner for the batch and streaming jobs.

Examples::

    python -m cropscope.cli prepare --raw /data/crop_reports.parquet \\
        --calendar /data/season_months.parquet --out /warehouse/crops
    python -m cropscope.cli report --prepared /warehouse/crops/prepared --out /warehouse/report
    python -m cropscope.cli train --prepared /warehouse/crops/prepared \\
        --raw /data/crop_reports.parquet --out /warehouse/model
    python -m cropscope.cli recommend --requests /data/crop_requests.parquet \\
        --prepared /warehouse/crops/prepared --raw /data/crop_reports.parquet --out /warehouse/advice
    python -m cropscope.cli stream-clean --landing /landing/reports --out /warehouse/clean_stream \\
        --checkpoint /checkpoints/clean

The session comes from ``spark-submit`` (or a local one with ``--master``);
``spark.checkpoint.dir`` must name shared storage on a cluster.
"""

from __future__ import annotations

import argparse

from cropscope.functions.calendar import DEFAULT_CALENDAR
from cropscope.plans import jobs
from cropscope.session import build_session
from cropscope.sources.readers import read_calendar, read_reports


def _calendar(spark, path):
    return read_calendar(spark, path) if path else DEFAULT_CALENDAR


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cropscope")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    sub = parser.add_subparsers(dest="job", required=True)

    prep = sub.add_parser("prepare", help="clean, enrich and encode raw reports")
    prep.add_argument("--raw", required=True)
    prep.add_argument("--calendar")
    prep.add_argument("--out", required=True)
    prep.add_argument("--single-csv", action="store_true", help="write the CSV copy as one file")

    rep = sub.add_parser("report", help="render the insights report")
    rep.add_argument("--prepared", required=True)
    rep.add_argument("--raw", help="raw reports to start from when no prepared table exists")
    rep.add_argument("--out", required=True)

    train = sub.add_parser("train", help="fit and store the yield model")
    train.add_argument("--prepared", required=True)
    train.add_argument("--raw", required=True)
    train.add_argument("--calendar")
    train.add_argument("--out", required=True)

    rec = sub.add_parser("recommend", help="answer a table of crop requests")
    rec.add_argument("--requests", required=True)
    rec.add_argument("--prepared", required=True)
    rec.add_argument("--raw", required=True)
    rec.add_argument("--calendar")
    rec.add_argument("--out", required=True)

    stream = sub.add_parser("stream-clean", help="clean report files as they land")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument("--available-now", action="store_true", help="process what has landed, then stop")

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "prepare":
        jobs.prepare_job(
            spark, read_reports(spark, args.raw), args.out, _calendar(spark, args.calendar), args.single_csv
        )
    elif args.job == "report":
        rows = jobs.load_or_prepare(spark, args.prepared, args.raw) if args.raw else spark.read.parquet(args.prepared)
        jobs.report_job(rows, args.out)
    elif args.job == "train":
        jobs.train_from_storage(spark, args.prepared, args.raw, args.out, _calendar(spark, args.calendar))
    elif args.job == "recommend":
        history = jobs.stored_or_history(spark, args.prepared, args.raw, _calendar(spark, args.calendar))
        jobs.recommend_job(spark, args.requests, history, args.out)
    elif args.job == "stream-clean":
        from cropscope.streaming import clean_reports_stream

        query = clean_reports_stream(
            spark, args.landing, args.out, args.checkpoint, args.files_per_batch, args.available_now
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
