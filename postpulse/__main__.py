"""Command-line jobs, for ``spark-submit`` or ``python -m postpulse``.

    ingest  RAW_ROOT CLEAN_OUT [--rejects PATH] [--partition-by COLS]
                                                    archives -> clean posts (+ quarantine)
    ingest-json RAW_ROOT CLEAN_OUT REJECTS          JSON archives -> clean posts and quarantine
    reports CLEAN_PATH OUT [--rules PATH]           clean posts -> four trend report tables
    train   CLEAN_PATH OUT [--rules PATH] [--fraction F] [--seed S] [--idf]
                                                    clean posts -> model, held-out predictions, metrics
    evaluate PREDICTIONS_PATH                       predictions -> accuracy and weighted scores
    audit   RAW_ROOT CLEAN_ROOT                     storage sizes and the share saved

Without ``--rules`` the built-in keyword rules are used. Stored tables and
models go under the session's ``spark.checkpoint.dir`` where a job needs
scratch space.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _rules(spark: SparkSession, path: str | None):
    from postpulse.functions.rules import default_rules

    return spark.read.parquet(path) if path else default_rules(spark)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postpulse", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("raw_root")
    p.add_argument("clean_out")
    p.add_argument("--rejects")
    p.add_argument("--partition-by", default="", help="comma-separated columns, e.g. lang")
    p = sub.add_parser("ingest-json")
    p.add_argument("raw_root")
    p.add_argument("clean_out")
    p.add_argument("rejects")
    p = sub.add_parser("reports")
    p.add_argument("clean_path")
    p.add_argument("out")
    p.add_argument("--rules")
    p = sub.add_parser("train")
    p.add_argument("clean_path")
    p.add_argument("out")
    p.add_argument("--rules")
    p.add_argument("--fraction", type=float, default=0.005)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--idf", action="store_true", help="weight term counts by inverse document frequency")
    p = sub.add_parser("evaluate")
    p.add_argument("predictions")
    p = sub.add_parser("audit")
    p.add_argument("raw_root")
    p.add_argument("clean_root")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"postpulse-{args.job}").getOrCreate()
    if args.job == "ingest":
        from postpulse.plans.ingest import run_ingest
        from postpulse.sources.raw import read_raw_posts

        parts = [c for c in args.partition_by.split(",") if c]
        raw = read_raw_posts(spark, args.raw_root, with_line_numbers=bool(args.rejects))
        run_ingest(spark, raw, args.clean_out, parts, args.rejects).show()
    elif args.job == "ingest-json":
        from postpulse.plans.json_posts import run_json_ingest
        from postpulse.sources.json_posts import read_json_lines

        run_json_ingest(read_json_lines(spark, args.raw_root), args.clean_out, args.rejects).groupBy("reason").count().show()
    elif args.job == "reports":
        from postpulse.plans.labels import annotate
        from postpulse.plans.trends import write_trend_reports

        posts = annotate(spark.read.parquet(args.clean_path), _rules(spark, args.rules))
        write_trend_reports(spark, posts, args.out).show(truncate=False)
    elif args.job == "train":
        from postpulse.operators.ingest import drop_null_text
        from postpulse.plans.labels import annotate
        from postpulse.plans.model import train_and_store

        posts = annotate(drop_null_text(spark.read.parquet(args.clean_path)), _rules(spark, args.rules))
        rows = posts.select("tweet_id", "text_clean", "sentiment")
        train_and_store(spark, rows, args.out, args.fraction, args.seed, keys=None, idf=args.idf)
        spark.read.parquet(f"{args.out}/metrics").show()
    elif args.job == "evaluate":
        from postpulse.operators import metrics

        pred = metrics.require_columns(spark.read.parquet(args.predictions), ("label", "prediction"))
        metrics.evaluation_summary(pred).show()
        metrics.per_class_metrics(pred).show()
        metrics.confusion_matrix(pred).orderBy("label", "prediction").show()
    elif args.job == "audit":
        from postpulse.plans.storage import audit_paths

        audit_paths(spark, args.raw_root, args.clean_root).show(vertical=True)
    spark.stop()


if __name__ == "__main__":
    main()
