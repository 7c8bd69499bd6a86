"""Command line for scheduled runs, e.g. with spark-submit.

    spark-submit shelfwise/cli.py recall-run --shop /data/shop --warehouse /wh --checkpoints /ckpt
    spark-submit shelfwise/cli.py hot-recall --jdbc-url jdbc:mysql://db/shop --user u --password-env DB_PW --warehouse /wh
    spark-submit shelfwise/cli.py ingest-logs --source /landing/logs --table /wh/parsed_log --checkpoints /ckpt/ingest

The shop is read from a Parquet snapshot folder (``--shop``) or from the shop
database (``--jdbc-url`` with ``--user`` and a password taken from the
environment variable named by ``--password-env``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession

from shelfwise.plans import recall, schedule
from shelfwise.sources.shop import JdbcShop, ParquetShop, Shop
from shelfwise.streaming import ingest, scores


def _login(args: argparse.Namespace) -> dict[str, str]:
    props = {"user": args.user or "", "password": os.environ.get(args.password_env or "", "")}
    return props | ({"driver": args.driver} if args.driver else {})


def _shop(spark: SparkSession, args: argparse.Namespace) -> Shop:
    if args.shop:
        return ParquetShop(spark, args.shop)
    return JdbcShop(spark, args.jdbc_url, _login(args), num_partitions=args.jdbc_partitions, log_path=args.log_path)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfwise", description="Product recall jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)

    def shop_args(p):
        src = p.add_mutually_exclusive_group(required=True)
        src.add_argument("--shop", help="folder with the shop tables as <name>.parquet")
        src.add_argument("--jdbc-url", help="JDBC URL of the shop database")
        p.add_argument("--user")
        p.add_argument("--password-env", help="environment variable holding the database password")
        p.add_argument("--driver", help="JDBC driver class")
        p.add_argument("--jdbc-partitions", type=int, default=8)
        p.add_argument("--log-path", help="folder or glob of click-log files (with --jdbc-url)")
        p.add_argument("--warehouse", required=True)
        p.add_argument("--as-of", help="date on which ages are computed, as yyyy-mm-dd (default: today)")
        sizes = recall.DEFAULT_SIZES
        p.add_argument("--segment-partitions", type=int, default=sizes.segment_partitions, help="parts of the K-Means input")
        p.add_argument("--user-blocks", type=int, default=sizes.user_blocks, help="parts of the ALS user factors")
        p.add_argument("--item-blocks", type=int, default=sizes.item_blocks, help="parts of the ALS item factors")

    p = sub.add_parser("recall-run", help="checks, catalogue, then hot, segment and ALS recall")
    shop_args(p)
    p.add_argument("--checkpoints", required=True, help="shared folder for this run's checkpoints")
    p.add_argument("--rank-since", type=dt.date.fromisoformat, help="also rank the lists, learning from orders since this date")
    p = sub.add_parser("recommendation-run", help="recall-run with ranking; the final lists go to the shop database")
    shop_args(p)
    p.add_argument("--checkpoints", required=True, help="shared folder for this run's checkpoints")
    p.add_argument("--rank-since", type=dt.date.fromisoformat, required=True, help="learn from orders since this date")
    p.add_argument("--target-url", help="JDBC URL to deliver to (default: --jdbc-url)")
    p.add_argument("--target-table", default="recommendations")
    for name, text in (
        ("catalogue", "store the goods on sale as dwd_good"),
        ("hot-recall", "store the 100 best sellers for every customer as dwd_hotsell"),
        ("segment-recall", "store each K-Means segment's 30 most-ordered goods for its members as dwd_kMeans"),
        ("als-recall", "store each rated customer's 30 best ALS goods as dwd_ALS_Iter20"),
    ):
        shop_args(sub.add_parser(name, help=text))
    p = sub.add_parser("ingest-logs", help="append new click-log files to the parsed-log table")
    p.add_argument("--source", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoints", required=True)
    p = sub.add_parser("stream-scores", help="update running interaction scores from new log files")
    p.add_argument("--source", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--checkpoints", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "recommendation-run" and not (args.target_url or args.jdbc_url):
        parser.error("recommendation-run needs --target-url when the shop is read from a snapshot")
    spark = SparkSession.builder.appName(f"shelfwise {args.command}").getOrCreate()
    if args.command == "ingest-logs":
        ingest.ingest_log_files(spark, args.source, args.table, args.checkpoints)
        return 0
    if args.command == "stream-scores":
        scores.stream_scores(spark, args.source, args.store, args.checkpoints)
        return 0
    shop = _shop(spark, args)
    sizes = recall.FitSizes(args.segment_partitions, args.user_blocks, args.item_blocks)
    if args.command == "recall-run":
        counts = schedule.recall_run(
            shop, args.warehouse, args.checkpoints, as_of=args.as_of, sizes=sizes, rank_since=args.rank_since
        )
        counts.show(truncate=False)
    elif args.command == "recommendation-run":
        schedule.recommendation_run(
            shop, args.warehouse, args.checkpoints, args.rank_since, args.target_url or args.jdbc_url, _login(args),
            args.target_table, as_of=args.as_of, sizes=sizes,
        )
    elif args.command == "catalogue":
        recall.sellable_catalogue(shop, args.warehouse)
    elif args.command == "hot-recall":
        recall.hot_recall(shop, args.warehouse)
    elif args.command == "segment-recall":
        recall.segment_recall(
            shop, args.warehouse, recall.sellable_catalogue(shop, args.warehouse), as_of=args.as_of, sizes=sizes
        )
    elif args.command == "als-recall":
        recall.als_recall(shop, args.warehouse, recall.sellable_catalogue(shop, args.warehouse), sizes=sizes)
    return 0


if __name__ == "__main__":
    sys.exit(main())
