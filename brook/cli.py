"""Command line: ``python -m brook <job> [paths...]``.

Every job takes its input, output and (for streams) checkpoint paths as
arguments.  Batch jobs read stored Parquet with declared schemas and write
Parquet or text; streaming jobs process everything available in their source
folder and stop, and resume from their checkpoint when run again.
"""

from __future__ import annotations

import argparse

from brook.session import build_session
from brook.tables import SCHEMAS


def _read(spark, path, name):
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _write(df, path):
    df.write.mode("overwrite").parquet(path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="brook")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name, *args, **flags):
        p = sub.add_parser(name)
        for a in args:
            p.add_argument(a)
        for f, default in flags.items():
            p.add_argument(f"--{f.replace('_', '-')}", default=default)
        return p

    job("running-avg", "input", "output")
    job("running-avg-stream", "source", "checkpoint", "output")
    job("sales-running-stream", "source", "checkpoint", "output")
    job("sales-count-triggers-stream", "source", "checkpoint", "output")
    job("sales-windows-stream", "source", "checkpoint", "output")
    job("fraud-alerts", "feed", "alarmed", "lost", "output", text=None)
    job("fraud-customer-report", "feed", "alarmed", "lost", "output")
    job("fraud-alerts-stream", "feed", "alarmed", "lost", "output", "checkpoint")
    job("velocity-stream", "feed", "checkpoint", "output")
    job("watch-lists-stream", "feed", "alarmed", "lost", "checkpoint", "output")
    job("ingest-transactions", "input", "valid", "quarantine")
    job("ingest-transactions-stream", "source", "checkpoint", "valid", "quarantine")
    job("prefix-line-count", "input", "output", prefix="N")
    job("word-count-stream", "source", "checkpoint", "output")
    job("line-count-stream", "source", "checkpoint", "output")
    job("join", "names", "places", "output", how="right", strategy="sort_merge")
    job("select-route", "input", "output")
    job("count-batch-sum-stream", "source", "checkpoint", "output")
    job("event-windows-stream", "source", "checkpoint", "output", late=None)
    job("edit-log-stream", "source", "checkpoint", "output")
    job("merge-sales", "batch", "table")
    job("upsert-list-stream", "source", "checkpoint", "table", list="alarmed_customers")
    args = parser.parse_args(argv)
    spark = build_session(args.master)

    if args.job == "running-avg":
        from brook.plans.sales import running_avg
        _write(running_avg(_read(spark, args.input, "profit_feed")), args.output)
    elif args.job == "running-avg-stream":
        from brook.streaming.sales import run_running_avg
        run_running_avg(spark, args.source, args.checkpoint, args.output)
    elif args.job == "fraud-alerts":
        from brook.plans.fraud import run_fraud_alerts
        run_fraud_alerts(spark, args.feed, args.alarmed, args.lost, args.output, args.text)
    elif args.job == "fraud-customer-report":
        from brook.plans.reports import run_fraud_customer_report
        run_fraud_customer_report(spark, args.feed, args.alarmed, args.lost, args.output)
    elif args.job == "fraud-alerts-stream":
        from brook.streaming.fraud import run_fraud_stream
        run_fraud_stream(spark, args.feed, args.alarmed, args.lost, args.output, args.checkpoint)
    elif args.job in ("sales-running-stream", "sales-count-triggers-stream", "sales-windows-stream"):
        from brook.streaming import sales
        run = {"sales-running-stream": sales.run_sales_running, "sales-windows-stream": sales.run_sales_windows,
               "sales-count-triggers-stream": sales.run_sales_count_triggers}[args.job]
        run(spark, args.source, args.checkpoint, args.output)
    elif args.job == "velocity-stream":
        from brook.streaming.fraud import run_velocity_stream
        run_velocity_stream(spark, args.feed, args.checkpoint, args.output)
    elif args.job == "watch-lists-stream":
        from brook.streaming.fraud import run_watch_lists
        run_watch_lists(spark, args.feed, args.alarmed, args.lost, args.checkpoint, args.output)
    elif args.job == "ingest-transactions":
        from brook.plans.transactions import land_transactions
        land_transactions(_read(spark, args.input, "txn_lines"), args.valid, args.quarantine)
    elif args.job == "ingest-transactions-stream":
        from brook.streaming.feeds import land_transactions_stream
        land_transactions_stream(spark, args.source, args.checkpoint, args.valid, args.quarantine)
    elif args.job == "prefix-line-count":
        from brook.plans.messages import prefix_line_count
        from brook.sources.sinks import write_delimited
        msgs = _read(spark, args.input, "message_log").dropDuplicates(["topic", "partition", "offset"])
        write_delimited(prefix_line_count(msgs, args.prefix), args.output)
    elif args.job == "word-count-stream":
        from brook.streaming.counting import run_word_count
        run_word_count(spark, args.source, args.checkpoint, args.output)
    elif args.job == "line-count-stream":
        from brook.streaming.counting import run_line_count
        run_line_count(spark, args.source, args.checkpoint, args.output)
    elif args.job == "join":
        from brook.plans.people import run_join
        run_join(spark, args.names, args.places, args.output, args.how, args.strategy)
    elif args.job == "select-route":
        from brook.operators.routing import write_routes
        from brook.plans.counters import route_even_odd
        write_routes(route_even_odd(_read(spark, args.input, "counter_feed").dropDuplicates(["seq"])), args.output)
    elif args.job == "count-batch-sum-stream":
        from brook.streaming.counters import run_count_batch_sum
        run_count_batch_sum(spark, args.source, args.checkpoint, args.output)
    elif args.job == "event-windows-stream":
        from brook.streaming.meters import run_event_windows
        run_event_windows(spark, args.source, args.checkpoint, args.output, args.late)
    elif args.job == "edit-log-stream":
        from brook.streaming.feeds import run_rolling_text
        run_rolling_text(spark, args.source, args.checkpoint, args.output)
    elif args.job == "upsert-list-stream":
        from brook.plans.lists import merge_alarm_listings, merge_lost_reports
        from brook.streaming.feeds import run_list_upserts
        merge = {"alarmed_customers": merge_alarm_listings, "lost_cards": merge_lost_reports}[args.list]
        run_list_upserts(spark, args.source, args.list, args.checkpoint, args.table, merge)
    elif args.job == "merge-sales":
        from brook.plans.lists import merge_sales
        merge_sales(spark, args.table, _read(spark, args.batch, "profit_feed"))


if __name__ == "__main__":
    main()
