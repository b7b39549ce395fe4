"""Command line for the sync jobs, for ``spark-submit`` or ``python -m docfold``.

    python -m docfold sync --catalog s3a://b/catalog --store s3a://b/index --seed s3a://b/old_index
    python -m docfold reconcile --catalog ... --store ... --deletes s3a://b/deletes/2021-06-30
    python -m docfold rebuild --catalog ... --store ...
    python -m docfold snapshot --jdbc database.json --out s3a://b/copies
    python -m docfold export --catalog ... --out s3a://b/bulk/2021-06-30
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from docfold.catalog import Catalog
from docfold.operators import bulk
from docfold.operators import documents as docs
from docfold.plans.snapshot import take_snapshot
from docfold.plans.sync import MOVIES, rebuild_index, reconcile, sync_incremental
from docfold.session import build_session
from docfold.sinks.ndjson import write_ndjson
from docfold.sinks.store import IndexStore
from docfold.sources.schemas import INDEX_DOCUMENT, SYNC_STATE


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docfold", description="Keep film search documents in step with the catalog.")
    jobs = parser.add_subparsers(dest="job", required=True)

    def common(p: argparse.ArgumentParser, store: bool = True) -> None:
        source = p.add_mutually_exclusive_group(required=True)
        source.add_argument("--catalog", help="folder holding <table>.parquet for the five source tables")
        source.add_argument("--jdbc", help="JSON file with url, properties (user, password, driver) and optional bounds, num_partitions")
        if store:
            p.add_argument("--store", required=True, help="folder of the versioned index tables")
            p.add_argument("--seed", help="existing film index to start from before the first commit")

    sync = jobs.add_parser("sync", help="rebuild and upsert the films changed since the committed marks")
    common(sync)
    sync.add_argument("--mark", help="start from this instant (UTC) instead of the committed marks")
    sync.add_argument("--lookback-minutes", type=float, default=0.0, help="re-read this much before the mark")
    sync.add_argument("--state-log", help="saved state log of an earlier sync job, used before the first commit")
    sync.add_argument("--no-lookups", action="store_true", help="do not rewrite the genre and person indexes")
    sync.add_argument("--track-links", action="store_true", help="also rebuild films whose links were added or removed")

    rebuild = jobs.add_parser("rebuild", help="rebuild and upsert every film's document")
    common(rebuild)

    merge = jobs.add_parser("compact", help="merge the documents written since the last full version into a new one")
    common(merge)

    rec = jobs.add_parser("reconcile", help="remove documents whose film is gone")
    common(rec)
    rec.add_argument("--deletes", help="folder for the NDJSON delete actions")
    rec.add_argument("--index-name", default="movie_test")
    rec.add_argument("--allow-empty-source", action="store_true", help="empty the index if the source is empty")

    snapshot = jobs.add_parser("snapshot", help="copy the source tables under the date of the copy")
    common(snapshot, store=False)
    snapshot.add_argument("--out", required=True, help="folder of all copies")
    snapshot.add_argument("--date", type=dt.date.fromisoformat, default=dt.date.today(), help="date of the copy, today by default")

    export = jobs.add_parser("export", help="write every film document as bulk NDJSON files")
    common(export, store=False)
    export.add_argument("--out", required=True)
    export.add_argument("--index-name", default="movie_test")
    export.add_argument("--max-actions-per-file", type=int, default=10_000)
    return parser


def _catalog(spark: SparkSession, args: argparse.Namespace) -> Catalog:
    """The source tables; connection settings come from a file, so that none appear in a process list."""
    if args.catalog:
        return Catalog.read(spark, args.catalog)
    with open(args.jdbc, encoding="utf-8") as file:
        return Catalog.from_jdbc(spark, **json.load(file))


def main(argv: list[str] | None = None) -> str:
    """Run one job; return a one-line summary (also printed)."""
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"docfold-{args.job}")
    catalog = _catalog(spark, args)
    if args.job == "export":
        index_docs = docs.to_index_form(docs.build_documents(catalog))
        write_ndjson(bulk.upsert_actions(index_docs, args.index_name), args.out, args.max_actions_per_file)
        summary = f"exported to {args.out}"
    elif args.job == "snapshot":
        take_snapshot(spark, catalog, args.out, args.date)
        summary = f"copied the source tables to {args.out} for {args.date}"
    else:
        store = IndexStore(spark, args.store, seeds={MOVIES: args.seed} if args.seed else None)
        if args.job == "sync":
            state_log = spark.read.schema(SYNC_STATE).parquet(args.state_log) if args.state_log else None
            seq = sync_incremental(
                store,
                catalog,
                mark=dt.datetime.fromisoformat(args.mark) if args.mark else None,
                lookback=dt.timedelta(minutes=args.lookback_minutes),
                refresh_lookups=not args.no_lookups,
                state_log=state_log,
                track_links=args.track_links,
            )
        elif args.job == "rebuild":
            seq = rebuild_index(store, catalog)
        elif args.job == "compact":
            seq = store.compact(MOVIES, INDEX_DOCUMENT)
        else:
            seq = reconcile(
                store,
                catalog,
                actions_path=args.deletes,
                index_name=args.index_name,
                allow_empty_source=args.allow_empty_source,
            )
        summary = f"{args.job}: commit {seq} in {args.store}"
    print(summary)
    return summary
