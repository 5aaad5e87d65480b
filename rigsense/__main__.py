"""Command line: run one job over a lake root and print or save its rows.

    python -m rigsense list
    python -m rigsense run equipment_features /data/lake [--out /data/out] [--show 20]
    python -m rigsense run anomaly_episodes /data/lake --features /wh/curated/equipment_features/v=00000001
    python -m rigsense explain equipment_features /data/lake
    python -m rigsense refresh --logs /lake/logs --vibration /lake/vibration --warehouse /wh
"""

from __future__ import annotations

import argparse
import sys
from inspect import signature

from rigsense.plans.catalog import JOBS
from rigsense.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rigsense")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    for name in ("run", "explain"):
        p = sub.add_parser(name)
        p.add_argument("job", choices=sorted(JOBS))
        p.add_argument("root", help="folder holding the lake tables")
        p.add_argument("--features", default=None,
                       help="stored feature table (Parquet) to report from, instead of the raw feeds")
        p.add_argument("--master", default=None)
        p.add_argument("--out", default=None, help="write the result as Parquet here")
        p.add_argument("--show", type=int, default=20)
        p.add_argument("--checkpoint-dir", default=None,
                       help="shared work folder, when the cluster names none")
    r = sub.add_parser("refresh", help="daily refresh from the raw landing folders")
    r.add_argument("--logs", required=True, help="root of the JSON Lines log folders")
    r.add_argument("--vibration", required=True, help="root of the CSV vibration folders")
    r.add_argument("--warehouse", required=True, help="warehouse folder (curated, staging, target)")
    r.add_argument("--seed-target", default=None,
                   help="Parquet feature table to start the target from, if it has no version")
    r.add_argument("--master", default=None)
    r.add_argument("--checkpoint-dir", default=None,
                   help="shared work folder, when the cluster names none")
    args = parser.parse_args(argv)
    if args.command == "refresh":
        from rigsense.plans.warehouse import refresh_from_lake
        spark = build_session("rigsense-refresh", master=args.master,
                              checkpoint_dir=args.checkpoint_dir)
        seed = spark.read.parquet(args.seed_target) if args.seed_target else None
        result = refresh_from_lake(spark, args.logs, args.vibration, args.warehouse, seed)
        print(f"staged_rows={result.staged_rows} target_rows={result.target_rows} "
              f"target_version={result.target_version}")
        return 0
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.features and "features" not in signature(JOBS[args.job]).parameters:
        parser.error(f"{args.job} does not report from stored features")
    spark = build_session(f"rigsense-{args.job}", master=args.master,
                          checkpoint_dir=args.checkpoint_dir)
    stored = {"features": spark.read.parquet(args.features)} if args.features else {}
    df = JOBS[args.job](spark, args.root, **stored)
    if args.command == "explain":
        df.explain("formatted")
    elif args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
