"""Run one job by name and write its result.

    python -m reelrules JOB SOURCE_DIR OUTPUT_DIR [--master local[8]] [--format parquet]

The job names are the public functions of the modules in ``reelrules.plans``; the result
is written to OUTPUT_DIR (Parquet by default).
"""

from __future__ import annotations

import argparse
import inspect

from reelrules.plans import (
    catalog_jobs, check_jobs, document_jobs, mining_jobs, people_jobs, rating_jobs, stream_jobs, tsv_jobs,
)
from reelrules.session import build_session, size_shuffles

MODULES = [catalog_jobs, check_jobs, document_jobs, mining_jobs, people_jobs, rating_jobs, stream_jobs,
           tsv_jobs]


def jobs() -> dict:
    """Public ``(spark, source_dir)`` functions of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = ([p.name for p in params[:2]] == ["spark", "source_dir"]
                        and all(p.default is not inspect.Parameter.empty for p in params[2:]))
            if fn.__module__ == module.__name__ and not name.startswith("_") and runnable:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelrules", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("source_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--size-shuffles", action="store_true",
                        help="set the shuffle partitions from the size of SOURCE_DIR")
    parser.add_argument("--min-count", type=int, help="baskets that a name must be in, for mining jobs")
    parser.add_argument("--support", type=float, help="smallest share of baskets of an itemset")
    parser.add_argument("--confidence", type=float, help="smallest confidence of a rule")
    args = parser.parse_args(argv)
    job = jobs()[args.job]
    given = {k: v for k in ("min_count", "support", "confidence") if (v := getattr(args, k)) is not None}
    if unknown := set(given) - set(inspect.signature(job).parameters):
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = build_session(args.master)
    if args.size_shuffles:
        size_shuffles(spark, args.source_dir)
    job(spark, args.source_dir, **given).write.mode("overwrite").format(args.format).save(args.output_dir)


if __name__ == "__main__":
    main()
