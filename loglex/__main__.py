"""Command-line batch jobs: ``python -m loglex <job> <input> <output> [options]``.

Each job reads every text file under ``input`` as lines and writes a
tab-separated report folder at ``output`` (the suite: one folder for each of its
eleven reports, from one reading of the log); an existing output path is refused.
"""

from __future__ import annotations

import argparse

from loglex.plans import report_jobs as RJ
from loglex.session import build_session

JOBS = {
    "word-count": (RJ.word_count_job, []),
    "ngram-frequency": (RJ.ngram_frequency_job, [("n", int)]),
    "directory-hits": (RJ.directory_hits_job, [("prefix", str)]),
    "client-hits": (RJ.client_hits_job, [("client", str)]),
    "method-counts": (RJ.method_counts_job, []),
    "top-path": (RJ.top_path_job, []),
    "top-client": (RJ.top_client_job, []),
    "method-hits": (RJ.method_hits_job, [("method", str)]),
    "status-hits": (RJ.status_hits_job, [("status", str)]),
    "date-status-sum": (RJ.date_status_sum_job, [("date_text", str)]),
    "day-bytes": (RJ.day_bytes_job, [("day", str)]),
    "top-clients-by-hits": (RJ.top_clients_by_hits_job, [("k", int)]),
    "top-clients-by-bytes": (RJ.top_clients_by_bytes_job, [("k", int)]),
    "log-report-suite": (RJ.log_report_suite_job, [("client", str)]),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m loglex", description=__doc__)
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (_, options) in JOBS.items():
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
        for opt, kind in options:
            p.add_argument(f"--{opt.replace('_', '-')}", dest=opt, type=kind)
    args = parser.parse_args(argv)
    job, options = JOBS[args.job]
    kwargs = {opt: getattr(args, opt) for opt, _ in options if getattr(args, opt) is not None}
    spark = build_session(f"loglex {args.job}")
    try:
        job(spark, args.input, args.output, **kwargs)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
