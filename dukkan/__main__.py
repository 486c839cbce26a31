"""Run one job over a folder of shop tables: ``python -m dukkan JOB ROOT [OUT]``.

Without OUT the first rows are shown; with OUT the result is written there as Parquet.
``python -m dukkan --list`` lists the jobs.
"""

from __future__ import annotations

import sys

from dukkan.plans import jobs
from dukkan.session import build_session


def job_names() -> list[str]:
    return sorted(name[: -len("_job")] for name in dir(jobs) if name.endswith("_job"))


def main(argv: list[str]) -> int:
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "--list":
        print("\n".join(job_names()))
        return 0
    name, root = argv[0], argv[1]
    job = getattr(jobs, f"{name}_job", None)
    if job is None:
        print(f"unknown job {name}; see --list", file=sys.stderr)
        return 2
    spark = build_session()
    result = job(spark, root)
    if len(argv) > 2:
        result.write.parquet(argv[2])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
