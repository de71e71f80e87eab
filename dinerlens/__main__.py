"""Run one job from the command line.

    python -m dinerlens <job> <root> [--out PATH] [--show N] [--master URL]

``root`` holds the input tables as ``<root>/<table>.parquet``. With
``--out`` the result is written there as Parquet (the folder must not
exist); otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from dinerlens.plans import jobs
from dinerlens.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m dinerlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    df = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
