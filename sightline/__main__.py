"""Run one job from the command line.

    python -m sightline <job> <warehouse-root> [key=value ...] [--out FOLDER] [--show N]

``<job>`` is a function of ``sightline.plans`` (for example ``hourly_summary``
or ``gated_summary_refresh``); ``key=value`` pairs become its keyword
parameters (integers and decimals are converted, everything else is text,
so ``as_of=2025-03-31T12:00:00`` works). The result is written as Parquet to
``--out`` or, without it, its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sightline.plans import detections, frames, images, reports, stream, summary, warehouse

_MODULES = [reports, frames, detections, summary, warehouse, images, stream]


def find_job(name: str):
    """The job of ``sightline.plans`` with this name."""
    for module in _MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            params = list(inspect.signature(job).parameters)
            if params[:2] == ["spark", "root"]:
                return job
    raise SystemExit(f"no job named {name!r}")


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="python -m sightline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("params", nargs="*", help="key=value keyword parameters")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.params)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"sightline-{args.job}").getOrCreate()
    result = job(spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
