"""Run one job from the command line.

    python -m orelytics production.equipment_kpi /data/warehouse \
        --date_from 20250101 --date_to 20250131 --out /data/reports/kpi_2025_01

On a cluster, ship the package and submit this file:
``spark-submit --py-files orelytics.zip orelytics/__main__.py <job> <folder> ...``.

``<module>.<function>`` names a job in :mod:`orelytics.plans`; the folder
holds the tables. ``--name value`` sets a keyword parameter, converted to the
type of its default. The result is written as Parquet to ``--out`` or, with
``--show N``, printed. The session uses the cluster's settings; ``--master``
is for local runs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys


def resolve(job: str):
    """The job function for ``<module>.<function>`` in ``orelytics.plans``."""
    module_name, _, fn_name = job.partition(".")
    if not fn_name or fn_name.startswith("_"):
        raise SystemExit(f"expected <module>.<function>, got {job!r}")
    try:
        module = importlib.import_module(f"orelytics.plans.{module_name}")
    except ModuleNotFoundError:
        raise SystemExit(f"no job module {module_name!r}") from None
    fn = getattr(module, fn_name, None)
    params = list(inspect.signature(fn).parameters) if callable(fn) else []
    if params[:2] != ["spark", "base_dir"]:
        raise SystemExit(f"{job!r} is not a job taking (spark, base_dir)")
    return fn


def convert(fn, name: str, text: str):
    """``text`` converted to the type of parameter ``name``'s default."""
    params = inspect.signature(fn).parameters
    if name not in params or name in ("spark", "base_dir"):
        raise SystemExit(f"unknown parameter {name!r}; known: {', '.join(list(params)[2:])}")
    default = params[name].default
    if text.lower() in ("none", "null"):
        return None
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    if isinstance(default, (tuple, list)):
        return type(default)(int(x) if x.lstrip("-").isdigit() else x for x in text.split(","))
    return text


def parse(argv: list[str]):
    parser = argparse.ArgumentParser(prog="orelytics", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("base_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int)
    parser.add_argument("--master")
    args, rest = parser.parse_known_args(argv)
    if len(rest) % 2 or any(not k.startswith("--") for k in rest[::2]):
        raise SystemExit("job parameters go as --name value pairs")
    fn = resolve(args.job)
    kwargs = {k[2:]: convert(fn, k[2:], v) for k, v in zip(rest[::2], rest[1::2])}
    return args, fn, kwargs


def main(argv: list[str] | None = None) -> None:
    args, fn, kwargs = parse(sys.argv[1:] if argv is None else argv)
    from orelytics.session import build_session
    spark = build_session(master=args.master, app_name=f"orelytics {args.job}")
    result = fn(spark, args.base_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
