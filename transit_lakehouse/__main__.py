"""Run one job and write its result as Parquet to a new folder.

    python -m transit_lakehouse JOB INPUT OUTPUT [--tables FOLDER] [--list]
    python -m transit_lakehouse lakehouse_build FEEDS OUTPUT --tables FOLDER --timetable FOLDER --database NAME
    python -m transit_lakehouse delay_alarm_stream BRONZE OUTPUT --tables FOLDER [--keep-running]
    python -m transit_lakehouse live_lakehouse LANDING OUTPUT --tables FOLDER --database NAME [--keep-running]

For most jobs ``INPUT`` is a folder with the landed tables (``feed_polls.parquet``,
``vehicle_reports.parquet``, ``event_log.parquet``, ...). File and streaming jobs read a
landing folder or a file instead and keep their tables, and a stream its progress, below
``--tables``; run them again with the same folder to go on from there. Session settings
(master, ``spark.checkpoint.dir``, shuffle partitions) come from
``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from transit_lakehouse.plans import (calls, camera_jobs, departures, event_jobs, feed_jobs, forecast_jobs, forecast_scores, inputs, lakehouse,
                                     medallion, passengers, report_jobs, static_jobs, station_jobs)
from transit_lakehouse.sources.files import load_csv_tables
from transit_lakehouse.streaming import jobs as streams, live


def timetable_audit(spark: SparkSession, csv_folder: str, root: str):
    """Load headed timetable CSV files into tables and audit their keys and rules."""
    return static_jobs.audit_timetable(load_csv_tables(spark, csv_folder, root=root))


def camera_stream(spark: SparkSession, landing: str, root: str):
    """Take newly landed camera images into a table of files, each once."""
    streams.camera_files_stream(spark, landing, f"{root}/camera_files", f"{root}/_checkpoints/camera_files")
    return streams.camera_files(spark, f"{root}/camera_files")


def departure_board(spark: SparkSession, data_dir: str, root: str, timetable: str):
    """The next departures at every station, from the newest trip updates and the timetable's names."""
    tables = load_csv_tables(spark, timetable, root=root)
    return departures.departure_board(inputs.feed_polls(spark, data_dir), tables["stops"], tables["routes"])


def missed_connections(spark: SparkSession, data_dir: str, root: str, timetable: str):
    """Planned changes between trains and how many were missed, per station and pair of routes."""
    tables = load_csv_tables(spark, timetable, root=root)
    return passengers.missed_connections(calls.call_history(spark, data_dir, root), tables["stops"],
                                         static_jobs.pathway_walk_times(tables["pathways"]))


def station_travel_times(spark: SparkSession, data_dir: str, root: str, timetable: str):
    """The earliest arrival at every station from every other for a passenger who sets off now."""
    return passengers.station_travel_times(inputs.feed_polls(spark, data_dir), load_csv_tables(spark, timetable, root=root)["stops"])


def scd_stream(spark: SparkSession, silver: str, root: str):
    """Bring the type 2 history of a growing silver table up to date."""
    streams.stream_scd(spark, silver, root)
    return streams.scd_history(spark, root)


#: Jobs of (spark, landed files or table, folder of kept tables).
TABLE_JOBS = {job.__name__: job for job in (medallion.batch_medallion, station_jobs.station_medallion, station_jobs.station_properties,
                                            timetable_audit, lakehouse.lakehouse_build, departure_board,
                                            missed_connections, station_travel_times, streams.delay_alarm_stream, live.live_lakehouse,
                                            streams.incremental_medallion, camera_stream, scd_stream)}
#: Jobs of (spark, landed files).
FILE_JOBS = {job.__name__: job for job in (camera_jobs.camera_images_batch, camera_jobs.camera_file_inventory)}


def jobs() -> dict:
    """Every job of ``(spark, data_dir)`` in the plan modules, by name."""
    out = {}
    for module in (feed_jobs, report_jobs, calls, event_jobs, forecast_jobs, forecast_scores, passengers):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            runnable = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and runnable:
                out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="transit_lakehouse", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("input", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--tables", help="folder in which file and streaming jobs keep their tables")
    parser.add_argument("--timetable", help="folder of timetable CSV files, for jobs that use the timetable")
    parser.add_argument("--database", help="database in which lakehouse_build and live_lakehouse publish their tables")
    parser.add_argument("--keep-running", action="store_true", default=None, help="let delay_alarm_stream or live_lakehouse run until it is stopped")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs() | FILE_JOBS | TABLE_JOBS
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return
    if args.job not in available or not args.input or not args.output:
        parser.error("give a known JOB, INPUT and OUTPUT (see --list)")
    if (args.job in TABLE_JOBS) != bool(args.tables):
        parser.error(f"{args.job} {'needs' if args.job in TABLE_JOBS else 'takes no'} --tables")
    given = {n: v for n in ("timetable", "database", "keep_running") if (v := getattr(args, n)) is not None}
    known = inspect.signature(available[args.job]).parameters
    needed = {n for n in ("timetable", "database") if n in known}
    if not needed <= set(given) <= set(known):
        parser.error(f"{args.job} needs {sorted(needed) or 'no further options'}, not {sorted(given)}")
    spark = SparkSession.builder.appName(f"transit_lakehouse {args.job}").getOrCreate()
    available[args.job](spark, args.input, *([args.tables] if args.tables else []), **given).write.parquet(args.output)


if __name__ == "__main__":
    main()
