"""Start one of the six jobs as a live stream, from a file of settings.

    rxstream-job prescriptions.toml

A settings file names the job, what it reads and where its rows go:

    job = "load_prescriptions"
    checkpoint = "/shared/checkpoints/load_prescriptions"
    quarantine = "/shared/quarantine"          # optional
    every = "1 second"                         # optional; without it the job does what is there and stops
    on_error = "quarantine"                    # or "fail", to stop at the first unusable message

    [source]                                   # a broker, or a folder of message frames: folder = "..."
    "kafka.bootstrap.servers" = "broker:9092"

    [target]                                   # one of: folder = "...", url and properties of a database,
    url = "jdbc:postgresql://db/pharmacy"         # or, for the two routers, the options of a broker
    properties = { user = "loader", password = "${DB_PASSWORD}" }

``${NAME}`` stands for an environment variable, so that passwords stay out of the file.
A job started again with the same checkpoint goes on where it stopped.
"""

from __future__ import annotations

import argparse
import os
import re
import tomllib
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rxstream.plans import dumps as dp
from rxstream.plans.loaders import QUARANTINE
from rxstream.session import prepare_session, send_library
from rxstream.sources.frames import FRAME_SCHEMA, read_topic_stream
from rxstream.streaming.queries import JOBS
from rxstream.streaming.runner import Deliver, StreamJob, run_stream, stream_jobs, to_database, to_topics

SETTINGS = {"job", "checkpoint", "quarantine", "every", "on_error", "source", "target"}
ON_ERROR = {"quarantine": QUARANTINE, "fail": None}


def with_environment(value: Any, environment: Mapping[str, str] = os.environ) -> Any:
    """``value`` with each ``${NAME}`` in its texts replaced; an unset variable is an error."""
    if isinstance(value, dict):
        return {k: with_environment(v, environment) for k, v in value.items()}
    if not isinstance(value, str):
        return value

    def look_up(name: re.Match) -> str:
        if name[1] not in environment:
            raise ValueError(f"the environment variable {name[1]} is not set")
        return environment[name[1]]

    return re.sub(r"\$\{(\w+)\}", look_up, value)


def _target(job: StreamJob, settings: Mapping[str, Any]) -> str | Deliver:
    if "folder" in settings:
        return settings["folder"]
    if job.kind == "route":
        return to_topics(settings)
    if "url" not in settings:
        raise ValueError("target needs a folder or the url of a database")
    return to_database(settings["url"], job.table, settings.get("properties", {}))


def _source(spark: SparkSession, job: str, settings: Mapping[str, str]) -> DataFrame:
    if "folder" in settings:
        return spark.readStream.schema(FRAME_SCHEMA).parquet(settings["folder"])
    options = dict(settings)
    return read_topic_stream(spark, options.pop("topic", dp.TOPIC_OF[JOBS[job][0]]), options)


def start(spark: SparkSession, settings: Mapping[str, Any]) -> StreamingQuery:
    """Start the job that ``settings`` describe; returns the running query."""
    settings = with_environment(dict(settings))
    if unknown := settings.keys() - SETTINGS:
        raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
    if missing := {"job", "checkpoint", "source", "target"} - settings.keys():
        raise ValueError(f"missing settings: {', '.join(sorted(missing))}")
    jobs, name = stream_jobs(), settings["job"]
    if name not in jobs:
        raise ValueError(f"no job {name!r}; there are {', '.join(jobs)}")
    if settings.get("on_error", "quarantine") not in ON_ERROR:
        raise ValueError(f"on_error is one of {', '.join(ON_ERROR)}")
    prepare_session(spark)
    return run_stream(
        jobs[name],
        _source(spark, name, settings["source"]),
        _target(jobs[name], settings["target"]),
        settings["checkpoint"],
        issues_root=settings.get("quarantine"),
        trigger={"processingTime": settings["every"]} if "every" in settings else None,
        on_error=ON_ERROR[settings.get("on_error", "quarantine")],
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job of a settings file until it ends."""
    parser = argparse.ArgumentParser(prog="rxstream-job", description="Start one of the message jobs as a live stream.")
    parser.add_argument("settings", help="TOML file that describes the job")
    with open(parser.parse_args(arguments).settings, "rb") as file:
        settings = tomllib.load(file)
    spark = SparkSession.builder.appName(f"rxstream-{settings.get('job')}").getOrCreate()
    send_library(spark)
    start(spark, settings).awaitTermination()


if __name__ == "__main__":
    main()
