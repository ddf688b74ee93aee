"""Tests the batch job's read amplification using the Spark event log of a CLI run."""

import json
import os
import subprocess
import sys
from pathlib import Path

from tests.made_up import accident, person, write_bronze

DELIVERY_SCANS = ("Scan csv", "Scan text", "Scan binaryFile")


def delivered_bytes_read(event_log: Path) -> int:
    events = map(json.loads, event_log.read_text().splitlines())
    stages = (
        event["Stage Info"]
        for event in events
        if event["Event"] == "SparkListenerStageCompleted"
    )
    return sum(
        int(metric["Value"])
        for stage in stages
        if any(
            scan in rdd.get("Scope", "")
            for rdd in stage["RDD Info"]
            for scan in DELIVERY_SCANS
        )
        for metric in stage["Accumulables"]
        if metric["Name"] == "internal.metrics.input.bytesRead"
    )


def test_input_files_are_scanned_about_once(tmp_path):
    bronze_dir = tmp_path / "bronze"
    event_log_dir = tmp_path / "events"
    ids = range(30_000)
    accidents = [accident(n, adr="street " * 20) for n in ids]
    persons = [person(n, "a" * 100) for n in ids]
    write_bronze(bronze_dir, accidents=accidents, persons=persons)
    event_log_dir.mkdir()
    spark_conf = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": 2,
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
        "spark.checkpoint.dir": tmp_path / "shared",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": event_log_dir,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    conf_args = " ".join(f"--conf {key}={value}" for key, value in spark_conf.items())
    batch_args = [
        bronze_dir,
        tmp_path / "silver",
        tmp_path / "gold",
        "--quarantine",
        tmp_path / "quarantine",
    ]
    subprocess.run(
        [sys.executable, "-m", "roadtoll", "batch", *batch_args],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": f"{conf_args} pyspark-shell"},
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=600,
    )
    input_bytes = sum(file.stat().st_size for file in bronze_dir.iterdir())
    assert (
        input_bytes
        <= delivered_bytes_read(*event_log_dir.glob("local-*"))
        <= 1.1 * input_bytes
    )
