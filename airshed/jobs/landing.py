"""Land raw responses as JSON files and replay them into a flattened table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airshed.operators.flatten import READING_PATHS, flatten_readings
from airshed.operators.responses import is_record, explode_results, unreadable_responses
from airshed.operators.skew import lookup_join
from airshed.schemas import READING_RECORD, UNREADABLE_RESPONSES
from airshed.sources.http import OK
from airshed.sources.scratch import materialize, scratch_scope
from airshed.sources.tables import Layer

# Schema of a landed JSON line. The body stays a string so a malformed one can't corrupt other rows.
LANDED_RESPONSE_SCHEMA = "response_id bigint, sensor_id bigint, body string"


def land_responses(
    measurement_pages: DataFrame, landing_dir: str, compression: str = "snappy"
) -> None:
    """Append successful responses to the landing directory as JSON Lines, many per file."""
    successful = measurement_pages.filter(
        (col("status") == OK) & col("body").isNotNull()
    )
    responses = successful.select("response_id", "sensor_id", "body")
    responses.write.json(landing_dir, mode="append", compression=compression)


def read_landed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read and deduplicate the responses in a landing directory, failing on corrupt files.

    Duplicates are rare, so this avoids shuffling the bodies of unique responses where possible.
    """
    responses = spark.read.json(
        landing_dir, schema=LANDED_RESPONSE_SCHEMA, mode="FAILFAST"
    )
    counts = responses.groupBy("response_id").count()
    duplicate_ids = materialize(counts.filter(col("count") > 1).select("response_id"))
    unique = lookup_join(responses, duplicate_ids, ["response_id"], "left_anti")
    deduplicated = lookup_join(
        responses, duplicate_ids, ["response_id"], "left_semi"
    ).distinct()
    return unique.union(deduplicated).withColumn("status", lit(OK))


def replay_landed_responses(landing_dir: str, target: Layer) -> DataFrame:
    """Write every record of every landed response to ``landed_readings`` and return that table.

    No pagination rule or pollutant filter applies. Malformed bodies go to ``unreadable_responses``.
    """
    responses = read_landed_responses(target.spark, landing_dir)
    with scratch_scope():
        parsed = materialize(
            flatten_readings(explode_results(responses, READING_RECORD))
        )
        quarantine = target.table("unreadable_responses", UNREADABLE_RESPONSES)
        quarantine.overwrite(unreadable_responses(parsed))
        readings = parsed.filter(is_record()).select(
            "response_id",
            col("position").alias("record_position"),
            "sensor_id",
            *READING_PATHS,
        )
        return target.table("landed_readings").overwrite(readings)
