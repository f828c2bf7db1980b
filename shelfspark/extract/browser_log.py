"""Parse the browser's performance log, whose JSON entries contain a JSON-encoded message string."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from shelfspark.functions.dates import from_epoch_millis
from shelfspark.functions.json_values import (
    allow_duplicate_json_keys,
    json_integer,
    json_text,
    parse_json_document,
)
from shelfspark.operators.sizing import repartition_small_input, with_costly_column
from shelfspark.queries import query
from shelfspark.sources.inputs import read_table


def parse_log_events(log: DataFrame) -> DataFrame:
    """Parse each log row into a typed event. Unparseable fields are null; no rows are dropped."""
    allow_duplicate_json_keys(log.sparkSession)
    parsed_entries = with_costly_column(
        repartition_small_input(log), "outer", parse_json_document(col("entry"))
    )
    parsed_messages = with_costly_column(
        parsed_entries, "inner", parse_json_document(json_text("outer", "$.message"))
    )
    urls = [
        json_text("inner", f"$.message.params.{direction}.url")
        for direction in ("request", "response")
    ]
    return parsed_messages.select(
        "entry_id",
        "page_id",
        json_text("outer", "$.level").alias("level"),
        from_epoch_millis(json_integer("outer", "$.timestamp")).alias("logged_at"),
        json_text("inner", "$.message.method").alias("method"),
        json_text("inner", "$.message.params.requestId").alias("request_id"),
        coalesce(*urls).alias("url"),
        json_integer("inner", "$.message.params.response.status")
        .try_cast("int")
        .alias("status"),
    )


@query
def browser_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the browser log entries as deduplicated, typed events."""
    return parse_log_events(read_table(spark, data_dir, "browser_log")).distinct()
