"""Profile incoming data: column statistics, schema drift, late arrivals and completeness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from paywarden import schemas
from paywarden.functions import json_text
from paywarden.functions.rows import explode_rows
from paywarden.functions.times import arrival_date, parse_event_time, utc_date
from paywarden.operators.frames import union_all

_DECLARED_JSON_TYPES = {"string": "string", "double": "number", "boolean": "boolean"}


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute null, exact distinct and empty-string counts and the max length per payment field.

    All fields are profiled in a single shuffle of their distinct values.
    """
    is_string_by_field = {
        field.name: isinstance(field.dataType, StringType) for field in schemas.PAYMENT
    }
    unpivoted = explode_rows(
        *(
            {
                "column_name": F.lit(name),
                "text": F.col(name) if is_string else F.lit(None),
                "number": F.lit(None) if is_string else F.col(name).cast("double"),
            }
            for name, is_string in is_string_by_field.items()
        )
    )
    value_counts_df = (
        raw_df.select(unpivoted).groupBy("column_name", "text", "number").count()
    )
    # Zero-count placeholder rows ensure that every field is listed even when the table is empty.
    placeholders_df = raw_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(is_string_by_field))).alias("column_name"),
        F.lit(0).alias("count"),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_null = F.isnull("text") & F.isnull("number")
    is_string_field = F.col("column_name").isin(
        [name for name, is_string in is_string_by_field.items() if is_string]
    )
    return (
        union_all([value_counts_df, placeholders_df])
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.when(is_string_field, count_rows_where(F.col("text") == "")).alias(
                "empty_count"
            ),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def _infer_json_type(marked_value: Column) -> Column:
    first_char = F.left(marked_value, F.lit(1))
    return (
        F.when(marked_value.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def detect_schema_drift(messages_df: DataFrame) -> DataFrame:
    """Report top-level payload fields by JSON type, with counts and first- and last-seen times.

    Only payloads that are a single JSON object are included. For duplicate keys, the last value
    is used.
    """
    # Parsed as strings, the number 1 and the string "1" are indistinguishable. Adding a space after
    # every quote keeps the JSON valid and makes string values, and no others, start with a space.
    marked_payload = F.replace("payload", F.lit('"'), F.lit('" '))
    json_types = F.transform(F.map_values("fields"), _infer_json_type)
    # Producers send few distinct schemas, so aggregate by schema before exploding the fields.
    schema_counts_df = (
        json_text.with_parsed_json(
            messages_df, "fields", marked_payload, MapType(StringType(), StringType())
        )
        .filter(F.isnotnull("fields"))
        .select(
            F.json_object_keys("payload").alias("names"),
            json_types.alias("types"),
            "arrival_ts",
        )
        .groupBy("names", "types")
        .agg(
            F.count("*").alias("records"),
            F.min("arrival_ts").alias("first_seen"),
            F.max("arrival_ts").alias("last_seen"),
        )
    )
    last_occurrence_index = -F.array_position(
        F.reverse("names"), F.col("field_name")
    ).cast("int")
    allowed_field_types = [
        f"{field.name}:{json_type}"
        for field in schemas.PAYMENT
        for json_type in ("null", _DECLARED_JSON_TYPES[field.dataType.simpleString()])
    ]
    return (
        schema_counts_df.withColumn("field_name", F.explode(F.array_distinct("names")))
        .groupBy(
            "field_name",
            F.element_at("types", last_occurrence_index).alias("json_type"),
        )
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "conforms",
            F.concat_ws(":", "field_name", "json_type").isin(allowed_field_types),
        )
    )


def profile_late_arrivals(raw_df: DataFrame) -> DataFrame:
    """Count payments by first arrival date and by the number of days between event and arrival."""
    first_arrivals_df = (
        raw_df.filter(F.isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            F.min(arrival_date()).alias("arrival_date"),
            F.min(parse_event_time(F.col("transaction_ts"))).alias("event_ts"),
        )
    )
    days_late = F.datediff("arrival_date", utc_date(F.col("event_ts"))).alias(
        "days_late"
    )
    daily_total = F.sum("payment_count").over(Window.partitionBy("arrival_date"))
    return (
        first_arrivals_df.groupBy("arrival_date", days_late)
        .agg(F.count("*").alias("payment_count"))
        .withColumn("day_share", F.col("payment_count") / daily_total)
    )


def reconcile_sent_with_raw(sent: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Check that each sent transaction ID reached the raw table with the same set of amounts.

    Both sides are unioned and counted per ID and amount, so duplicates cause no join fan-out.
    """
    combined_df = union_all(
        [
            sent.select("transaction_id", "amount"),
            raw_df.select("transaction_id", "amount", arrival_date().alias("arrived")),
        ]
    ).filter(F.isnotnull("transaction_id"))
    amount_counts_df = combined_df.groupBy("transaction_id", "amount").agg(
        F.count_if(F.isnull("arrived")).alias("sent"),
        F.count("arrived").alias("landed"),
        F.min("arrived").alias("arrived"),
    )
    is_unmatched_amount = F.isnotnull("amount") & (F.least("sent", "landed") == 0)
    status = (
        F.when(F.sum("landed") == 0, "missing")
        .when(F.bool_or(is_unmatched_amount), "amount_differs")
        .otherwise("matched")
    )
    return (
        amount_counts_df.groupBy("transaction_id")
        .agg(
            F.sum("sent").alias("batch_rows"),
            F.sum("landed").alias("raw_rows"),
            status.alias("status"),
            F.min("arrived").alias("first_arrival"),
        )
        .filter(F.col("batch_rows") > 0)
    )
