"""Fixed schemas. Nothing is inferred from the data."""

from pyspark.sql import types as T

# Names of the 21 positional fields of a report export line, in file order.
REPORT_FIELDS = [
    "school_year", "report_id", "run_type", "bus_no", "route_no", "reason",
    "schools_served", "occurred_on", "created_on", "boro", "vendor", "delay_text",
    "students_on_bus", "notified_schools", "notified_parents", "alerted_office",
    "informed_on", "incident_no", "updated_on", "breakdown_or_late", "age_group",
]

# Positions (from 0) of the fields the jobs use.
REASON_POS, TIME_POS, BORO_POS, VENDOR_POS, DELAY_POS = 5, 7, 9, 10, 11

RAW_REPORT = T.StructType([T.StructField(n, T.StringType(), True) for n in REPORT_FIELDS])

REPORT_LINE = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

FEED_MESSAGE = T.StructType([
    T.StructField("message_id", T.LongType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("publish_time", T.TimestampType(), False),
    T.StructField("value", T.StringType(), False),
])

LOG_LINE = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# The typed record a JSON feed message carries; topics omit the keys they lack.
JSON_RECORD = T.StructType([
    T.StructField("occurred_on", T.TimestampType(), True),
    T.StructField("boro", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
    T.StructField("vendor", T.StringType(), True),
    T.StructField("delay_min", T.IntegerType(), True),
])
