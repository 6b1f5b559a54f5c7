"""Reading messages: one JSON object per reading on the topic.

Encoding writes exactly ``{"ServerDateTime":"yyyy-MM-dd HH:mm:ss.fff","AnalogIN1":n}``.
Decoding parses the value into a variant (``try_parse_json``), so the JSON type
of each field is checked exactly: the count must be an unquoted integer and
the time a string; the other fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tanklevel.functions.timecols import format_millis
from tanklevel.settings import COUNT_HEADER, TIME_HEADER

# Time text accepted in a message: date, time and an optional fraction of 1 to 9 digits.
MESSAGE_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,9}))?\z"
)

# Closes the list in which a message is parsed, so that text after its object is noticed.
END_MARK = "end-of-message"

# Highest raw count an unsigned 16-bit reading can carry.
MAX_COUNT = 65535


def encode_value(ts: Column | str, count: Column | str) -> Column:
    """The message text of one reading; times keep three fractional digits."""
    c = F.col(count) if isinstance(count, str) else count
    return F.concat(
        F.lit('{"' + TIME_HEADER + '":"'), format_millis(ts), F.lit('","' + COUNT_HEADER + '":'),
        c.cast("string"), F.lit("}"),
    )


def encode_key(device: Column | str) -> Column:
    """Message key: the sensor id as UTF-8 bytes, null for a sensor-less reading."""
    d = F.col(device) if isinstance(device, str) else device
    return d.cast("binary")


def parse_message_time(text: Column) -> Column:
    """A message time string as a wall-clock ``TIMESTAMP_NTZ`` cut to milliseconds;
    null unless it has the exact layout and names a real time.

    After the pattern check, the text up to the milliseconds is cast as it stands.
    """
    return F.when(text.rlike(MESSAGE_TIME_PATTERN), F.substring(text, 1, 23).try_cast("timestamp_ntz"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``device_id`` (key as UTF-8), ``ts``, ``analog_in1``, ``_valid``
    and ``_reason`` added; all message columns are kept.

    ``_reason`` is the first failing test: ``malformed`` (not UTF-8 text holding
    one JSON object), ``missing_field`` (a field absent or JSON null),
    ``bad_timestamp``, ``bad_count``; null for a valid message.

    The value is parsed once into a variant column, and each field is taken from it once
    in a later projection.  Types are looked at only where the fields leave them open: a
    time must match its pattern, which no other JSON value does as text, and a message
    with both fields holds an object.
    """
    cols = messages.columns
    text = F.when(F.is_valid_utf8("value"), F.col("value").cast("string"))
    listed = messages.select("*", F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))).alias("_list"))
    alone = (F.try_variant_get("_list", "$[1]", "string") == END_MARK) & F.try_variant_get("_list", "$[2]", "variant").isNull()
    fields = listed.select(
        *cols, "_list", alone.alias("_alone"),
        F.try_variant_get("_list", f"$[0].{TIME_HEADER}", "string").alias("_time_text"),
        F.try_variant_get("_list", f"$[0].{COUNT_HEADER}", "variant").alias("_cv"),
    )
    typed = fields.select("*", F.schema_of_variant("_cv").alias("_ct"))
    values = typed.select(
        *cols, "_list", "_alone", "_time_text", "_ct", parse_message_time(F.col("_time_text")).alias("_ts"),
        F.when(F.col("_ct") == "BIGINT", F.try_variant_get("_cv", "$", "bigint")).alias("_count"),
    )
    count_ok = F.col("_count").between(0, MAX_COUNT)
    is_object = F.schema_of_variant(F.try_variant_get("_list", "$[0]", "variant")).startswith("OBJECT<")
    reason = (
        F.when(~F.coalesce("_alone", F.lit(False)), F.lit("malformed"))
        .when(F.col("_time_text").isNull() | F.col("_ct").isNull() | (F.col("_ct") == "VOID"),
              F.when(is_object, F.lit("missing_field")).otherwise(F.lit("malformed")))
        .when(F.col("_ts").isNull(), F.lit("bad_timestamp"))
        .when(count_ok.isNull() | ~count_ok, F.lit("bad_count"))
    )
    judged = values.select(*cols, "_ts", "_count", reason.alias("_reason"))
    valid = F.col("_reason").isNull()
    return judged.select(
        *cols,
        F.col("key").cast("string").alias("device_id"),
        F.when(valid, F.col("_ts")).alias("ts"),
        F.when(valid, F.col("_count").cast("int")).alias("analog_in1"),
        valid.alias("_valid"),
        "_reason",
    )
