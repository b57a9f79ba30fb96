"""Click ingest and decoding.

A click travels as an envelope ``{"count": N, "message": "<click JSON>", "timeStamp": ms}``
in a topic record. Decoding reads every JSON field as text and casts afterwards, so that
``"1"`` and ``1`` are both accepted and nothing is silently coerced. Records that fail go
to a rejects frame with the first reason that applies, so every distinct record is
accounted for exactly once.

Duplicate deliveries share the topic position ``(topic_partition, record_offset)`` and
are identical, so de-duplication keys on the position only. It runs after decoding:
the JSON parse is a narrow per-record step, and de-duplicating the decoded, pruned
columns moves far fewer bytes through the shuffle than moving raw lines would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.periods import periods_array
from ..functions.text import epoch_ms_or_null, integer_or_null, is_integer_text, is_json_object, is_one_object

POSITION = ["topic_partition", "record_offset"]

ENVELOPE_SCHEMA = "count STRING, timeStamp STRING, message STRING"

# The twelve click fields as sent by the page tag, and the column each becomes.
CLICK_FIELDS = [
    ("browserType", "browser"),
    ("categoryID", "category_id"),
    ("channelID", "channel_id"),
    ("city", "city"),
    ("country", "country"),
    ("entryTime", "entry_time"),
    ("leaveTime", "leave_time"),
    ("network", "network"),
    ("produceID", "product_id"),
    ("province", "province"),
    ("source", "source"),
    ("userID", "user_id"),
]

CLICK_SCHEMA = ", ".join(f"{field} STRING" for field, _ in CLICK_FIELDS)

# Reject reasons, in the order they are tested.
REASONS = ["empty", "bad_json", "missing_envelope_field", "bad_count", "bad_timestamp",
           "bad_message", "missing_click_field"]

CLICK_COLUMNS = ["topic_partition", "record_offset", "event_time", "weight", "user_id",
                 "channel_id", "category_id", "product_id", "country", "province", "city",
                 "network", "source", "browser", "entry_time", "leave_time"]


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per topic position; copies at one position are identical."""
    return records.dropDuplicates(POSITION)


def _first_reason(tests: list[tuple[Column, str]]) -> Column:
    expr = F.lit(None).cast("string")
    for failed, reason in reversed(tests):
        expr = F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def _parse_once(df: DataFrame, text: Column, schema: str, name: str) -> DataFrame:
    """Parse JSON text once into struct column ``name``.

    The parse sits inside a one-element ``inline`` so that the optimizer evaluates it
    once per record: without that barrier, filters and projections that read several
    fields would each be rewritten into a parse of their own. A ``_corrupt`` field
    holds the text when it is not a JSON object; text with more than an object gives null.
    """
    parsed = F.from_json(text, f"{schema}, _corrupt STRING",
                         {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"})
    parsed = F.when(is_one_object(text), parsed)
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))


def _is_object(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed["_corrupt"].isNull()


def decode_records(records: DataFrame) -> DataFrame:
    """Decode every record (duplicates included) into envelope and click columns.

    Adds ``reason`` (null when the record is a valid click), ``envelope_ok``,
    ``weight``, ``event_time``, ``message``, the twelve click columns and ``visit_key``,
    which is equal where all twelve fields are equal as text. This is a narrow, per-record step; callers de-duplicate after pruning what they need.
    Records that :func:`decoded_for_reuse` gave are returned as they are.
    """
    if "reason" in records.columns:
        return records
    line = F.col("line")
    enveloped = _parse_once(records, line, ENVELOPE_SCHEMA, "_env")
    env = F.col("_env")
    count, stamp, message = env["count"], env["timeStamp"], env["message"]
    weight = integer_or_null(count, "int")
    millis = epoch_ms_or_null(stamp)
    envelope_reason = _first_reason([
        (line.isNull() | (F.trim(line) == ""), "empty"),
        (~_is_object(env), "bad_json"),
        (count.isNull() | stamp.isNull() | message.isNull(), "missing_envelope_field"),
        (weight.isNull(), "bad_count"),
        (millis.isNull(), "bad_timestamp"),
    ])
    ok = envelope_reason.isNull()
    staged = enveloped.select(
        *records.columns,
        envelope_reason.alias("_env_reason"),
        F.when(ok, weight).alias("weight"),
        F.when(ok, F.timestamp_millis(millis)).alias("event_time"),
        F.when(ok, message).alias("message"))
    clicked = _parse_once(staged, F.col("message"), CLICK_SCHEMA, "_click")
    click = F.col("_click")
    missing_field = F.lit(False)
    for field, _ in CLICK_FIELDS:
        missing_field = missing_field | click[field].isNull()
    reason = F.coalesce(
        F.col("_env_reason"),
        F.when(~_is_object(click), F.lit("bad_message")),
        F.when(missing_field, F.lit("missing_click_field")))
    columns = [F.col("_env_reason").isNull().alias("envelope_ok"), "weight", "event_time",
               "message", reason.alias("reason")]
    texts = F.to_json(F.struct(*[click[field].alias(field) for field, _ in CLICK_FIELDS]))
    columns.append(F.sha2(texts, 256).alias("visit_key"))
    for field, name in CLICK_FIELDS:
        value = click[field]
        if name in ("entry_time", "leave_time"):
            value = F.timestamp_millis(epoch_ms_or_null(value))
        columns.append(value.alias(name))
    return clicked.select(*records.columns, *columns)


def decoded_for_reuse(records: DataFrame, columns: list[str]) -> DataFrame:
    """Records decoded once for several uses: their position, ``columns``, ``reason``, and the line of rejected ones only.

    :func:`decode_clicks` and :func:`click_rejects` take the result in place of the records.
    """
    rejected = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return decode_records(records).select(*POSITION, *columns, "reason", rejected)


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Envelope fields of every distinct record; ``envelope_ok`` false when unusable."""
    return (decode_records(records)
            .select(*POSITION, "envelope_ok", "weight", "event_time", "message")
            .dropDuplicates(POSITION))


def decode_clicks(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed clicks: one row per valid, distinct record, the twelve fields as sent.

    ``columns`` narrows the output early, so that only those columns travel through the
    de-duplication shuffle. The position columns are always kept.
    """
    wanted = columns or CLICK_COLUMNS
    wanted = POSITION + [c for c in wanted if c not in POSITION]
    return (decode_records(records)
            .filter(F.col("reason").isNull())
            .select(*wanted)
            .dropDuplicates(POSITION))


def click_rejects(records: DataFrame) -> DataFrame:
    """Every distinct record that does not decode to a click, with the first reason."""
    return (decode_records(records)
            .filter(F.col("reason").isNotNull())
            .select(*POSITION, "reason", "line")
            .dropDuplicates(POSITION))


def expand_periods(clicks: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per click and grain with its period label (hour, day, month; UTC)."""
    keep = keep if keep is not None else ["user_id", "channel_id", "weight"]
    return clicks.select(*POSITION, F.inline(periods_array(F.col("event_time"))), *keep)


def envelope_text(body: Column, received_at: Column) -> Column:
    """``{"count":1,"message":<body as a JSON string>,"timeStamp":<receive ms>}``."""
    return F.to_json(
        F.struct(F.lit(1).alias("count"),
                 body.alias("message"),
                 F.unix_millis(received_at).alias("timeStamp")),
        {"ignoreNullFields": "false"})


def wrap_clicks(posted: DataFrame) -> DataFrame:
    """Wrap each posted body, unchecked, in an envelope with count 1 and the receive time."""
    return posted.select("request_id",
                         envelope_text(F.col("body"), F.col("received_at")).alias("envelope"))


def body_user_key(body: Column) -> Column:
    """The body's ``userID`` as decimal text when the body is a JSON object holding an
    integer or integer text there; null otherwise."""
    uid = F.get_json_object(body, "$.userID")
    return F.when(is_json_object(body) & is_integer_text(uid),
                  uid.try_cast("decimal(38,0)").cast("string"))


def publish_clicks(posted: DataFrame) -> DataFrame:
    """Topic records for click envelopes, keyed by user so a user's clicks share a partition."""
    return posted.select(
        "request_id",
        body_user_key(F.col("body")).alias("record_key"),
        envelope_text(F.col("body"), F.col("received_at")).alias("value"))
