"""Classroom events: JSON room and RTC events, and four legacy text formats.

Current lines look like ``- [RoomEvent]  {json}`` or ``- [RtcEvent]<TAB>{json}``
and are parsed in one scan into one table, switched on the marker before the
JSON. Legacy lines are space- or tab-separated; each is tried as an RTC
event, a room event, an RTC device list and a close event, in that order, and
a line that matches an earlier format but fails it is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logetl.functions.json import json_object
from logetl.functions.session import per_session
from logetl.functions.text import body_of, day_key, first_chars, jvm_split, jvm_trim, plain_int, utc_millis
from logetl.operators.checked import REASON, computed_once, first_failure, kept_message
from logetl.operators.filters import contains_any
from logetl.sources.logs import LOG_KEY, field

STORE = "classroom"
LEGACY_STORE = "classroom-legacy"

ROOM = "RoomEvent"
RTC = "RtcEvent"
RTC_LIST = "RtcList"
ON_CLOSE = ">>>onClose!"

# Columns of the classroom dataset, in record order.
CLASSROOM_COLUMNS = [
    "date_time",
    "log_type",
    "lesson_plan_id",
    "user_id",
    "user_type",
    "user_name",
    "action",
    "current_rtc",
    "channel",
    "channel_type",
    "course_status",
    "course_name",
    "user_agent",
]

# Columns of the legacy classroom rows, in record order.
LEGACY_COLUMNS = [
    "log_type",
    "origin_date_time",
    "date_time",
    "lesson_plan_id",
    "course_status",
    "course_name",
    "user_id",
    "user_name",
    "user_type",
    "action",
    "current_rtc",
    "voice_set_str",
    "video_set_str",
    "channel",
    "channel_type",
    "user_agent",
    "device_id",
    "message_size",
]


def _blank() -> Column:
    return F.lit("")


def _null_text(value: Column) -> Column:
    """A value printed the JVM way: NULL prints as ``null``."""
    return F.coalesce(value, F.lit("null"))


@per_session
def _classroom_columns() -> tuple[list, list, list]:
    split = [jvm_split(body_of(field("message")), r"[\t ]\{").alias("p")]
    p = F.col("p")
    head = F.get(p, 0)
    kind = F.when(head.contains(ROOM), F.lit("roomevent")).when(head.contains(RTC), F.lit("rtcevent"))
    parse = [kind.alias("log_type"), json_object(F.concat(F.lit("{"), jvm_trim(F.get(p, 1)))).alias("e")]
    e = F.col("e")
    room = F.col("log_type") == "roomevent"
    client = jvm_split(e["clientId"], "_")
    lesson = plain_int(e["lessonPlanId"])
    user = F.when(room, plain_int(F.get(client, 1))).otherwise(plain_int(e["userId"]))
    user_type = F.when(room, plain_int(F.get(client, 2))).otherwise(plain_int(e["userType"]))
    date_time = e["currentTimeStamp"]
    agent = F.when(e["osName"] == "", _blank()).otherwise(
        F.concat_ws("|", _null_text(e["osName"]), _null_text(e["clientName"]), _null_text(e["clientVersion"]))
    )
    reason = first_failure(
        (F.size(p) < 2, "pieces"),
        (e.isNull(), "json"),
        (date_time.isNull() | (date_time == ""), "time"),
        (lesson.isNull() | user.isNull() | user_type.isNull(), "ids"),
    )
    final = [
        *LOG_KEY,
        "arrival_time",
        "log_time",
        field("time").alias("log_time_text"),
        date_time.alias("date_time"),
        "log_type",
        lesson.alias("lesson_plan_id"),
        user.alias("user_id"),
        user_type.alias("user_type"),
        F.when(room, _blank()).otherwise(e["userName"]).alias("user_name"),
        F.when(room, e["eventName"]).otherwise(e["desc"]).alias("action"),
        F.when(room, _blank()).otherwise(e["source"]).alias("current_rtc"),
        F.when(room, _blank()).otherwise(e["label"]).alias("channel"),
        F.when(room, _blank()).otherwise(e["status"]).alias("channel_type"),
        F.when(room, e["lessonState"]).otherwise(_blank()).alias("course_status"),
        F.when(room, e["lessonPlanName"]).otherwise(_blank()).alias("course_name"),
        F.when(room, agent).otherwise(_blank()).alias("user_agent"),
        utc_millis(date_time).alias("timestamp"),
        day_key(date_time).alias("dt"),
        reason.alias(REASON),
    ]
    return split, parse, final


def check_classroom(logs: DataFrame) -> DataFrame:
    """Room and RTC events from classroom JSON lines, in one scan.

    A line whose marker appears only inside the JSON gets ``log_type`` NULL
    and is neither a row nor a reject.
    """
    split, parse, final = _classroom_columns()
    logs = logs.where((F.col("logstore") == STORE) & contains_any(field("message"), [RTC, ROOM]))
    pieces = computed_once(logs, [*LOG_KEY, "arrival_time", "log_time", "contents"], split)
    parsed = computed_once(pieces, [*LOG_KEY, "arrival_time", "log_time", "contents", "p"], parse)
    return parsed.where(F.col("log_type").isNotNull()).select(*final)


@per_session
def _legacy_columns() -> tuple[list, list, list]:
    body = body_of(field("message"))
    split = [body.alias("body"), jvm_split(body, "[\t ]").alias("t")]
    t = F.col("t")
    head = F.get(t, 0)
    kind = (
        F.when(head.contains(RTC), F.lit("rtcevent"))
        .when(head.contains(ROOM), F.lit("roomevent"))
        .when(head.contains(RTC_LIST), F.lit("rtclist"))
        .otherwise(F.lit("onclose"))
    )
    closing = jvm_split(jvm_trim(F.get(F.split(F.col("body"), ON_CLOSE, -1), 1)), " ")
    parse = [kind.alias("log_type"), jvm_split(F.col("body"), "\t").alias("tabs"), closing.alias("u")]
    tabs, u, log_type = F.col("tabs"), F.col("u"), F.col("log_type")
    n, n_tabs = F.size(t), F.size(tabs)
    room_user = jvm_split(F.get(t, 2), "_")
    close_user = jvm_split(F.get(u, 2), "_")
    close_null = F.get(u, 2) == "null"

    def by_kind(rtc: Column, room: Column, rtc_list: Column, close: Column) -> Column:
        return (
            F.when(log_type == "rtcevent", rtc)
            .when(log_type == "roomevent", room)
            .when(log_type == "rtclist", rtc_list)
            .otherwise(close)
        )

    lesson = by_kind(plain_int(F.get(t, 1)), plain_int(F.get(t, 1)), plain_int(F.get(tabs, 1)), plain_int(F.get(u, 1)))
    user = by_kind(
        plain_int(F.get(t, 2)),
        plain_int(F.get(room_user, 1)),
        plain_int(F.get(tabs, 2)),
        F.when(close_null, F.lit(0)).otherwise(plain_int(F.get(close_user, 1))),
    )
    user_type = by_kind(
        plain_int(F.get(t, 3)),
        plain_int(F.get(room_user, 2)),
        plain_int(F.get(tabs, 3)),
        F.when(close_null, F.lit(-1)).otherwise(plain_int(F.get(close_user, 2))),
    )
    channel_type = F.when(log_type == "rtcevent", plain_int(F.get(t, 9))).otherwise(F.lit(-1))
    t7 = F.get(t, 7)
    agent = (
        F.when(t7.contains("Windows"), F.concat_ws("|", _null_text(t7), _null_text(F.get(t, 8))))
        .when(t7 == "N", _blank())
        .otherwise(F.concat_ws("|", _null_text(t7), _null_text(F.get(t, 9)), _null_text(F.get(t, 10))))
    )
    device = by_kind(
        _blank(),
        F.when(F.get(t, 13) == "N", _blank()).otherwise(F.get(t, 13)),
        _blank(),
        F.when(close_null, _blank()).otherwise(F.get(u, 3)),
    )
    voice = F.when((log_type == "rtclist") & (n_tabs == 7), F.get(tabs, 5)).otherwise(_blank())
    video = (
        F.when((log_type == "rtclist") & (n_tabs == 7), F.get(tabs, 6))
        .when((log_type == "rtclist") & (n_tabs == 6), F.get(tabs, 5))
        .otherwise(_blank())
    )
    rtc = log_type == "rtcevent"
    room = log_type == "roomevent"
    date_time = first_chars(field("time"), 19)
    enough = by_kind(n >= 10, n >= 14, n_tabs >= 5, F.col("body").contains(ON_CLOSE))
    named = lambda user: F.coalesce(F.size(user), F.lit(0)) >= 3
    named_user = by_kind(F.lit(True), named(room_user), F.lit(True), F.coalesce(close_null, F.lit(False)) | (named(close_user) & device.isNotNull()))
    reason = first_failure(
        (date_time.isNull(), "time"),
        (~enough | ~named_user, "missing"),
        (lesson.isNull() | user.isNull() | user_type.isNull() | channel_type.isNull(), "number"),
    )
    final = [
        *LOG_KEY,
        "arrival_time",
        "log_time",
        "log_type",
        field("time").alias("origin_date_time"),
        date_time.alias("date_time"),
        lesson.alias("lesson_plan_id"),
        F.when(room, F.get(t, 3)).otherwise(_blank()).alias("course_status"),
        F.when(room, F.get(t, 4)).otherwise(_blank()).alias("course_name"),
        user.alias("user_id"),
        F.when(rtc, F.get(t, 4)).when(log_type == "rtclist", F.get(tabs, 4)).otherwise(_blank()).alias("user_name"),
        user_type.alias("user_type"),
        F.when(rtc | room, F.get(t, 5)).otherwise(_blank()).alias("action"),
        F.when(rtc, F.get(t, 6)).otherwise(_blank()).alias("current_rtc"),
        voice.alias("voice_set_str"),
        video.alias("video_set_str"),
        F.when(rtc, F.get(t, 7)).otherwise(_blank()).alias("channel"),
        channel_type.alias("channel_type"),
        F.when(room, agent).otherwise(_blank()).alias("user_agent"),
        device.alias("device_id"),
        F.lit(0).alias("message_size"),
        utc_millis(date_time).alias("timestamp"),
        day_key(date_time).alias("dt"),
        kept_message(),
        reason.alias(REASON),
    ]
    return split, parse, final


#: Columns of the daily dataset that the JSON job and the legacy job both write.
SHARED_COLUMNS = [*LEGACY_COLUMNS, "timestamp", "dt"]


def shared_rows(checked: DataFrame) -> DataFrame:
    """Accepted events of either format in the columns and types of their common dataset.

    A column that a format lacks is null, and ``channel_type`` is text.
    """
    text = lambda name: F.col(name).cast("string") if name in checked.columns else F.lit(None).cast("string")
    kinds = {"channel_type": text("channel_type"), "message_size": text("message_size").cast("int")}
    kinds |= {name: text(name) for name in SHARED_COLUMNS if name not in checked.columns and name not in kinds}
    return checked.where(F.col(REASON).isNull()).select(*[kinds.get(c, F.col(c)).alias(c) for c in SHARED_COLUMNS])


def check_classroom_legacy(logs: DataFrame) -> DataFrame:
    """The four legacy formats in one scan; each log gives at most one row."""
    split, parse, final = _legacy_columns()
    logs = logs.where(
        (F.col("logstore") == LEGACY_STORE)
        & contains_any(field("message"), [RTC, ROOM, RTC_LIST, ">>>onClose"])
    )
    tokens = computed_once(logs, [*LOG_KEY, "arrival_time", "log_time", "contents"], split)
    parts = computed_once(tokens, [*LOG_KEY, "arrival_time", "log_time", "contents", "body", "t"], parse)
    return parts.select(*final)
