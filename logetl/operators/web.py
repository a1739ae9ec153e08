"""Web access logs from the nginx edge: typed request rows.

Each log of the ``web-access`` store holds 22 nginx variables as fields. A log
is rejected unless ``status`` and ``body_bytes_sent`` are plain 32-bit integers,
``request_time`` is a decimal number (NaN allowed) and ``time_iso8601`` has at
least 19 characters. Accepted requests to internal URIs are then dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logetl.functions.session import per_session
from logetl.functions.text import DECIMAL, PLAIN_INT, day_key, utc_millis
from logetl.operators.checked import REASON, first_failure
from logetl.operators.filters import exclude_uri_prefixes
from logetl.sources.logs import LOG_KEY, field

STORE = "web-access"

# The nginx variables logged per request, in record order; arg_roomId is
# written to the column arg_room_id.
NGINX_KEYS = [
    "remote_addr",
    "upstream_addr",
    "uid_set",
    "body_bytes_sent",
    "http_uuid",
    "request_method",
    "uri",
    "http_host",
    "uid_got",
    "http_user_agent",
    "time_iso8601",
    "args",
    "arg_roomId",
    "request_time",
    "http_referer",
    "upstream_name",
    "http_x_hf_learn_session_id",
    "http_x_forwarded_for",
    "upstream_response_time",
    "http_cookie",
    "status",
    "server_protocol",
]

# URIs of internal calls, which the access dataset leaves out.
INTERNAL_URI_PREFIXES = ["/learning/in/", "/in/"]

# Columns of the web access dataset, in record order.
NGINX_COLUMNS = [
    "date_time",
    "remote_addr",
    "upstream_addr",
    "uid_set",
    "body_bytes_sent",
    "http_uuid",
    "request_method",
    "uri",
    "http_host",
    "uid_got",
    "http_user_agent",
    "time_iso8601",
    "args",
    "arg_room_id",
    "request_time",
    "http_referer",
    "upstream_name",
    "http_x_hf_learn_session_id",
    "http_x_forwarded_for",
    "upstream_response_time",
    "http_cookie",
    "status",
    "server_protocol",
]


def _column_name(key: str) -> str:
    return "arg_room_id" if key == "arg_roomId" else key


@per_session
def _nginx_columns() -> list:
    text = {key: F.coalesce(field(key), F.lit("")) for key in NGINX_KEYS}
    status, size, rtime, iso = (
        text["status"],
        text["body_bytes_sent"],
        text["request_time"],
        text["time_iso8601"],
    )
    status_int = F.when(status.rlike(PLAIN_INT), status.try_cast("int"))
    size_int = F.when(size.rlike(PLAIN_INT), size.try_cast("int"))
    rtime_ok = rtime.rlike(DECIMAL) | (rtime == "NaN")
    reason = first_failure(
        (status_int.isNull(), "status"),
        (size_int.isNull(), "body_bytes_sent"),
        (~rtime_ok, "request_time"),
        (F.length(iso) < 19, "time"),
    )
    date_time = F.translate(F.substring(iso, 1, 19), "T", " ")
    typed = {
        "status": status_int,
        "body_bytes_sent": size_int,
        "request_time": F.when(rtime_ok, rtime.try_cast("double")),
    }
    columns = [(typed.get(key, text[key])).alias(_column_name(key)) for key in NGINX_KEYS]
    return [
        *LOG_KEY,
        "arrival_time",
        "log_time",
        "source",
        date_time.alias("date_time"),
        *columns,
        reason.alias(REASON),
    ]


def check_nginx_access(logs: DataFrame) -> DataFrame:
    """Every web-access log with its typed columns and reject reason.

    Internal URIs are still present; ``nginx_access`` drops them after the checks.
    """
    return logs.where(F.col("logstore") == STORE).select(*_nginx_columns())


@per_session
def _document_columns() -> list:
    return [
        *LOG_KEY,
        "arrival_time",
        *NGINX_COLUMNS,
        utc_millis(F.col("date_time")).alias("timestamp"),
        day_key(F.col("date_time")).alias("dt"),
    ]


def upstream_counts(rows: DataFrame, minutes: int = 5) -> DataFrame:
    """Requests, server errors and retries of the web rows per time window and answering backend.

    A request that was passed on names several backends, separated by commas; the last
    one answered. Requests without a backend are left out.
    """
    answered = F.trim(F.substring_index("upstream_addr", ",", -1))
    start = F.window("timestamp", f"{minutes} minutes")["start"]
    passed_on = F.col("upstream_addr").contains(",")
    return rows.where(~answered.isin("", "-") & F.col("timestamp").isNotNull()).groupBy(
        start.alias("window_start"), answered.alias("server"), "dt"
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") >= 500, True)).alias("errors"),
        F.count(F.when(passed_on, True)).alias("retried"),
    )


def nginx_access(checked: DataFrame) -> DataFrame:
    """Accepted external requests with the document columns ``timestamp`` and ``dt``."""
    good = checked.where(F.col(REASON).isNull())
    good = exclude_uri_prefixes(good, INTERNAL_URI_PREFIXES)
    return good.select(*_document_columns())
