"""Explicit schemas of the stored tables and of the tables the jobs write.

Nothing is inferred: every read names its schema, so a drifted file fails
loudly instead of silently changing types.
"""

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()


def _schema(*cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


REGISTRY = _schema(("key", S), ("fields", T.MapType(S, S, True)))

FEED_POLLS = _schema(
    ("feed_id", S), ("poll_ts", TS), ("landed_ts", TS), ("status", I), ("body", S)
)

LINKED_PAGES = _schema(("url", S), ("status", I), ("fetch_ts", TS), ("body", S))

IMAGE_PAGES = _schema(("url", S), ("status", I), ("fetch_ts", TS), ("content", T.BinaryType()))

FEED_STATE = _schema(("feed_key", S), ("md5", S))

CONTENT_STATE = _schema(
    ("content_key", S), ("md5", S), ("title", S), ("view_uri", S),
    ("update_token", S), ("source_url", S), ("feeds", T.MapType(S, S, True)),
)

POST_LEDGER = _schema(
    ("delivered_key", S), ("post_id", L), ("location", S), ("title", S),
    ("md5", S), ("sequence", I),
)

CATEGORY_LEDGER = _schema(("delivered_key", S), ("cat_id", I), ("cat_name", S))

IMAGE_LEDGER = _schema(
    ("delivered_key", S), ("guid", S), ("media_id", L), ("location", S),
    ("post_id", L), ("name", S), ("complete", B),
)

DELIVERY_LOG = _schema(
    ("log_id", L), ("delivered_key", S), ("site", S), ("step", S), ("method", S),
    ("endpoint", S), ("attempt", I), ("code", I), ("result", S), ("location", S),
    ("sent_ts", TS),
)

ERROR_LOG = _schema(
    ("error_id", L), ("stage", S), ("feed_key", S), ("content_key", S),
    ("pointer_key", S), ("delivered_key", S), ("message", S), ("host", S), ("ts", TS),
)

TABLES = {
    "registry": REGISTRY,
    "feed_polls": FEED_POLLS,
    "linked_pages": LINKED_PAGES,
    "image_pages": IMAGE_PAGES,
    "feed_state": FEED_STATE,
    "content_state": CONTENT_STATE,
    "post_ledger": POST_LEDGER,
    "category_ledger": CATEGORY_LEDGER,
    "image_ledger": IMAGE_LEDGER,
    "delivery_log": DELIVERY_LOG,
    "error_log": ERROR_LOG,
}

# Requests planned by earlier runs but not yet confirmed by a site: a later
# run treats these posts as existing and these categories as added.
PLANNED_POSTS = _schema(("delivered_key", S), ("batch_id", L))
PLANNED_CATEGORIES = _schema(("delivered_key", S), ("cat_id", I), ("batch_id", L))

# Final create_post response per (delivered_key, endpoint), kept between stream batches.
CREATE_FINALS = T.StructType(
    [
        T.StructField("delivered_key", S),
        T.StructField("endpoint", S),
        T.StructField("r", _schema(("attempt", I), ("sent_ts", TS), ("log_id", L), ("code", I),
                                   ("result", S), ("location", S))),
    ]
)

STATE_SCHEMAS = {
    "feed_state": FEED_STATE,
    "content_state": CONTENT_STATE,
    "post_ledger": POST_LEDGER,
    "category_ledger": CATEGORY_LEDGER,
    "image_ledger": IMAGE_LEDGER,
    "planned_posts": PLANNED_POSTS,
    "planned_categories": PLANNED_CATEGORIES,
    "create_finals": CREATE_FINALS,
}

# Error rows produced by a run, before they are appended to error_log.
ERRORS = _schema(
    ("stage", S), ("feed_key", S), ("poll_ts", TS), ("content_key", S),
    ("pointer_key", S), ("delivered_key", S), ("message", S),
)

# Planned requests to a site, written before anything is sent.
REQUESTS = _schema(
    ("delivered_key", S), ("step", S), ("method", S), ("endpoint", S), ("body", S),
)

# The requests a pass planned are committed with its state, so a replayed
# batch publishes exactly the requests its committed state belongs to.
STATE_SCHEMAS["requests"] = REQUESTS

# Responses of a site, one row per attempt.
RESPONSES = _schema(
    ("delivered_key", S), ("step", S), ("method", S), ("endpoint", S),
    ("attempt", I), ("code", I), ("result", S), ("location", S), ("sent_ts", TS),
)
