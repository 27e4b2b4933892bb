"""Fixed record schemas.

Every payload leaf is a nullable string, coordinates included: the topics carry
JSON whose numbers must keep their digits, so nothing is parsed into numeric
types. The only nesting is the list of locations inside a profile record.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic names used by the live job.
USERS_TOPIC = "users"
LOCATIONS_TOPIC = "users-location"
PROFILES_TOPIC = "users-data"
LOCATION_LISTS_TOPIC = "location-lists"

# Payload field names, in wire order.
USER_FIELDS = ("id", "first_name", "last_name", "user_address")
LOCATION_FIELDS = ("id", "lat", "lng", "user_id")
PROFILE_FIELDS = USER_FIELDS + ("user_locations",)

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

USER = T.StructType([T.StructField(f, T.StringType()) for f in USER_FIELDS])
LOCATION = T.StructType([T.StructField(f, T.StringType()) for f in LOCATION_FIELDS])
LOCATION_LIST = T.ArrayType(LOCATION)
PROFILE = T.StructType(
    [T.StructField(f, T.StringType()) for f in USER_FIELDS]
    + [T.StructField("user_locations", LOCATION_LIST)]
)

PROFILE_STORE = T.StructType(
    list(PROFILE.fields) + [T.StructField("updated_at", T.TimestampType())]
)

# Columns every decoded record carries from its envelope.
RECORD_META = ("partition", "offset", "timestamp")
