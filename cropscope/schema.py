"""Column layout of crop reports, prepared rows and requests."""

from __future__ import annotations

from pyspark.sql import types as T

#: Label columns of an observation; trimmed and encoded, compared exactly.
LABELS = ("State", "District", "Crop", "Season")
#: Measures of an observation, as doubles after parsing.
MEASURES = ("Area", "Production", "Yield")
#: The eight observation fields, in table order.
OBSERVATION_FIELDS = ("State", "District", "Crop", "Crop_Year", "Season", "Area", "Production", "Yield")
#: Landing metadata carried by raw report rows.
LANDING_FIELDS = ("src_file", "received_at")
#: Fields that must be present for a row to be kept; the year is optional.
REQUIRED_FIELDS = ("State", "District", "Crop", "Season", "Area", "Production", "Yield")

#: Clean observation rows: typed, trimmed, de-duplicated, plausible.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("State", T.StringType()),
        T.StructField("District", T.StringType()),
        T.StructField("Crop", T.StringType()),
        T.StructField("Crop_Year", T.IntegerType()),
        T.StructField("Season", T.StringType()),
        T.StructField("Area", T.DoubleType()),
        T.StructField("Production", T.DoubleType()),
        T.StructField("Yield", T.DoubleType()),
    ]
)

#: Derived columns of the prepared table, in order after the eight clean ones.
DERIVED_COLUMNS = (
    "Month",
    "Productivity_Category",
    "Decade",
    "ID",
    "State_Index",
    "District_Index",
    "Crop_Index",
    "Season_Index",
)
PREPARED_COLUMNS = OBSERVATION_FIELDS + DERIVED_COLUMNS

#: Model features, in the order they are packed into the feature vector.
FEATURES = ("State_Index", "District_Index", "Crop_Index", "Season_Index", "Area", "Crop_Year", "Month")
LABEL = "Yield"

#: Raw crop reports as landed: every observation field is text.
RAW_REPORT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in OBSERVATION_FIELDS]
    + [T.StructField("src_file", T.StringType()), T.StructField("received_at", T.TimestampType())]
)

#: Crop advice requests.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("area", T.DoubleType()),
    ]
)

#: Sowing calendar: the month each season starts in.
CALENDAR_SCHEMA = T.StructType(
    [T.StructField("season", T.StringType()), T.StructField("month", T.IntegerType())]
)

#: The request form's rules.
FORM_MONTHS = (1, 3, 7, 9, 11)
FORM_MIN_AREA = 0.1
FORM_MAX_AREA = 10000.0
