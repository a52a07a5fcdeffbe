"""Explicit schemas for all of the library's inputs, to avoid the cost of schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*base_fields: StructField, **fields: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


# Measurements recorded by the tracking system for each pitch.
MEASURES = (
    "start_speed",
    "spin_rate",
    "extension",
    "ax",
    "az",
    "x0",
    "z0",
    "vx0",
    "vy0",
    "vz0",
)

# A pitch record as delivered by the tracking provider.
DELIVERED_PITCH_SCHEMA = _struct(
    pitch_id=LongType(),
    game_pk=LongType(),
    game_date=DateType(),
    inning_half=StringType(),
    at_bat=IntegerType(),
    pitch_number=IntegerType(),
    pitcher_id=LongType(),
    pitcher_hand=StringType(),
    batter_id=LongType(),
    batter_hand=StringType(),
    pitch_type=StringType(),
    **dict.fromkeys(MEASURES, DoubleType()),
    balls=IntegerType(),
    strikes=IntegerType(),
    play_description=StringType(),
    event_type=StringType(),
)

PITCH_SCHEMA = _struct(*DELIVERED_PITCH_SCHEMA, loaded_at=TimestampType())

PITCH_REVISION_SCHEMA = _struct(
    *_struct(
        revision_id=LongType(), revised_at=TimestampType(), withdrawn=BooleanType()
    ),
    *DELIVERED_PITCH_SCHEMA,
)

RUN_VALUE_SCHEMA = _struct(
    event=StringType(),
    balls=IntegerType(),
    strikes=IntegerType(),
    delta_run_exp=DoubleType(),
)

TEXT_LINE_SCHEMA = _struct(
    line_id=LongType(),
    file_name=StringType(),
    line_no=IntegerType(),
    line_text=StringType(),
)

SCHEDULE_RESPONSE_SCHEMA = _struct(
    response_id=LongType(),
    fetched_at=TimestampType(),
    sport_id=IntegerType(),
    start_date=DateType(),
    end_date=DateType(),
    http_status=IntegerType(),
    body=StringType(),
)

MESSAGE_SCHEMA = _struct(
    msg_offset=LongType(),
    msg_partition=IntegerType(),
    topic=StringType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    msg_timestamp=TimestampType(),
    timestamp_type=IntegerType(),
)

_GAME_SIDE_SCHEMA = _struct(team=_struct(id=IntegerType(), name=StringType()))

# The fields parsed from a game's JSON; all other keys are passed through unparsed.
GAME_SCHEMA = _struct(
    gamePk=LongType(),
    gameDate=StringType(),
    teams=_struct(away=_GAME_SIDE_SCHEMA, home=_GAME_SIDE_SCHEMA),
)
