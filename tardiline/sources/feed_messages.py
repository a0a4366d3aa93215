"""Parse a single GTFS-Realtime message with the protobuf runtime."""

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from google.protobuf.message import DecodeError, Message

_Field = descriptor_pb2.FieldDescriptorProto

# The subset of the GTFS-Realtime schema that is parsed, as (name, field number, type) tuples per message.
# A type wrapped in a list is a repeated field. Unsigned integers are read as signed to match Spark's types, and
# strings as bytes so that a badly encoded ID does not fail the whole snapshot.
_MESSAGE_FIELDS = {
    "FeedMessage": [("header", 1, "FeedHeader"), ("entity", 2, ["FeedEntity"])],
    "FeedHeader": [("timestamp", 3, "int64")],
    "FeedEntity": [("id", 1, "bytes"), ("trip_update", 3, "TripUpdate")],
    "TripUpdate": [
        ("trip", 1, "TripDescriptor"),
        ("stop_time_update", 2, ["StopTimeUpdate"]),
    ],
    "TripDescriptor": [("trip_id", 1, "bytes")],
    "StopTimeUpdate": [
        ("stop_sequence", 1, "int32"),
        ("arrival", 2, "StopTimeEvent"),
        ("departure", 3, "StopTimeEvent"),
        ("stop_id", 4, "bytes"),
    ],
    "StopTimeEvent": [("delay", 1, "int32"), ("uncertainty", 3, "int32")],
}


def build_feed_message_class() -> type[Message]:
    """Build the `FeedMessage` class at runtime so that no generated bindings are needed."""
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="trip_updates.proto", syntax="proto2"
    )
    for message_name, fields in _MESSAGE_FIELDS.items():
        message = file_proto.message_type.add(name=message_name)
        for name, number, field_type in fields:
            field = message.field.add(
                name=name, number=number, label=_Field.LABEL_OPTIONAL
            )
            if isinstance(field_type, list):
                field.label, field_type = _Field.LABEL_REPEATED, field_type[0]
            if field_type in _MESSAGE_FIELDS:
                field.type, field.type_name = _Field.TYPE_MESSAGE, f".{field_type}"
            else:
                field.type = _Field.Type.Value(f"TYPE_{field_type.upper()}")
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("FeedMessage"))


def parse_snapshot(
    message_class: type[Message], payload: bytes
) -> tuple[bool, int | None, int, list | None]:
    """Parse a snapshot into `(is_corrupt, feed_epoch, n_updates, entities)`, representing structs as tuples."""
    try:
        message = message_class.FromString(payload)
    except DecodeError:
        return True, None, 0, None
    entities = [
        (_decode_text(entity.id), _parse_trip_update(entity.trip_update))
        for entity in message.entity
        if entity.HasField("trip_update")
    ]
    return (
        False,
        message.header.timestamp,
        sum(len(updates) for _, (_, updates) in entities),
        entities,
    )


def _parse_trip_update(trip_update: Message) -> tuple:
    updates = [
        (
            update.stop_sequence,
            _decode_text(update.stop_id),
            _parse_stop_time_event(update.arrival),
            _parse_stop_time_event(update.departure),
        )
        for update in trip_update.stop_time_update
    ]
    return _decode_text(trip_update.trip.trip_id), updates


def _parse_stop_time_event(event: Message) -> tuple[int | None, int | None]:
    return (
        event.delay if event.HasField("delay") else None,
        event.uncertainty if event.HasField("uncertainty") else None,
    )


def _decode_text(encoded: bytes) -> str:
    return encoded.decode(errors="replace")
