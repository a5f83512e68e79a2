"""JSON message encoding, decoding and classification.

Messages carry one trajectory record as a UTF-8 JSON object. The encoder
writes all nine keys, nulls as JSON null and NaN as a bare ``NaN`` token, as
the producer's serializer does. The decoder is Spark's JSON reader against the
fixed record schema, made strict about what counts as one object and about the
JSON type of every field. All of it is built-in expressions, without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficflow.schema import RECORD_FIELDS, TRAJECTORY_SCHEMA, subschema

# Precedes text values while a message is parsed, as other JSON values can't begin with it.
_MARK = "="

# Bytes, one character each, that belong to no well-formed UTF-8 sequence.
_TAIL = r"[\x80-\xBF]"
_FOUR = rf"(?:\xF0[\x90-\xBF]|[\xF1-\xF3]{_TAIL}|\xF4[\x80-\x8F]){_TAIL}{{2}}"
_THREE = rf"(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF]{_TAIL}|\xED[\x80-\x9F]){_TAIL}"
_TWO = rf"[\xC2-\xDF]{_TAIL}"
_BAD_BYTE = (
    rf"(?!{_TWO}|{_THREE}|{_FOUR})(?<!(?={_TWO}|{_THREE}|{_FOUR})[\xC2-\xF4])"
    rf"(?<!(?={_THREE}|{_FOUR})[\xE0-\xF4].)(?<!(?={_FOUR})[\xF0-\xF4]..)[\x80-\xFF]"
)

# Decode-failure classes, in the order they are tested.
MESSAGE_CLASSES = ("null_value", "empty", "invalid_utf8", "not_object", "missing_fields", "ok")


def _json_text(c: Column) -> Column:
    """A string column as a JSON string literal, or ``null``."""
    wrapped = F.to_json(F.array(c))
    return wrapped.substr(F.lit(2), F.length(wrapped) - F.lit(2))


def _json_number(c: Column, kind: T.DataType) -> Column:
    """A numeric column as a JSON number token; NaN as bare NaN; null as null."""
    text = c.cast("string")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        text = F.when(F.isnan(c), F.lit("NaN")).otherwise(text)
    return F.coalesce(text, F.lit("null"))


def encode_record(fields=TRAJECTORY_SCHEMA) -> Column:
    """The JSON text of one record: every field by name, in schema order."""
    parts = []
    for i, field in enumerate(fields.fields):
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            token = _json_text(c)
        else:
            token = _json_number(c, field.dataType)
        parts.append(F.lit(("{" if i == 0 else ",") + f'"{field.name}":'))
        parts.append(token)
    parts.append(F.lit("}"))
    return F.concat(*parts)


def encode_records(df, fields=TRAJECTORY_SCHEMA):
    """Append ``value``: each row encoded as UTF-8 JSON bytes."""
    return df.withColumn("value", encode_record(fields).cast("binary"))


def _as_text(value: Column) -> Column:
    """Message bytes as text, with U+FFFD for each byte that is not valid UTF-8."""
    text = value.cast("string")
    mended = F.regexp_replace(F.decode(value, "ISO-8859-1"), F.lit(_BAD_BYTE), F.lit("\u00ef\u00bf\u00bd"))
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(mended, "ISO-8859-1").cast("string"))


def _once(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _plain_keys(text: Column) -> Column:
    """``text`` with the letters of the record's keys as themselves where JSON escapes stand for them."""
    plain = text
    for letter in sorted(set("".join(RECORD_FIELDS))):
        plain = F.regexp_replace(plain, rf"(?<!\\)((?:\\\\)*)\\u00(?i:{ord(letter):02x})", f"$1{letter}")
    return F.when(text.contains("\\u00"), plain).otherwise(text)


def _text_fields(fields: T.StructType) -> list[str]:
    return [f.name for f in fields.fields if isinstance(f.dataType, T.StringType)]


def _unmarked(row: Column, fields: T.StructType) -> Column:
    """The fields of a parsed row; text without a mark comes from another JSON type and is null."""
    return F.struct(*[
        F.when(row[f.name].startswith(_MARK), F.substring(row[f.name], 2, 2**31 - 1)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else row[f.name].alias(f.name) for f in fields.fields])


def _decode_any(value: Column, fields: T.StructType) -> Column:
    """The record of a message of any form.

    The message is parsed inside an outer object whose last key is only reached if
    nothing follows the message. A message that ends the outer object itself gives it
    more keys. Numbers of text fields become marked text, digits as written. The patterns
    only match real keys: inside a JSON string every quote follows a backslash.
    """
    text_value = r'("(?:' + "|".join(fields.names) + r')"\s*:\s*")'
    marked = F.regexp_replace(_plain_keys(_as_text(value)), text_value, f"$1{_MARK}")
    if texts := _text_fields(fields):
        number = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])"
        marked = F.regexp_replace(marked, rf'("(?:{"|".join(texts)})"\s*:\s*){number}', f'$1"{_MARK}$2"')
    outer = T.StructType([T.StructField("message", T.ArrayType(fields)), T.StructField("complete", T.BooleanType())])

    def one_object(text: Column) -> Column:
        finite = F.regexp_replace(text, r"\b(NaN|Infinity|INF)\b", "0")  # json_object_keys knows no other numbers
        keys = F.json_object_keys(finite) == F.array(F.lit("message"), F.lit("complete"))
        return F.when(keys, F.from_json(text, outer, {"allowSingleQuotes": "false"}))

    def record(parsed: Column) -> Column:
        row = F.get(parsed["message"], F.lit(0))
        return F.when(parsed["complete"] & (F.size(parsed["message"]) == 1) & row.isNotNull(), _unmarked(row, fields))

    wrapped = F.concat(F.lit('{"message":['), marked, F.lit('],"complete":true}'))
    return _once(_once(wrapped, one_object), record)


def _was_text(x: Column, name: str, text: Column) -> Column:
    """Whether the parsed value ``x`` of field ``name`` is text in the message too, where no quote is escaped."""
    quoted = [text.contains(F.concat(F.lit(f'"{name}":{space}"'), x, F.lit('"'))) for space in (" ", "")]
    return quoted[0] | quoted[1] | ~x.rlike(r'\A[-+0-9tfNI"\[{]')


def decode_values(value="value", fields: tuple[str, ...] | None = None) -> Column:
    """Struct of the decoded record fields for a ``value`` column.

    A field that is missing, null or of another JSON type is null, the rest kept; a
    number in a text field gives its digits as written. A value that is not exactly
    one JSON object gives a null struct. Pass ``fields`` to parse only those keys;
    Spark cannot prune the fields of a ``from_json`` result on its own.

    The reader alone would accept text after the object, turn any JSON value into text
    and read text like "NaN" as a number. So what it returns is only taken where the
    message is one flat object and these fields have the right types in it; all else is
    parsed again by stricter and slower means.
    """
    schema = subschema(*fields) if fields else TRAJECTORY_SCHEMA
    col = F.col(value) if isinstance(value, str) else value
    checked = T.StructType([*schema.fields, T.StructField("_malformed", T.StringType())])
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_malformed"}
    text = col.cast("string")
    flat = F.is_valid_utf8(text) & text.rlike(r'\A\{[^{}\\]*(?:\\[^"{}][^{}\\]*)*+\}\z')

    def record(row: Column) -> Column:
        plain = row.isNotNull() & row["_malformed"].isNull()
        for name in _text_fields(schema):
            plain &= row[name].isNull() | _was_text(row[name], name, text)
        for field in schema.fields:
            if isinstance(field.dataType, T.DoubleType):
                x = row[field.name]
                plain &= x.isNull() | (F.abs(x) < float("inf")) | ~text.rlike('(?:NaN|Infinity|INF)"')
        same = F.struct(*[row[name].alias(name) for name in schema.names])
        return F.when(plain, same).otherwise(_decode_any(col, schema))

    return _once(F.when(flat, F.from_json(text, checked, options)), record)


def classify_message(value="value") -> Column:
    """The first decode-failure class that applies to a message value.

    null_value, empty, invalid_utf8, not_object (not one complete JSON
    object), missing_fields (decoded t, link or v null, mistyped counting as
    null) or ok.
    """
    col = F.col(value) if isinstance(value, str) else value
    return (
        F.when(col.isNull(), F.lit("null_value"))
        .when(F.length(col) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(col.cast("string")), F.lit("invalid_utf8"))
        .otherwise(_once(decode_values(col, ("t", "link", "v")), lambda r: (
            F.when(r.isNull(), F.lit("not_object"))
            .when(r["t"].isNull() | r["link"].isNull() | r["v"].isNull(), F.lit("missing_fields"))
            .otherwise(F.lit("ok"))
        )))
    )
