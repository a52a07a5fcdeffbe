"""Lossless fallback JSON parser with no size limits, for the rare rows Spark cannot handle.

Spark's parser rejects very long numbers, keys and strings, deep nesting and duplicate keys, and it
converts numbers through doubles. This parser stores each value as a span of the source text.
"""

import json
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

from moundline.session import pickle_module_by_value

pickle_module_by_value(__name__)

# JSON tokens, with optional leading whitespace.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_TOKEN_PATTERN = re.compile(
    rf"[ \t\n\r]*+(?:(?P<string>{_STRING_PATTERN})|(?P<boolean>true|false)|(?P<null>null)"
    r"|(?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
    r"|(?P<object>\{)|(?P<array>\[)|(?P<sign>[\]},:])|(?P<end>\Z))"
)
_CLOSING_BRACKETS = {"object": "}", "array": "]"}

# Conservative limits that Spark's parser always accepts.
_MAX_NESTING_DEPTH = 100
_MAX_TOKEN_LENGTHS = {"number": 100, "key": 10_000, "string": 19_000_000}
_PLACEHOLDERS = {"number": "0.5", "string": '""', "object": "{}", "array": "[]"}


@dataclass
class Value:
    """A parsed JSON node: its type, its span in the source, and its children by key or index."""

    kind: str
    start: int
    end: int
    members: dict[str | int, "Value"] = field(default_factory=dict)

    def listed(self, key: str) -> list["Value"]:
        """Return the elements of the array at `key`, or an empty list if there is no array."""
        member = self.members.get(key)
        return (
            list(member.members.values()) if member and member.kind == "array" else []
        )


def parse_object(text: str) -> Value | None:
    """Parse a single well-formed JSON object, or return None. Duplicate keys use the last value."""
    sentinel = Value("outside", 0, 0)
    stack = [sentinel]
    expected = "value"
    can_close = False
    position = 0
    key = None
    while token := _TOKEN_PATTERN.match(text, position):
        kind = token.lastgroup
        position = token.end()
        parent = stack[-1]
        delimiter = token["sign"]
        if kind == "end":
            root = sentinel.members.get(0) if parent is sentinel else None
            return root if root and root.kind == "object" else None
        if delimiter and can_close and delimiter == _CLOSING_BRACKETS.get(parent.kind):
            stack.pop().end, expected = position, ","
        elif delimiter == expected and parent is not sentinel:
            expected = (
                "key" if delimiter == "," and parent.kind == "object" else "value"
            )
            can_close = False
        elif expected == "key" and kind == "string":
            key = json.loads(token[kind])
            expected = ":"
            can_close = False
        elif expected == "value" and not delimiter:
            value = Value(kind, token.start(kind), position)
            parent.members[key if parent.kind == "object" else len(parent.members)] = (
                value
            )
            expected = {"object": "key", "array": "value"}.get(kind, ",")
            can_close = True
            if kind in _CLOSING_BRACKETS:
                stack.append(value)
        else:
            return None
    return None


def within_limits(text: str, text_keys: Collection[str]) -> str | None:
    """Rewrite a well-formed JSON object so Spark parses it correctly; return None for other text.

    A number, array or object under one of `text_keys` becomes a string of its exact JSON text.
    Values too large for Spark become placeholders of the same type that cannot be read as ids.
    """

    def rewrite_value(key: str | int, value: Value, depth: int) -> str:
        if key in text_keys and value.kind in ("number", "object", "array"):
            return json.dumps(
                re.sub(rf"({_STRING_PATTERN})|\s", r"\1", text[value.start : value.end])
            )
        if (
            depth > _MAX_NESTING_DEPTH
            or value.end - value.start > _MAX_TOKEN_LENGTHS.get(value.kind, len(text))
        ):
            return _PLACEHOLDERS.get(value.kind, "null")
        members = [
            (name, rewrite_value(name, member, depth + 1))
            for name, member in value.members.items()
            if len(str(name)) <= _MAX_TOKEN_LENGTHS["key"]
        ]
        if value.kind == "object":
            return (
                "{"
                + ",".join(
                    f"{json.dumps(name)}:{member_json}" for name, member_json in members
                )
                + "}"
            )
        if value.kind == "array":
            return "[" + ",".join(member_json for _, member_json in members) + "]"
        return text[value.start : value.end]

    root = parse_object(text)
    return root and rewrite_value("", root, 0)


def iter_field_types(text: str) -> Iterator[tuple[str, str]]:
    """Yield each field's dotted path and JSON type, descending into objects but not arrays."""
    stack = [("", parse_object(text))]
    while stack:
        prefix, parent = stack.pop()
        for key, value in parent.members.items():
            path = prefix + key.encode(errors="replace").decode()
            yield path, value.kind
            if value.kind == "object":
                stack.append((f"{path}.", value))
