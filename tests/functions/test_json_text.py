import json

from hypothesis import given, settings
from hypothesis import strategies as st

from moundline.functions.json_text import parse_object, within_limits

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-99, 99)
    | st.just(1.5e-9)
    | st.text(max_size=3),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text("ab", max_size=1), inner),
    max_leaves=8,
)


def parse_json_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@settings(max_examples=1000, deadline=None, database=None)
@given(
    JSON_VALUES,
    st.integers(0, 40),
    st.integers(0, 2),
    st.text('{}[]:,"0 \\', max_size=2),
)
def test_object_parsing_matches_stdlib_on_mutated_json(
    value, offset, delete_count, insertion
):
    valid_json = json.dumps({"k": value})
    text = valid_json[:offset] + insertion + valid_json[offset + delete_count :]
    expected = parse_json_object(text)
    assert (parse_object(text) is None) == (expected is None)
    assert parse_json_object(within_limits(text, ()) or "") == expected
