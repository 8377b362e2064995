import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from triplake import schemas
from triplake.operators import messages

# Synthetic message bodies, most of them intentionally invalid.
MESSAGE_BODIES = [
    '{"input_path": "a"}',
    ' {\n "x": [1, {"input_path": 2}],\n "input_path": " "}\n',
    '{"input\\u005fpath": "l\\u00ednea\\/b"}',
    '{"input_path": "a", "input_path": "b"}',
    '{"x": {"a": 1, "a": 2}, "input_path": "0"}',
    '{"x": "' + "y" * 60_000 + '", "input_path": "a"}',
    "{}",
    '{"Input_Path": "a"}',
    '{"job": {"input_path": "a"}}',
    '{"seal": 5, "input_path": "a"}',
    '{"seal": {"a": []}, "input_path": "a"}',
    '{"input_path": "línea €"}',
    '{"input_path": "\\ud83d\\ude95"}',
    '{"input_path": "é", "input_path": "ü"}',
    '{"input_path": {"é": 1, "ü": 2}}',
    *(
        f'{{"input_path": {value}}}'
        for value in 'null false true 0 -0 0.00 -0.0 0e5 5 1e999 "" [] {} [0] {"a":1} NaN 01'.split()
    ),
    "",
    "null",
    "5",
    '"a"',
    "[]",
    '[{"input_path": "a"}]',
    '{"input_path":',
    "{'input_path': 'a'}",
    '{"input_path": "a",}',
    '{"input_path": "a"} x',
    '{"input_path": "a"}]',
    '{"input_path": "a"}{}',
    '{"input_path": "a"},{"seal": "1"}]',
    '{"x": "\\q", "input_path": "a"}',
    '{"x": "a\nb"}',
    '{"x": Infinity, "input_path": "a"}',
    '{input_path: "a"}',
    '{"input_path": "a" /* note */}',
]

TEXT = st.text(st.characters(exclude_categories=["Cs"]), max_size=5)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXT,
    lambda children: (
        st.lists(children, max_size=2)
        | st.dictionaries(st.just("input_path") | TEXT, children, max_size=2)
    ),
    max_leaves=4,
)
JSON_DOCUMENTS = (st.fixed_dictionaries({"input_path": JSON_VALUES}) | JSON_VALUES).map(
    json.dumps
)
MUTATED_DOCUMENTS = st.builds(
    lambda text, trim_length, suffix: text[: len(text) - trim_length] + suffix,
    JSON_DOCUMENTS,
    st.integers(0, 2),
    TEXT,
)


def get_expected_route(body: str) -> tuple[str, str | None]:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "malformed", None
    if not isinstance(document, dict):
        return "malformed", None
    path = document.get("input_path")
    if not path:
        return "skipped", None
    return ("runnable", path) if isinstance(path, str) else ("malformed", None)


def assert_routes_match_expected(spark, bodies):
    message_rows = [
        {"message_key": f"{index}.json", "body": body}
        for index, body in enumerate(bodies)
    ]
    routed_rows = messages.route_messages(
        make_df(spark, schemas.MESSAGES, message_rows)
    ).collect()
    actual = {
        bodies[int(row.message_key[:-5])]: (row.route, row.input_path)
        for row in routed_rows
    }
    assert actual == {body: get_expected_route(body) for body in bodies}


def test_routing_matches_strict_json_parser(spark):
    assert_routes_match_expected(spark, MESSAGE_BODIES)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_DOCUMENTS | MUTATED_DOCUMENTS, min_size=40, max_size=60))
def test_routing_of_generated_bodies_matches_strict_json_parser(spark, bodies):
    assert_routes_match_expected(spark, bodies)
