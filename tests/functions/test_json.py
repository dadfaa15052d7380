import pytest

from tabulith.functions.json import (
    JsonField,
    parse_object,
    strip_code_fences,
    to_json_object,
)


@pytest.fixture
def read(frame):
    def extract_values(method, values):
        df = frame("text string", *[(f'{{"a": {value}}}',) for value in values])
        result_df = df.withColumn("parsed", parse_object("text")).select(
            method(JsonField("text", "parsed", "a"))
        )
        return dict(zip(values, (result for (result,) in result_df.collect())))

    return extract_values


def test_parse_object_accepts_only_a_single_strict_json_object(frame):
    valid = ["{}", ' \t{"a": [1, {"b": null}]}\r\n', '{"a": "}]"}']
    # Synthetic replies that are deliberately malformed.
    malformed = [
        '{"a": 1} thanks',
        '{"a": 1}{"a": 2}',
        "{},{}",
        "{}]",
        '{},"x"]',
        "Sure: {}",
        "{'a': 1}",
        '{"a": 1,}',
    ]
    invalid = [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "x\ty"}',
        '{"a": "cut',
        '{"a": 1, "a": 2}',
        "[{}]",
        "1",
        "",
        None,
    ]
    df = frame("text string", *[(text,) for text in valid + malformed + invalid])
    assert [
        row.text for row in df.filter(parse_object("text").isNotNull()).collect()
    ] == valid


@pytest.mark.parametrize(
    ("method", "cases"),
    [
        (
            JsonField.text,
            {
                '"x"': "x",
                '""': "",
                '"[1]"': "[1]",
                "7": "7",
                "2.0": "2.0",
                "true": "true",
            },
        ),
        (JsonField.text, {"null": None, "[1]": None, "{}": None}),
        (
            JsonField.text,
            {
                number: number
                for number in ("12345678.5", "1.50", "-0", "1E+2", "9" * 50)
            },
        ),
        (
            JsonField.fragment,
            {
                text: text
                for text in (
                    "[1e400]",
                    "0.1234567890123456789012",
                    '{"1":-1.50,"b":"2.50"}',
                )
            },
        ),
        (
            JsonField.fragment,
            {r'[ "a\"1.0", "\\", 1.0 , true]': r'["a\"1.0","\\",1.0,true]'},
        ),
        (
            JsonField.identifier,
            {
                "12": 12,
                "-3": -3,
                '"007"': 7,
                '"-3"': None,
                "12.0": None,
                '"no. 1"': None,
            },
        ),
        (JsonField.identifier, {"9" * 30: None, f'"{"9" * 30}"': None}),
        (
            JsonField.number,
            {
                "1.5": 1.5,
                '"2e3"': 2000.0,
                "1e22": 1e22,
                '"about 3"': None,
                '"NaN"': None,
                "true": None,
            },
        ),
        (
            JsonField.fragment,
            {
                '{"z": 1, "a": [ 2.5 ]}': '{"z":1,"a":[2.5]}',
                '"null"': '"null"',
                "null": None,
                "7": "7",
            },
        ),
        (
            JsonField.fragment,
            {
                r'["😀 é\/\n", "\\uD83D"]': r'["😀 é/\n","\\uD83D"]',
                r'"😀\""': r'"😀\""',
            },
        ),
    ],
)
def test_json_field_extracts_typed_values(read, method, cases):
    assert read(method, cases) == cases


def test_strips_code_fences(frame):
    replies_df = frame("reply string", (' ```json\r\n{\n "a": 1\n}\r\n```\t',), (None,))
    assert [
        text for (text,) in replies_df.select(strip_code_fences("reply")).collect()
    ] == ['{ "a": 1}', None]


def test_to_json_object_preserves_key_order_and_nulls(frame):
    row = (
        frame("n int, s string", (None, 'é"/'))
        .select(to_json_object({"z": "n", "a": "s"}))
        .first()
    )
    assert row[0] == r'{"z":null,"a":"é\"/"}'
