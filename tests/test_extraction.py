"""Test extraction of opening windows from responses. The malformed responses here are synthetic."""

import json
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from kitchenclock import (
    hours_mismatch_report,
    menu_feed_hours,
    register_functions,
    rule_feed_hours,
)
from kitchenclock.functions.payload import MAX_DEPTH
from kitchenclock.operators.current import clean_hours
from kitchenclock.operators.fetches import extract_feed_windows
from kitchenclock.operators.shapes import payload_shape_drift
from kitchenclock.operators.validation import find_payload_errors
from kitchenclock.operators.windows import (
    all_windows,
    apply_regular_hours,
    rule_hours_all_catalogs,
)
from tests.builders import (
    feed,
    fetch,
    make_menu_response,
    make_rule_response,
    wrap_blocks_json,
    wrap_rules_json,
)
from tests.comparing import assert_same_rows, collect_rows

NINE_TO_FIVE = '"startTime":"09:00","endTime":"17:00"'
SECTION = f'{{"regularHours":[{{{NINE_TO_FIVE},"daysBitArray":[true]}}]}}'
MONDAY = ("monday", "09:00", "17:00")


def wrap_menus_json(menus_json: str) -> str:
    return f'{{"data":{{"menus":{menus_json.replace("SECTION", SECTION)}}}}}'


def wrap_flags_json(flags_json: str) -> str:
    return wrap_blocks_json(f'[{{{NINE_TO_FIVE},"daysBitArray":{flags_json}}}]')


RULE_CASES = {
    "seconds are cut": (
        '[{"days_of_week":["MONDAY"],"from":"09:00:59.000","to":"17:00:00.000"}]',
        [MONDAY],
    ),
    "first day only": (
        '[{"days_of_week":["FRIDAY","SATURDAY"],"from":"18:00","to":"02:00"}]',
        [("friday", "18:00", "02:00")],
    ),
    "no day": (
        '[{"days_of_week":[],"from":"09:00","to":"17:00"}]',
        [(None, "09:00", "17:00")],
    ),
    "days as text": (
        '[{"days_of_week":"MONDAY","from":"09:00","to":"17:00"}]',
        [(None, "09:00", "17:00")],
    ),
    "no closing time": (
        '[{"days_of_week":["MONDAY"],"from":"09:00"}]',
        [("monday", "09:00", None)],
    ),
    "unpadded and object times": (
        '[{"days_of_week":["MONDAY"],"from":"9:30:00","to":{"h":17}}]',
        [("monday", "9:30:", None)],
    ),
    "numbers and booleans": (
        '[{"days_of_week":[1],"from":930,"to":false}]',
        [("1", "930", "false")],
    ),
    "text that looks like JSON": (
        '[{"days_of_week":["null"],"from":"[1]","to":"{}"}]',
        [("null", "[1]", "{}")],
    ),
    "rule that is no object": (
        '[5,{"days_of_week":["MONDAY"],"from":"09:00","to":"17:00"}]',
        [(None, None, None), MONDAY],
    ),
    "no rules": ("[]", []),
    "null rules": ("null", []),
    "rules as text": ('"[1,2]"', []),
}

MENU_CASES = {
    "first and last flag": (
        wrap_flags_json("[true,false,false,false,false,false,true]"),
        ["monday", "sunday"],
        {},
    ),
    "truthy flags": (
        wrap_flags_json('[0,1,null,"","0","false",[]]'),
        ["tuesday", "friday", "saturday", "sunday"],
        {},
    ),
    "zeros and an eighth flag": (
        wrap_flags_json("[0,0.0,0.00,-0,0e0,-0e0,false,1]"),
        [None],
        {},
    ),
    "no flags": (wrap_flags_json("[]"), [], {}),
    "flags as text": (wrap_flags_json('"1000000"'), [], {"bad_flags": 1}),
    "empty opening time": (
        wrap_blocks_json('[{"startTime":"","endTime":"17:00","daysBitArray":"1"}]'),
        [],
        {},
    ),
    "no closing time": (
        wrap_blocks_json('[{"startTime":"09:00","daysBitArray":[true]}]'),
        [],
        {},
    ),
    "null blocks": (wrap_blocks_json("[null,null,3]"), [], {"null_block": 2}),
    "hours as object": (wrap_blocks_json("{}"), [], {"bad_hours": 1}),
    "repeats stay": (
        wrap_menus_json(
            '{"a":{"sections":[SECTION,SECTION]},"b":{"sections":[SECTION]}}'
        ),
        ["monday"] * 3,
        {},
    ),
    "empty containers": (
        wrap_menus_json('{"a":{},"b":{"sections":[]},"c":{"sections":[{},SECTION]}}'),
        ["monday"],
        {},
    ),
    "menus as array": (wrap_menus_json('[{"sections":[SECTION]}]'), ["monday"], {}),
    "faulty siblings": (
        wrap_menus_json(
            '{"a":null,"b":{"sections":[null,SECTION]},"c":{"sections":"soon"},"d":{"sections":""}}'
        ),
        ["monday"],
        {"null_menu": 1, "null_section": 1, "text_sections": 1},
    ),
    "keys in another case": (wrap_menus_json('{"a":{"Sections":[SECTION]}}'), [], {}),
    "empty object": ("{}", [], {}),
    "JSON null": ("null", [], {"null_response": 1}),
    "no response": (None, [], {"null_response": 1}),
    "empty text": ("", [], {"invalid_json": 1}),
    "cut off": (wrap_flags_json("[true]")[:-1], [], {"invalid_json": 1}),
    **{
        f"tail {tail}": (wrap_flags_json("[true]") + tail, [], {"invalid_json": 1})
        for tail in ("x", "{}", ",1", "]")
    },
}


@pytest.mark.parametrize(("rules", "windows"), RULE_CASES.values(), ids=RULE_CASES)
def test_extracts_rule_windows(spark, rules, windows):
    hours_df = rule_feed_hours(feed(spark, fetch(1, wrap_rules_json(rules))))
    assert_same_rows(hours_df, [("k", "Brand", *window) for window in windows])


@pytest.mark.parametrize(
    ("response", "days", "faults"), MENU_CASES.values(), ids=MENU_CASES
)
def test_extracts_menu_windows_and_payload_errors(spark, response, days, faults):
    menu_feed = feed(spark, fetch(1, response))
    assert_same_rows(
        menu_feed_hours(menu_feed),
        [("k", "Brand", day, "09:00", "17:00") for day in days],
    )
    assert_same_rows(
        find_payload_errors(feed(spark), menu_feed),
        [("menu", 1, *error) for error in faults.items()],
    )

    register_functions(spark)
    (sql_windows,) = menu_feed.selectExpr("regular_hours(response)").first()
    assert [tuple(window) for window in sql_windows] == [
        ("09:00", "17:00", day and day.capitalize()) for day in days
    ]


def test_all_extractors_preserve_numeric_literals(spark):
    zeros = ["-0", "0.0", "0e5"]
    numbers = ["9.30", "17.00", "22.0", "1e3", "-1E+2", "0.50", *zeros]
    rules = ",".join(
        f'{{"days_of_week": [{n}, "a,1", [2.0], {n}], "from" : {n}, "to":{n}}}'
        for n in numbers
    )
    blocks = ",".join(
        f'{{"startTime" : {n}, "endTime":{n}, "daysBitArray": [1.0, 0.0]}}'
        for n in numbers
    )
    rule_feed = feed(spark, fetch(1, wrap_rules_json(f"[{rules}]")))
    menu_feed = feed(spark, fetch(1, wrap_blocks_json(f"[{blocks}]")))
    rule_windows = [(number.lower(), number, number) for number in numbers]
    menu_windows = [
        ("monday", number, number) for number in numbers if number not in zeros
    ]
    columns = ("day", "open_time", "close_time")

    assert_same_rows(
        all_windows(rule_feed, menu_feed).select(*columns), rule_windows + menu_windows
    )
    assert_same_rows(
        extract_feed_windows(rule_feed, menu_feed).select(F.inline("windows")),
        rule_windows + menu_windows,
    )
    assert_same_rows(
        apply_regular_hours(menu_feed).select(F.lower("day"), "start_time", "end_time"),
        menu_windows,
    )
    assert_same_rows(
        rule_hours_all_catalogs(rule_feed).where("day_no IN (0, 3)").select(*columns),
        rule_windows * 2,
    )


@pytest.mark.parametrize(
    ("times", "label"),
    [(('"9.30"', '"17.00"'), "In Range"), (("9.3", "17"), "Out of Range")],
)
def test_numeric_literal_format_determines_label(spark, times, label):
    rule = wrap_rules_json('[{"days_of_week":["MONDAY"],"from":9.30,"to":17.00}]')
    menu = wrap_blocks_json(
        '[{"startTime":%s,"endTime":%s,"daysBitArray":[true]}]' % times
    )
    assert (
        hours_mismatch_report(
            feed(spark, fetch(1, rule)), feed(spark, fetch(1, menu))
        ).first()[-1]
        == label
    )


def test_json_validation_is_consistent_across_jobs(spark):
    def add_extra_field(value: str) -> str:
        return f'{{"other": {value}, {make_rule_response("monday 09:00 17:00")[1:]}'

    at_max_depth, too_deep = (
        "[" * depth + "]" * depth for depth in (MAX_DEPTH - 1, MAX_DEPTH)
    )
    valid = [at_max_depth, '"\\"from\\": 1.0,"', '{"to": 1.0, "b": [2, 3]}']
    invalid = [
        too_deep,
        '{"a": 1, "a": 2}',
        *(f'{{"to": {number}}}' for number in ("09", "1.", "1.0.0", "-", "1, 2")),
    ]
    rule_feed = feed(
        spark,
        *(fetch(i, add_extra_field(value)) for i, value in enumerate(valid + invalid)),
    )
    assert rule_feed_hours(rule_feed).count() == len(valid)
    assert find_payload_errors(rule_feed, feed(spark)).count() == len(invalid)
    assert payload_shape_drift(rule_feed, feed(spark)).where(
        "json_path = '$'"
    ).first().fetches == len(valid)


def test_shape_drift_reports_every_json_path_and_type(spark):
    rng = Random(5)

    def make_json(depth: int, keys: list[str]):
        kind = rng.randrange(4) if depth else 0
        if kind == 1:
            return {
                key: make_json(depth - 1, keys)
                for key in rng.sample(keys, rng.randrange(4))
            }
        if kind == 2:
            return [
                make_json(depth - 1, keys) for _ in range(rng.randrange(4))
            ] * rng.randrange(1, 3)
        return rng.choice([None, True, False, -1.5e30, 7, "", ': 5, "x"', "\\", "0"])

    def iter_paths(node, path: str):
        type_names = {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            type(None): "null",
        }
        yield path, type_names.get(type(node), "number")
        for key, member in node.items() if isinstance(node, dict) else ():
            yield from iter_paths(
                member, f"{path}.{'*' if path == '$.data.menus' else key}"
            )
        for element in node if isinstance(node, list) else ():
            yield from iter_paths(element, f"{path}[]")

    plain_keys = ["a", "b1", "-2", "0", "true", "*", "menus"]
    special_keys = ["a b", "[0,0]", 'q"', "é", "x:", ",true,true,"]
    documents = [
        {
            "data": {"menus": make_json(3, keys), "x": make_json(2, keys)},
            "y": make_json(3, keys),
        }
        for keys in [plain_keys, plain_keys + special_keys] * 150
    ]
    responses = (
        json.dumps(document, separators=rng.choice([(",", ":"), (" , ", " : ")]))
        for document in documents
    )
    shapes_df = payload_shape_drift(
        feed(spark), feed(spark, *(fetch(*args) for args in enumerate(responses)))
    )
    expected = Counter(
        entry for document in documents for entry in set(iter_paths(document, "$"))
    )
    assert_same_rows(
        shapes_df.select("json_path", "json_type", "fetches"),
        [(*entry, n) for entry, n in expected.items()],
    )


def test_sql_function_preserves_seconds_and_accepts_variant(spark):
    register_functions(spark)
    df = spark.sql(
        "SELECT regular_hours(parse_json(:text))",
        {"text": make_menu_response("sunday 09:00:30 17:00")},
    )
    assert df.first()[0][0].asDict() == {
        "start_time": "09:00:30",
        "end_time": "17:00",
        "day": "Sunday",
    }


@pytest.mark.parametrize("catalog", ["PICKUP", "standard_delivery", "a.b `c` [0]"])
def test_reads_only_selected_catalog(spark, catalog):
    rule_feed = feed(
        spark,
        fetch(1, make_rule_response("monday 09:00 17:00", catalog=catalog)),
        fetch(2, make_rule_response("friday 10:00 11:00")),
    )
    assert_same_rows(rule_feed_hours(rule_feed, catalog), [("k", "Brand", *MONDAY)])


@pytest.mark.parametrize("form", ["variant", "struct", "bytes"])
def test_accepts_variant_struct_and_binary_responses(spark, form):
    response_json = make_menu_response("monday 09:00 17:00")
    response_col = {
        "variant": F.parse_json("response"),
        "struct": F.from_json("response", F.schema_of_json(response_json)),
        "bytes": F.col("response").cast("binary"),
    }[form]
    menu_feed = feed(spark, fetch(1, response_json)).select(
        "b_name", "vb_name", response_col.alias("response")
    )
    assert_same_rows(menu_feed_hours(menu_feed), [("k", "Brand", *MONDAY)])


@pytest.mark.parametrize("column", ["b_name", "vb_name", "response"])
@pytest.mark.parametrize("extract", [rule_feed_hours, menu_feed_hours])
def test_rejects_feed_missing_required_column(spark, extract, column):
    with pytest.raises(ValueError, match=column):
        extract(feed(spark).drop(column))


def test_clean_hours_requires_valid_weekday_and_times(spark):
    response = make_rule_response(
        "monday 9:5 23:59:59",
        "monday 09:05 23:59",
        "tuesday 09:00 24:00",
        "wed 09:00 17:00",
        "friday 9:30:00 17:00",
    )
    clean_df = clean_hours(feed(spark, fetch(1, response, name="ΟΔΟΣ İ")), feed(spark))
    assert collect_rows(clean_df.select("brand", "day", "open_min", "close_min")) == [
        ("ΟΔΟΣ İ".lower(), "monday", 545, 1439)
    ]


def test_shape_drift_handles_deep_nesting_and_skips_invalid_json(spark):
    responses = ["[" * 60 + "1" + "]" * 60, "[NaN]", "[1,]", "{'a': 1}"]
    shapes_df = payload_shape_drift(
        feed(spark, *(fetch(*args) for args in enumerate(responses))), feed(spark)
    )
    expected = [
        ("$" + "[]" * depth, "array" if depth < 60 else "number", 1)
        for depth in range(61)
    ]
    assert_same_rows(shapes_df.select("json_path", "json_type", "fetches"), expected)
