"""Preserve the original literals of numeric times and weekdays in JSON.

Parsing loses a number's formatting: 9.30 becomes 9.3, which is a different time. These numbers are therefore quoted
before a response is parsed. The only exception is zero-valued menu times, which stay numeric so they remain falsy.
Quoting never makes invalid JSON valid, and a field name cannot match inside a string, where its quotes are escaped.
"""

JSON_STRING_PATTERN = r'"(?:[^"\\]+|\\.)*+"'

_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_NONZERO_LOOKAHEAD = r"(?!-?0(?:\.0++)?+(?![.0-9]))"


def json_container_pattern(max_depth: int) -> str:
    """Build a regex for an object or array in valid JSON. Regexes cannot balance brackets, so each level is unrolled."""
    nested_pattern = (
        f"|{json_container_pattern(max_depth - 1)}" if max_depth > 1 else ""
    )
    return rf'[\[{{](?:[^"\[\]{{}}]+|{JSON_STRING_PATTERN}{nested_pattern})*+[\]}}]'


_NON_NUMERIC_DAYS_PATTERN = (
    rf"(?:\s*(?:{JSON_STRING_PATTERN}|[a-z]++|{json_container_pattern(4)})\s*,)*+\s*"
)

# Prefixes of the numbers to quote. Each field pattern starts with a literal so Java can use a Boyer-Moore search.
_RULE_FIELD_PATTERNS = (
    r'"from"\s*:\s*',
    r'"to"\s*:\s*',
    rf'"days_of_week"\s*:\s*\[{_NON_NUMERIC_DAYS_PATTERN}',
)
_MENU_FIELD_PATTERN = (
    rf'Time"(?=\s*:\s*[-0-9])(?<="startTime"|"endTime")\s*:\s*{_NONZERO_LOOKAHEAD}'
)
_NEXT_DAY_PATTERN = rf"\G\s*,{_NON_NUMERIC_DAYS_PATTERN}"


def quote_numeric_hours_sql(json_expr: str) -> str:
    """Return a SQL expression that quotes numeric times and weekdays in the JSON string produced by ``json_expr``.

    Few responses contain any, so the rewrite is guarded by a much cheaper check.
    """
    rule_predicate = " OR ".join(
        f"{json_expr} RLIKE r'{prefix}[-0-9]'" for prefix in _RULE_FIELD_PATTERNS
    )
    needs_quoting = f"{json_expr} RLIKE r'{_MENU_FIELD_PATTERN}[-0-9]' OR contains({json_expr}, '_rules') AND ({rule_predicate})"
    pattern = f"({'|'.join([*_RULE_FIELD_PATTERNS, _MENU_FIELD_PATTERN, _NEXT_DAY_PATTERN])})({_NUMBER_PATTERN})"
    return f"""if({needs_quoting}, regexp_replace({json_expr}, r'{pattern}', '$1"$2"'), {json_expr})"""
