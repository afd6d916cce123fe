"""Strict fallback parser for the few JSON bodies that Spark's parser can't validate.

Spark rejects duplicate keys, very deep nesting and very long numbers or names, and it rounds
numbers with an exponent. This module normalizes such bodies to a simpler, equivalent form.
"""

import json
import re
from collections.abc import Collection
from itertools import chain

_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]+|".*|.', re.DOTALL)
_NUMBER_PATTERN = re.compile(r"(-?)(\d+)\.?(\d*)[eE]?([+-]?)0*(\d*)")
# Numbers with more digits than this are out of range for every field, so truncating them is safe.
_MAX_DIGITS = 20


def restated(body: str, keys: Collection[str]) -> str | None:
    """Return the body's top-level ``keys`` as JSON, ``[]`` for non-objects or ``None`` if invalid.

    Nested values become ``[]``. Numbers keep their sign. Integral numbers also keep their value,
    while fractional ones only stay fractional.
    """
    try:
        parsed = _parse(_collapse_nested_values(body))
    except (ValueError, RecursionError):
        return None
    if not isinstance(parsed, dict):
        return "[]"
    return json.dumps({key: parsed[key] for key in keys if key in parsed})


def _collapse_nested_values(body: str) -> str:
    """Validate nested values innermost first, without recursion, and replace them with ``[]``."""
    stack = [[]]
    for token in _TOKEN_PATTERN.findall(body):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 2:
            _parse("".join(stack.pop()))
            stack[-1].append("[]")
    return "".join(chain(*stack))


def _parse(text: str):
    # NaN and Infinity are not valid JSON; `parse_constant=int` rejects them.
    return json.loads(
        text, parse_int=_parse_int, parse_float=_parse_float, parse_constant=int
    )


def _parse_int(text: str) -> int:
    return int(text[: _MAX_DIGITS + 1])


def _parse_float(text: str) -> float:
    sign, int_part, frac_part, exponent_sign, exponent = _NUMBER_PATTERN.fullmatch(
        text
    ).groups()
    digits = (int_part + frac_part).rstrip("0")
    power_of_ten = (
        _parse_int(f"{exponent_sign}0{exponent}") + len(int_part) - len(digits)
    )
    if digits and power_of_ten < 0:
        return float(f"{sign}0.5")
    return float(
        _parse_int(
            f"{sign}0{digits.lstrip('0')}{'0' * min(max(power_of_ten, 0), _MAX_DIGITS)}"
        )
    )
