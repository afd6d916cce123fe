"""SQL for cumulative array counts and sums, which Spark lacks. Arrays are passed by column name."""


def build_count_index(array_col: str, position_template: str = "{}") -> str:
    """Return SQL for a lookup array that lets ``count_up_to`` run in constant time.

    ``position_template`` maps an element to a zero-based position. Positions must be
    non-decreasing. For example, positions [1, 1, 3] produce [0, 2, 2].
    """
    current_pos = position_template.format("item")
    prev_pos = position_template.format(f"get({array_col}, i - 1)")
    repeat_expr = f"array_repeat(i, int({current_pos} - nvl({prev_pos}, 0)))"
    return f"flatten(transform({array_col}, (item, i) -> {repeat_expr}))"


def count_up_to(array_col: str, index_col: str, position: str) -> str:
    """Return SQL counting elements at or before ``position`` via a ``build_count_index`` array."""
    return f"nvl(get({index_col}, {position}), size({array_col}))"


def running_sums(array_col: str) -> str:
    """Return SQL for the prefix sums of a non-empty array, using a Hillis-Steele scan."""
    step_expr = (
        "transform(sums, (x, i) -> x + nvl(get(sums, i - shiftleft(1, level)), 0))"
    )
    levels_expr = f"sequence(0, int(log2(size({array_col}))))"
    return f"aggregate({levels_expr}, {array_col}, (sums, level) -> {step_expr})"
