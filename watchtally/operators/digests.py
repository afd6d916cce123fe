"""Group firing alerts into digest notifications."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.times import MINUTE
from watchtally.operators.grid import Grid
from watchtally.operators.runs import contiguous_spans, with_run_start

_GROUP_KEYS = ("alertname", "job")


@dataclass(frozen=True)
class DigestPolicy:
    """Alert group timing in seconds: initial wait, check interval and repeat interval."""

    wait: int = 5
    interval: int = 30
    repeat: int = 30 * MINUTE


def alert_digests(
    episodes: DataFrame, grid: Grid, policy: DigestPolicy = DigestPolicy()
) -> DataFrame:
    """Return one row per notification, grouping firing alerts by rule and job.

    A group opens when one of its alerts fires, is checked according to ``policy``, and closes at
    the first check with no firing alerts. A digest is sent on the ``first`` check, when members
    have ``changed``, when a ``repeat`` is due, or when a previously notified group is ``resolved``.
    """
    if policy.wait % grid.step or policy.interval % grid.step or policy.interval < 1:
        raise ValueError(
            f"wait and interval must be whole steps of {grid.step} seconds"
        )
    last_second = f"nvl(unix_seconds(resolved_at) - {grid.step}, {grid.last})"
    firing_times = f"sequence(unix_seconds(firing_since), {last_second}, {grid.step})"
    firing = (
        episodes.filter("firing_since IS NOT NULL")
        .selectExpr(*_GROUP_KEYS, "instance_name", f"explode({firing_times}) AS second")
        .withColumn("t", F.timestamp_seconds("second"))
    )
    checks = (
        _check_times(firing, grid, policy)
        .join(firing, [*_GROUP_KEYS, "second"], "left")
        .groupBy(*_GROUP_KEYS, "opened", "second")
        .agg(F.sort_array(F.collect_set("instance_name")).alias("members"))
    )
    group_window = Window.partitionBy(*_GROUP_KEYS, "opened").orderBy("second")
    last_change = F.expr("max(if(members <=> earlier, NULL, second))")
    repeat_interval = max(-(-policy.repeat // policy.interval), 1) * policy.interval
    reason_sql = f"""
        CASE WHEN size(members) = 0 THEN if(earlier IS NULL, NULL, 'resolved')
             WHEN earlier IS NULL THEN 'first'
             WHEN members != earlier THEN 'changed'
             WHEN (second - announced) % {repeat_interval} = 0 THEN 'repeat' END
    """
    return (
        checks.withColumn("earlier", F.lag("members").over(group_window))
        .withColumn("announced", last_change.over(group_window))
        .selectExpr(
            *_GROUP_KEYS,
            "timestamp_seconds(second) AS sent_at",
            f"{reason_sql} AS reason",
            "members",
            "size(members) AS alert_count",
        )
        .filter("reason IS NOT NULL")
    )


def _check_times(firing: DataFrame, grid: Grid, policy: DigestPolicy) -> DataFrame:
    """Return each group's check times (``second``) and the time it ``opened``.

    Whether a short gap closes a group depends on its check schedule, and so on when it opened, so
    firing spans must be processed sequentially. A gap longer than both the initial wait and the
    check interval always closes it, so each run of spans between such gaps is folded independently.
    """
    spans = contiguous_spans(
        firing.select(*_GROUP_KEYS, "t").distinct(), _GROUP_KEYS, grid.step
    )
    runs = (
        with_run_start(spans, _GROUP_KEYS, max(policy.wait, policy.interval))
        .groupBy(*_GROUP_KEYS, "run_start")
        .agg(F.expr("sort_array(collect_list(struct(first AS opened, last))) AS spans"))
    )

    def build_next_check_sql(period: str) -> str:
        first_check = f"({period}.opened + {policy.wait})"
        num_checks = f"greatest(floor(({period}.last - {first_check}) / {policy.interval}) + 1, 0)"
        return f"{first_check} + {num_checks} * {policy.interval}"

    # The accumulator holds the latest period at index 0 and extends it while the group is open.
    open_periods_sql = f"""
        aggregate(spans, array(spans[0]), (so_far, span) -> if(
            {build_next_check_sql("so_far[0]")} >= span.opened,
            array(struct(so_far[0].opened AS opened, span.last AS last))
                || slice(so_far, 2, size(so_far)),
            array(span) || so_far))
    """
    last_check = f"least({build_next_check_sql('opening')}, {grid.last})"
    check_times = (
        f"sequence(opening.opened + {policy.wait}, {last_check}, {policy.interval})"
    )
    return (
        runs.selectExpr(*_GROUP_KEYS, f"explode({open_periods_sql}) AS opening")
        .filter(f"opening.opened + {policy.wait} <= {grid.last}")
        .selectExpr(*_GROUP_KEYS, "opening.opened", f"explode({check_times}) AS second")
    )
