"""An as-of join that scales near-linearly, even when one key has a very long history.

Events and versions are sorted into one timeline, and the most recently started version is
forward-filled. This resolves an event unless that version has expired while an earlier one is
still valid. Such overlaps are resolved by an equi-join on dyadic time intervals (cells).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starchart.operators.grouping import attach
from starchart.operators.running import with_running_max
from starchart.scratch import materialize

# Timestamps are microseconds since an origin earlier than any date, and stay below 2^62.
_LEVELS = 62
_ORIGIN = 1 << 60


def as_of_join(
    events: DataFrame, versions: DataFrame, key_col: str, time_col: str, id_col: str
) -> DataFrame:
    """Add the ``version`` valid for each event's ``key_col`` at its ``time_col``, or null if none.

    ``versions`` has the key, ``effective_from``, an exclusive or null ``effective_to`` and a struct
    ``version``. If several are valid, the latest start is chosen, then the greatest struct.
    ``id_col`` distinguishes events, so those with the same timestamp can be spread across tasks.
    """
    end_time = F.coalesce(_to_microseconds("effective_to"), F.lit(1 << _LEVELS))
    intervals = materialize(
        versions.filter("effective_from IS NOT NULL").select(
            key_col,
            F.struct(
                _to_microseconds("effective_from").alias("start"),
                "version",
                end_time.alias("end"),
            ).alias("_span"),
        )
    )
    timeline = materialize(
        events.withColumns(
            {"_moment": _to_microseconds(time_col), "_is_event": F.lit(True)}
        ).unionByName(
            intervals.selectExpr("*", "_span.start AS _moment", "false AS _is_event"),
            allowMissingColumns=True,
        )
    )
    running_max_cols = {"_latest": F.col("_span"), "_reach": F.col("_span.end")}
    filled_events = materialize(
        with_running_max(
            timeline, running_max_cols, ["_moment", "_is_event", id_col], [key_col]
        )
        .filter("_is_event")
        .drop("_span")
    )
    unresolved_events = filled_events.filter(
        "_latest.end <= _moment AND _moment < _reach"
    )
    covering_intervals = _find_latest_covering_interval(
        unresolved_events.select(key_col, "_moment").distinct(), intervals, key_col
    )
    valid_version = F.expr("if(_moment < _latest.end, _latest, _span).version")
    return attach(filled_events, covering_intervals, [key_col, "_moment"]).select(
        *events.columns, valid_version.alias("version")
    )


def _to_microseconds(time_col: str) -> Column:
    seconds = F.expr(
        f"CAST(`{time_col}` - TIMESTAMP_NTZ '1970-01-01' AS decimal(20, 6))"
    )
    return (seconds * 1_000_000).cast("bigint") + _ORIGIN


def _find_latest_covering_interval(
    timestamps: DataFrame, intervals: DataFrame, key_col: str
) -> DataFrame:
    """Return the greatest ``_span`` that contains each timestamp.

    An interval decomposes into at most two cells per level; a timestamp is in one cell per level.
    """
    levels_sql = f"explode(sequence(0, {_LEVELS})) AS level"
    cells = (
        attach(intervals, timestamps.select(key_col).distinct(), [key_col], "left_semi")
        .selectExpr("*", levels_sql)
        .selectExpr(
            "*", "((_span.start - 1) >> level) + 1 AS low", "_span.end >> level AS high"
        )
        .filter("low < high")
        .selectExpr(
            key_col,
            "level",
            "explode(array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL))) AS cell",
            "_span",
        )
        .filter("cell IS NOT NULL")
        .groupBy(key_col, "level", "cell")
        .agg(F.max("_span").alias("_span"))
    )
    probes = timestamps.selectExpr("*", levels_sql).selectExpr(
        "*", "_moment >> level AS cell"
    )
    matches = attach(probes, cells, [key_col, "level", "cell"], "inner")
    return materialize(
        matches.groupBy(key_col, "_moment").agg(F.max("_span").alias("_span"))
    )
