"""Read multiline CSV records in parallel, without one task having to read a whole file.

Whether a line starts inside quotes depends on all preceding lines. However, each line is a state
transition on that quote state, and transitions compose. Each file split evaluates its lines for
both possible start states. One summary row per split is then used to resolve the actual state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from staycast.functions.parsing import QUOTED_TEXT
from staycast.sources.workspace import ScratchFolder, stage

_ENDS_IN_QUOTES = rf'\A(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}\z'


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read UTF-8 CSV files into ``file_name``, ``record_no``, ``raw_record`` and ``unclosed``.

    The header is record 0 of its file. Blank lines between records are skipped, and byte-order
    marks and record terminators are dropped. If a file ends inside quotes, the lines of its last
    record are not joined, since they may be most of the file; each is a row marked ``unclosed``.
    """
    lines = spark.read.text(location, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    with ScratchFolder(spark, "csv-lines") as scratch:
        lines = scratch.stage(_track_quote_state(lines))
        starts_in_quotes, ends_in_quotes, record_count = map(
            _select_by_start_state, ("before", "after", "records")
        )
        record_no = F.col("earlier_records") + record_count - 1
        numbered_lines = (
            lines.join(
                scratch.stage(_resolve_split_states(lines)), ["file_name", "split"]
            )
            .filter(starts_in_quotes | ~F.col("blank"))
            .withColumns(
                {
                    "record_no": record_no,
                    "spans_lines": starts_in_quotes | ends_in_quotes,
                }
            )
            .withColumn(
                "unclosed", F.col("record_no").eqNullSafe(F.col("unclosed_record"))
            )
        )
        needs_merge = F.col("spans_lines") & ~F.col("unclosed")
        keys = ["file_name", "record_no", "unclosed"]
        sorted_lines = F.sort_array(
            F.collect_list(F.struct("split", "line_no", "line"))
        )["line"]
        merged = (
            numbered_lines.filter(needs_merge)
            .groupBy(keys)
            .agg(F.array_join(sorted_lines, "\n"))
        )
        records = (
            numbered_lines.filter(~needs_merge).select(*keys, "line").union(merged)
        )
        text = F.col("line")
        trimmed = F.when(
            text.endswith("\r"), F.left(text, F.length(text) - 1)
        ).otherwise(text)
        return stage(records.select(*keys, trimmed.alias("raw_record")), "csv-records")


def _track_quote_state(lines: DataFrame) -> DataFrame:
    """Add the quote state ``before`` and ``after`` each line and a running count of ``records``.

    Each column holds two values: one assuming the split starts outside quotes, and one inside.
    A record is counted on the line where it starts.
    """
    line = F.col("line")
    split_window = Window.partitionBy("file_name", "split").orderBy("line_no")
    ends_in_quotes = F.array(
        line.rlike(_ENDS_IN_QUOTES), F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES)
    )
    transition = F.when(line.contains('"'), ends_in_quotes).otherwise(
        F.lit([False, True])
    )
    lines = lines.withColumns({"effect": transition, "blank": line.rlike(r"\A *\r?\z")})
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    record_counts = [
        F.count_if(~F.col("before")[start] & ~F.col("blank")).over(running_window)
        for start in (0, 1)
    ]
    states_after = [
        F.col("effect")[F.col("before")[start].cast("int")] for start in (0, 1)
    ]
    new_columns = {"records": F.array(record_counts), "after": F.array(states_after)}
    return _compose_transitions(lines, split_window).withColumns(new_columns)


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Return whether each split ``starts_inside`` quotes and its ``earlier_records`` offset."""
    splits = lines.groupBy("file_name", "split").agg(
        F.array(
            *[F.max_by(F.col("after")[start], "line_no") for start in (0, 1)]
        ).alias("effect"),
        F.array(*[F.max(F.col("records")[start]) for start in (0, 1)]).alias("records"),
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    unbounded_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    record_count = F.sum(_select_by_start_state("records"))
    unclosed_record_no = F.when(
        F.last(_select_by_start_state("effect")).over(unbounded_window),
        record_count.over(unbounded_window) - 1,
    )
    return (
        _compose_transitions(splits, file_window)
        .withColumn("starts_inside", F.col("before")[0])
        .select(
            "file_name",
            "split",
            "starts_inside",
            (record_count.over(file_window) - _select_by_start_state("records")).alias(
                "earlier_records"
            ),
            unclosed_record_no.alias("unclosed_record"),
        )
    )


def _compose_transitions(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``before`` by composing the transitions (``effect``) of all preceding rows in the window.

    A transition preserves the state, flips it or resets it to a constant. The result is the last
    reset value, or the initial state if there was no reset, with all later flips applied.
    """
    from_outside = F.col("effect")[0]
    from_inside = F.col("effect")[1]
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    )
    states_before = [
        F.coalesce(last_reset.over(preceding_window), F.lit(start)) != flipped
        for start in (False, True)
    ]
    flip_count = F.count_if(from_outside & ~from_inside).over(preceding_window)
    return df.withColumn("flipped", flip_count % 2 == 1).withColumn(
        "before", F.array(states_before)
    )


def _select_by_start_state(pair: str) -> Column:
    return F.col(pair)[F.col("starts_inside").cast("int")]
