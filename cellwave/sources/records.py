"""Read large CSV files in parallel, even when quoted fields contain line breaks.

A task that starts mid-file cannot know whether it is inside a quoted field. The first pass computes
each input split's final quote state for both possible initial states, then chains the results to
resolve the actual initial states. The second pass assembles lines into records. Only the few
records that cross a split boundary are shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame, SparkSession

from cellwave.functions import literal, named

INSIDE_QUOTES = r'(?:[^"]++|"")*+'
# A quote opens a quoted section only at the start of a field; elsewhere it is literal.
_ENDS_OUTSIDE = rf'^(?:[^"]++|(?<![^,])"{INSIDE_QUOTES}"|(?<=[^,])")*+\z'


def read_records(
    spark: SparkSession, path: str, encoding: str, quoted_line_breaks: bool = True
) -> DataFrame:
    """Read each non-empty ``record``, setting ``opens_file`` on each file's first (header) record.

    ``encoding`` must be ASCII-compatible.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
        f"decode(binary(value), {literal(encoding)}) AS line",
    )
    if quoted_line_breaks:
        lines_df = _with_quote_states(lines_df)
        starts_in_quotes, ends_in_quotes = _find_cross_split_records(lines_df)
    else:
        lines_df = lines_df.select("*", *named(opens="false", stays_open="true"))
        starts_in_quotes, ends_in_quotes = set(), set()
    records_df = _assemble_records(lines_df, starts_in_quotes, ends_in_quotes).filter(
        "begins AND ends"
    )
    records_df = records_df.select("opens_file", "record")
    if starts_in_quotes:
        affected_df = lines_df.filter(
            lines_df.split.isin(
                [offset for _, offset in starts_in_quotes | ends_in_quotes]
            )
        )
        fragments_df = _assemble_records(
            affected_df, starts_in_quotes, ends_in_quotes
        ).filter("NOT (begins AND ends)")
        records_df = records_df.union(_merge_record_fragments(fragments_df))
    strip_cr_expr = (
        r"if(endswith(record, '\r'), left(record, length(record) - 1), record)"
    )
    return records_df.filter(r"record NOT IN ('', '\r')").select(
        "opens_file", *named(record=strip_cr_expr)
    )


def _with_quote_states(lines_df: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes.

    ``opens`` assumes the line starts outside quotes; ``stays_open`` assumes it starts inside.
    """
    has_quote = """contains(line, '"')"""
    ends_outside = f"RLIKE {literal(_ENDS_OUTSIDE)}"
    return lines_df.selectExpr(
        "*",
        f"{has_quote} AND NOT line {ends_outside} AS opens",
        f"""NOT ({has_quote} AND '"' || line {ends_outside}) AS stays_open""",
    )


def _find_cross_split_records(lines_df: DataFrame) -> tuple[set, set]:
    """Return the splits that start mid-record and the splits that precede them.

    Collects one row per split to the driver.
    """
    transition = "struct(line_no, opens, stays_open)"
    transitions = (
        f"sort_array(collect_list({transition}) FILTER (WHERE opens OR NOT stays_open))"
    )
    reducer = "(inside, turn) -> if(inside, turn.stays_open, turn.opens)"
    end_states = {
        f"if_{start}": f"aggregate({transitions}, {start}, {reducer})"
        for start in ("false", "true")
    }
    numbered_df = lines_df.select("*", *named(line_no="monotonically_increasing_id()"))
    splits = sorted(
        numbered_df.groupBy("file", "split").agg(*named(end_states)).collect()
    )
    starts_in_quotes, ends_in_quotes = set(), set()
    for (*split, if_outside, if_inside), (*next_split, _, _) in pairwise(splits):
        if split[0] == next_split[0] and (
            if_inside if tuple(split) in starts_in_quotes else if_outside
        ):
            ends_in_quotes.add(tuple(split))
            starts_in_quotes.add(tuple(next_split))
    return starts_in_quotes, ends_in_quotes


def _assemble_records(
    lines_df: DataFrame, starts_in_quotes: set, ends_in_quotes: set
) -> DataFrame:
    """Assemble lines into records, flagging whether each ``begins`` and ``ends`` in its split."""

    def slice_by_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            files = batch["file"].to_numpy()
            splits = batch["split"].to_numpy()
            boundaries = (
                np.flatnonzero((files[1:] != files[:-1]) | (splits[1:] != splits[:-1]))
                + 1
            )
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield (int(files[start]), int(splits[start])), batch.slice(
                    start, stop - start
                )
        yield None, None

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split = None
        for (split, batch), (next_split, _) in pairwise(slice_by_split(batches)):
            if split != current_split:
                current_split = split
                in_quotes = split in starts_in_quotes
                line_buffer = []
                at_record_start = not in_quotes
                header_pending = split[1] == 0
            opens, stays_open = (
                batch[name].to_numpy(False) for name in ("opens", "stays_open")
            )
            transitions = np.flatnonzero(opens | ~stays_open)
            states = [in_quotes]
            for line_index in transitions:
                states.append(
                    in_quotes := (
                        stays_open[line_index] if in_quotes else opens[line_index]
                    )
                )
            is_record_end = ~np.repeat(states, np.diff([0, *transitions, len(batch)]))
            is_record_end[-1] |= next_split != split
            offsets = np.append(
                0, np.flatnonzero(is_record_end) + 1 + sum(map(len, line_buffer))
            )
            line_buffer.append(batch["line"])
            if len(offsets) == 1:
                continue
            lines = pa.concat_arrays(line_buffer)
            line_buffer = [lines[offsets[-1] :]]
            records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
            indices = np.arange(len(records))
            non_empty = ~pc.is_in(records, pa.array(["", "\r"])).to_numpy(False)
            yield pa.record_batch(
                {
                    "file": np.full(len(records), split[0]),
                    "split": np.full(len(records), split[1]),
                    "begins": (indices > 0) | at_record_start,
                    "ends": (indices < indices[-1])
                    | (next_split == split or split not in ends_in_quotes),
                    "opens_file": non_empty
                    & (np.cumsum(non_empty) == 1)
                    & header_pending,
                    "record": records,
                }
            )
            at_record_start = True
            header_pending = header_pending and not non_empty.any()

    flags_ddl = "begins boolean, ends boolean, opens_file boolean"
    return lines_df.mapInArrow(
        concat_lines, f"file bigint, split bigint, {flags_ddl}, record string"
    )


def _merge_record_fragments(fragments_df: DataFrame) -> DataFrame:
    record_number_expr = (
        "count_if(begins) OVER (PARTITION BY file ORDER BY split, begins)"
    )
    record_expr = (
        r"array_join(sort_array(collect_list(struct(split, record))).record, '\n')"
    )
    grouped = fragments_df.select("*", *named(number=record_number_expr)).groupBy(
        "file", "number"
    )
    merged_df = grouped.agg(
        *named(opens_file="bool_or(opens_file)", record=record_expr)
    )
    return merged_df.select("opens_file", "record")
