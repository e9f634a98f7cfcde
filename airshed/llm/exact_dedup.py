"""Sort-based exact deduplication.

Normalised texts are range-partitioned on sampled boundaries, Spark's external sort makes equal
texts adjacent, and each text is compared in full with the previous one.

The partition key holds a text's prefix, digest and id. It therefore stays short for any text
length, and a very large duplicate group can span as many partitions as it needs. The first and
last text of each partition are compared again to merge such groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    spark_partition_id,
    substring,
    trim,
    unhex,
    when,
)

from airshed.llm import frames

Normalise = Callable[[Column], Column]
Keep = Literal["smallest", "largest"]

_SORT_PREFIX_BYTES = 64
_KEEP_ORDERINGS = {"smallest": asc_nulls_last, "largest": desc_nulls_last}


def unchanged(text: Column) -> Column:
    """Return the text as is, for byte-by-byte comparison."""
    return text


def fold_case_and_spaces(text: Column) -> Column:
    """Lowercase the text, then collapse and trim whitespace."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def find_duplicate_groups(
    docs: DataFrame, normalise: Normalise = unchanged, keep: Keep = "smallest"
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Exactly one row of each group of equal texts is ``kept``: the one with the smallest or largest
    id. Null text is treated as empty. A null id is kept only if its group has no non-null id.
    Identical rows count as ordinary duplicates. Texts of any length are compared in full, other
    columns are ignored, and empty input returns no rows.
    """
    labelled = frames.materialise(_sorted_runs(docs, ["doc_id"], normalise, keep))
    runs = labelled.groupBy("run").agg(
        count("*").alias("size"),
        F.max(when(col("head"), col("doc_id"))).alias("head_id"),
    )
    by_group = Window.partitionBy(coalesce("first_run", "run"))
    groups = runs.join(_cross_partition_runs(labelled), "run", "left").select(
        "run",
        "first_run",
        min_by("head_id", "run").over(by_group).alias("keep_id"),
        F.sum("size").over(by_group).alias("group_size"),
    )
    return labelled.join(groups, "run").select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("head") & col("first_run").isNull()).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normalise = unchanged, keep: Keep = "smallest"
) -> DataFrame:
    """Return the rows that :func:`find_duplicate_groups` keeps, with all columns unchanged.

    Ties between rows with the same id and text are broken by the lowest hash of the whole row.
    """
    runs = _sorted_runs(docs, docs.columns, normalise, keep)
    df = frames.materialise(runs.filter(col("head") | col("edge").isNotNull()))
    return frames.unpack_row(
        df.filter("head").join(_cross_partition_runs(df), "run", "left_anti")
    )


def _sorted_runs(
    docs: DataFrame,
    passthrough_columns: Sequence[str],
    normalise: Normalise,
    keep: Keep,
) -> DataFrame:
    """Sort the texts and assign an id to each run of equal texts within a partition."""
    if keep not in _KEEP_ORDERINGS:
        raise ValueError(f"keep must be one of {list(_KEEP_ORDERINGS)}, not {keep!r}")
    content = normalise(frames.text()).cast("binary").alias("content")
    keyed = docs.select(
        frames.pack_row(passthrough_columns), frames.doc_id(), content
    ).withColumns(
        {
            "lead": substring("content", 1, _SORT_PREFIX_BYTES),
            "digest": unhex(sha2("content", 256)),
            "tie": frames.row_hash(),
            "origin": spark_partition_id(),
        }
    )
    tie_breakers = [_KEEP_ORDERINGS[keep]("doc_id"), "tie", "origin"]
    ordered = (
        keyed.repartitionByRange("lead", "digest", *tie_breakers)
        .sortWithinPartitions("lead", "digest", "content", *tie_breakers)
        .select(
            "row",
            "doc_id",
            "digest",
            "content",
            monotonically_increasing_id().alias("at"),
        )
    )
    schema = (
        ordered.schema[:3]
        .add("run", "long")
        .add("head", "boolean")
        .add("edge", "binary")
    )
    return ordered.mapInArrow(_label_runs, schema)


def _label_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each run with the position of its first row.

    The first and last rows of the partition keep their content in ``edge``.
    """
    last_content, last_run_id = None, -1
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        content = batch["content"]
        differs = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        is_run_start = np.append(content[0].as_py() != last_content, differs)
        run_ids = np.maximum.accumulate(
            np.where(is_run_start, batch["at"].to_numpy(), last_run_id)
        )
        is_interior = np.ones(len(batch), bool)
        is_interior[0] = last_content is not None
        is_interior[-1] &= next_batch is not None
        edge = content.take(pa.array(np.arange(len(batch)), mask=is_interior))
        last_content = content[-1].as_py()
        last_run_id = run_ids[-1]
        passthrough = {name: batch[name] for name in ("row", "doc_id", "digest")}
        yield pa.record_batch(
            passthrough | {"run": run_ids, "head": is_run_start, "edge": edge}
        )


def _cross_partition_runs(df: DataFrame) -> DataFrame:
    """Map runs continued from an earlier partition (at most one per partition) to their first run."""
    edges = df.filter(col("edge").isNotNull()).select("edge", "run").distinct()
    first_runs = edges.groupBy("edge").agg(F.min("run").alias("first_run"))
    continued = edges.join(first_runs, "edge").filter(col("run") != col("first_run"))
    return broadcast(continued.select("run", "first_run"))
