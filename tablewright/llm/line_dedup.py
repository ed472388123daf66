"""Cross-document line deduplication using an incremental index of line hashes."""

import re
import uuid
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tablewright.functions.expressions import bind
from tablewright.llm.arrays import slice_by_bytes
from tablewright.llm.frames import (
    join_findings,
    keyed_texts,
    shuffle_partitions,
    text_or_empty,
)
from tablewright.plans.storage import materialize, new_scratch_path
from tablewright.sources.folders import exists, is_complete, list_subfolders

RUNS_PER_LEVEL = 3
MIN_DOCS = 3
INDEX_ENTRY_SCHEMA = "line BINARY, doc BIGINT, place INT, delivery INT"


class Run(NamedTuple):
    """A run of the index entries added in batches ``first`` to ``last``, bucketed and sorted by line hash.

    ``min_docs`` is the cap on documents recorded per line, or 0 if the run's name does not include it.
    """

    first: int
    last: int
    level: int
    buckets: int
    min_docs: int

    @property
    def name(self) -> str:
        return "run-" + "-".join(map(str, self))

    def covers(self, other: "Run") -> bool:
        return (
            self.level > other.level
            and self.first <= other.first
            and other.last <= self.last
        )


class LineIndex:
    """An LSM-style index from each line hash to the first documents containing it, stored as sorted runs in a folder.

    Each entry has the ``line`` hash, the ``doc``, its rank among the line's documents (``place``, 0 for the owner,
    which keeps the line), and the id of the incremental load that added it (``delivery``).

    All runs share the same bucketing, so a batch can sort-merge join them without shuffling them. When a level has
    ``RUNS_PER_LEVEL`` runs they are compacted into one at the next level, which keeps the run count logarithmic.
    Runs are immutable and become visible only once fully written, so reopening the folder resumes after the
    last complete batch. Superseded runs stay on disk but are no longer read.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark)
        names = (
            list_subfolders(spark, self.folder) if exists(spark, self.folder) else []
        )
        matches = filter(
            None,
            (
                re.fullmatch(r"run-(\d+)-(\d+)-(\d+)-(\d+)(?:-(\d+))?\.\w+", name)
                for name in names
            ),
        )
        run_paths = (
            (Run(*map(int, match.groups("0"))), f"{self.folder}/{match[0]}")
            for match in matches
        )
        self.paths = {run: path for run, path in run_paths if is_complete(spark, path)}

    @property
    def runs(self) -> list[Run]:
        """The active runs, oldest first."""
        return sorted(
            run
            for run in self.paths
            if not any(other.covers(run) for other in self.paths)
        )

    @property
    def next_batch(self) -> int:
        return max((run.last + 1 for run in self.paths), default=0)

    def entries(self, lines: DataFrame) -> list[DataFrame]:
        """Look up the index entries for the given lines, returning one DataFrame per run."""
        lookup_keys = lines.select("line").distinct().hint("merge")
        return [
            self._read(run).join(lookup_keys, "line", "left_semi") for run in self.runs
        ]

    def add(
        self, lines: DataFrame, min_docs: int = MIN_DOCS, load_id: int | None = None
    ) -> DataFrame:
        """Index a batch of ``line`` and ``doc`` pairs. Return the new lines, each with its largest ``doc``.

        Up to ``min_docs`` documents are recorded per line, largest id first. ``load_id`` is the number of the
        load's first batch and defaults to this batch.
        """
        runs, batch_id = self.runs, self.next_batch
        if any(0 < run.min_docs < min_docs for run in runs):
            raise ValueError(
                "the index was built with a smaller min_docs, and has too few holders of each line"
            )
        # Spark also applies the rank limit before the shuffle, so a hot key does not overload one task.
        rank = F.dense_rank().over(Window.partitionBy("line").orderBy(F.desc("doc")))
        top_docs = lines.select("line", "doc", rank.alias("rank")).filter(
            F.col("rank") <= min_docs
        )
        new_docs = top_docs.groupBy("line").agg(
            F.collect_set("doc").alias("docs"), F.lit(0).alias("taken")
        )
        for run in runs:
            indexed = (
                self._read(run).groupBy("line").agg(F.collect_list("doc").alias("held"))
            )
            indexed_docs = F.coalesce("held", F.array())
            updates = {
                "docs": F.array_except("docs", indexed_docs),
                "taken": F.col("taken") + F.size(indexed_docs),
            }
            new_docs = (
                new_docs.join(indexed.hint("merge"), "line", "left")
                .withColumns(updates)
                .drop("held")
            )
        exploded = new_docs.select(
            "line",
            "taken",
            F.posexplode(F.sort_array("docs", asc=False)).alias("at", "doc"),
        )
        load_id_expr = F.lit(batch_id if load_id is None else load_id).alias("delivery")
        entries = exploded.select(
            "line", "doc", (F.col("taken") + F.col("at")).alias("place"), load_id_expr
        )
        new_run = Run(
            batch_id,
            batch_id,
            0,
            runs[-1].buckets if runs else shuffle_partitions(lines),
            min_docs,
        )
        self._write(new_run, entries.filter(F.col("place") < min_docs))
        self._compact()
        return _get_line_owners(self._read(new_run))

    def _compact(self) -> None:
        while (
            len(to_merge := self.runs[-RUNS_PER_LEVEL:]) == RUNS_PER_LEVEL
            and to_merge[0].level == to_merge[-1].level
        ):
            min_docs = min(run.min_docs for run in to_merge if run.min_docs)
            merged = to_merge[0]._replace(
                last=to_merge[-1].last, level=to_merge[0].level + 1, min_docs=min_docs
            )
            self._write(
                merged,
                self.spark.read.schema(INDEX_ENTRY_SCHEMA).parquet(
                    *(self.paths[run] for run in to_merge)
                ),
            )

    def _write(self, run: Run, lines: DataFrame) -> None:
        attempt_id = uuid.uuid4().hex
        path = f"{self.folder}/{run.name}.{attempt_id}"
        writer = (
            lines.repartition(run.buckets, "line")
            .write.bucketBy(run.buckets, "line")
            .sortBy("line")
        )
        writer.saveAsTable(f"line_run_{attempt_id}", format="parquet", path=path)
        self.spark.sql(f"DROP TABLE line_run_{attempt_id}")
        self.paths[run] = path

    def _read(self, run: Run) -> DataFrame:
        """Read a run through a short-lived external table, since Spark gets bucketing metadata only from the catalog."""
        table = f"line_run_{uuid.uuid4().hex}"
        location = self.paths[run].replace("\\", "\\\\").replace("'", "\\'")
        bucket_spec = f"CLUSTERED BY (line) SORTED BY (line) INTO {run.buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE {table} ({INDEX_ENTRY_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        try:
            # Runs written without these columns contain only owner entries.
            return self.spark.table(table).fillna(0, ["place", "delivery"])
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = MIN_DOCS,
    key: str = "doc_id",
    text: str = "text",
    batches: int = 4,
    index: LineIndex | None = None,
) -> DataFrame:
    """Deduplicate lines found in at least ``min_docs`` documents, keeping them only in the one with the largest id.

    Texts are split on line feeds. Lines are compared by a 128-bit hash after trimming ASCII whitespace and
    lowercasing A-Z, and those shorter than ``min_chars`` code points are always kept.
    The text column is replaced, and ``n_lines`` (the original count) and ``n_dropped`` are added.

    Documents are indexed in ``batches`` by descending id; the batch count does not affect the result.
    To deduplicate incrementally, pass the same ``index`` with each load. A line then stays in its original
    owner, and its documents from all loads so far count towards ``min_docs``, which cannot be increased
    later. Results of earlier loads are not revised. Loads are idempotent: rerunning a partially failed or
    completed load gives the same result.

    A null or empty text counts as one empty line. Rows that share an id count as one document, and all are
    returned. Null ids sort lowest. Duplicate detection shuffles only hashes; texts are shuffled once for rewriting.
    """
    if min_docs < 2 or batches < 1:
        raise ValueError("min_docs must be at least 2, and batches at least 1")
    index = index or LineIndex(docs.sparkSession)
    lines = materialize(_hash_lines(keyed_texts(docs, key, text), min_chars))
    existing_entries = index.entries(lines)
    load_id = index.next_batch
    new_owners = [
        index.add(lines.filter(predicate), min_docs, load_id)
        for predicate in _descending_batch_filters(lines, batches)
    ]
    owners = reduce(
        DataFrame.union, [*map(_get_line_owners, existing_entries), *new_owners]
    )

    duplicates = materialize(lines.join(owners, ["line", "doc"], "left_anti"))
    non_owners = duplicates.select("line", "doc")
    if existing_entries:
        non_owners = non_owners.union(
            _find_prior_occurrences(
                non_owners, reduce(DataFrame.union, existing_entries), load_id
            )
        )
    doc_counts = non_owners.groupBy("line").agg(
        (F.count_distinct("doc") + 1).alias("holders")
    )
    # Materializing makes this side a plain shuffle, so Spark can split skewed line partitions on the other side.
    frequent_lines = materialize(
        doc_counts.filter(F.col("holders") >= min_docs).select("line")
    )
    lines_to_drop = duplicates.join(frequent_lines, "line", "left_semi")
    line_numbers = lines_to_drop.groupBy("doc", "digest").agg(
        F.collect_set("number").alias("found")
    )

    annotated, dropped_col = join_findings(docs, key, text, line_numbers)
    text_lines = F.split(text_or_empty(text), "\n")

    def remove_dropped_lines(all_lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), F.col(dropped_col)
        )
        return F.array_join(F.transform(kept_indices, lambda i: all_lines[i]), "\n")

    output_columns = {
        text: F.when(F.col(dropped_col).isNull(), text_or_empty(text)).otherwise(
            bind(text_lines, remove_dropped_lines)
        ),
        "n_lines": F.size(text_lines).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long"),
    }
    return annotated.withColumns(output_columns).drop(dropped_col)


def _get_line_owners(entries: DataFrame) -> DataFrame:
    return entries.filter("place = 0").select("line", "doc")


def _find_prior_occurrences(
    duplicates: DataFrame, entries: DataFrame, load_id: int
) -> DataFrame:
    """Return each line's non-owner documents as of when these duplicates were first loaded, so reruns ignore later loads."""
    with_load_ids = duplicates.join(entries, ["line", "doc"], "left")
    cutoffs = with_load_ids.groupBy("line").agg(
        F.max(F.coalesce("delivery", F.lit(load_id))).alias("arrival")
    )
    return (
        entries.join(cutoffs, "line")
        .filter("place > 0 AND delivery <= arrival")
        .select("line", "doc")
    )


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per normalized line of at least ``min_chars``, with its line ``number`` and its hash as ``line``."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
        ):
            lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
            normalized = pc.ascii_trim_whitespace(lines.flatten())
            line_indices = np.flatnonzero(
                pc.utf8_length(normalized).to_numpy() >= min_chars
            )
            row_indices = lines.value_parent_indices().to_numpy()[line_indices]
            hashes = map(
                xxh3_128_digest,
                normalized.take(line_indices).cast(pa.binary()).to_pylist(),
            )
            line_numbers = pa.array(
                line_indices - lines.offsets.to_numpy()[row_indices], pa.int32()
            )
            doc_keys = chunk.select(["doc", "digest"]).take(row_indices)
            yield doc_keys.append_column("number", line_numbers).append_column(
                "line", pa.array(hashes, pa.binary())
            )

    return texts.mapInArrow(
        hash_partition, "doc long, digest long, number int, line binary"
    )


def _descending_batch_filters(lines: DataFrame, n_batches: int) -> list[Column]:
    """Build predicates that split the document ids into ranges with similar line counts, largest ids first."""
    fractions = [step / n_batches for step in range(1, n_batches + 1)]
    quantiles = lines.agg(F.percentile_approx("doc", fractions, 100)).first()[0] or []
    boundaries = sorted(set(quantiles[:-1]), reverse=True)
    upper_bounds = [F.lit(True), *(F.col("doc") <= boundary for boundary in boundaries)]
    lower_bounds = [*(F.col("doc") > boundary for boundary in boundaries), F.lit(True)]
    return [upper & lower for upper, lower in zip(upper_bounds, lower_bounds)]
