"""Represent documents as sets of hashes, deduplicating identical sets into one graph node."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, xxhash64

from adtally.llm.arrays import Ragged
from adtally.llm.batches import select_id_and_text, map_slices, to_struct_array
from adtally.llm.graph import with_root
from adtally.operators.lookup import broadcast_if_small
from adtally.scratch import materialize
from adtally.session import ensure_min_parallelism

SKETCH_TYPE = np.uint16


class DocumentSets:
    """The distinct non-empty sets of a corpus, each a node identified by its minimum ``doc_id``.

    Rows with a null id are dropped. Rows that share an id are deduplicated by keeping the one
    with the largest set.

    Attributes:
        nodes: One row per distinct set, with ``node``, ``size`` and ``sketch`` columns.
    """

    def __init__(
        self,
        documents: DataFrame,
        to_sets: Callable[[pa.Array], Ragged],
        to_sketches: Callable[[Ragged], np.ndarray] | None = None,
    ) -> None:
        """``to_sets`` maps texts to sorted 64-bit hashes; ``to_sketches`` returns a row per set."""

        def summarize(texts: pa.Array) -> pa.Array:
            sets = to_sets(texts)
            sketches = (
                to_sketches(sets)
                if to_sketches
                else np.zeros((len(sets), 0), SKETCH_TYPE)
            )
            return to_struct_array(
                size=sets.lengths,
                digest=pa.array(
                    [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
                ),
                sketch=Ragged.from_matrix(sketches).to_binary(),
            )

        self._to_sets = to_sets
        self._texts = ensure_min_parallelism(
            select_id_and_text(documents).dropna()
        ).withColumn("text_hash", xxhash64("text"))
        summary = map_slices(
            col("text"), summarize, "size long, digest binary, sketch binary"
        )
        summaries_df = materialize(
            self._texts.withColumn("summary", summary).select(
                "doc_id", "text_hash", "summary.*"
            )
        )
        largest_set = F.max(struct("size", "digest", "text_hash"))
        self._members = materialize(
            summaries_df.groupBy("doc_id")
            .agg(largest_set.alias("set"), count("*").alias("n_rows"))
            .select("doc_id", "n_rows", "set.*")
        )
        representatives_df = (
            self._members.filter("size > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("node"),
                min_by("text_hash", "doc_id").alias("text_hash"),
            )
        )
        distinct_df = summaries_df.select("digest", "size", "sketch").dropDuplicates(
            ["digest"]
        )
        self._firsts = materialize(representatives_df.join(distinct_df, "digest"))
        self.nodes = self._firsts.select("node", "size", "sketch")

    def with_elements(self, node_ids_df: DataFrame) -> DataFrame:
        """Return the ``nodes`` listed in ``node_ids_df``, with their full sets as ``elements``.

        Sets are larger than their source texts, so they are recomputed on demand, not stored.
        """
        to_sets = self._to_sets

        def compute_elements(texts: pa.Array) -> pa.Array:
            sets = to_sets(texts)
            return Ragged(sets.values.view(np.int64), sets.bounds).to_lists()

        selected_df = materialize(
            self._firsts.join(node_ids_df.select("node").distinct(), "node")
        )
        keys_df = broadcast_if_small(selected_df.select("node", "text_hash"))
        return materialize(
            self._texts.withColumnRenamed("doc_id", "node")
            .join(keys_df, ["node", "text_hash"], "semi")
            .dropDuplicates(["node"])
            .join(selected_df, "node")
            .select(
                "node",
                "size",
                "sketch",
                map_slices(col("text"), compute_elements, "array<long>").alias(
                    "elements"
                ),
            )
        )

    def classes(self, roots_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``size``, ``component_id``, ``kept`` and ``n_rows`` for each id."""
        components_df = with_root(
            self._firsts.select("digest", "node"), roots_df, "node", "component_id"
        )
        component_id = coalesce("component_id", "doc_id")
        return self._members.join(components_df, "digest", "left").select(
            "doc_id",
            "size",
            component_id.alias("component_id"),
            (component_id == col("doc_id")).alias("kept"),
            "n_rows",
        )
