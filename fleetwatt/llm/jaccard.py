"""An exact self-join on the Jaccard similarity of word shingles, split by set size (Deng, Tao and Li, 2018).

1. Equal sets are folded into one class, so a group of copies is compared only once.
2. A small set enumerates the fixed-size subsets of its prefix; even among common shingles these
   are rarely shared by chance. A large set would have too many, and scans the inverted lists of its
   prefix instead. The boundary between the two is the size with the least estimated cost.
3. Sets that share a signature are gathered into blocks of bounded size; see ``meetings``.
4. Each block counts exact overlaps, and passes on just enough links to connect its sets.

No list, block or number of partners is capped, and no task gets more than a block and as many
visitors. The texts are read three times; only those that may have a partner are shuffled.
"""

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    flatten,
    log2,
    min_by,
    posexplode,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwatt.llm.batches import to_list_array, lengths_to_offsets, iter_text_chunks
from fleetwatt.llm.blocks import linked_pairs, spanning_links
from fleetwatt.llm.bloom import filter_possible_matches, bloom_filter_size
from fleetwatt.llm.components import connected_components
from fleetwatt.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    cast_id,
    limit_arrow_batches,
    sanitize_text,
    exclude_documents,
)
from fleetwatt.llm.meetings import (
    BLOCK_SETS,
    compute_block_capacity,
    filter_multi_block_groups,
    build_index_probes,
    meetings,
    place,
    reassign_large_groups,
    build_tree_probes,
)
from fleetwatt.llm.shingles import (
    SimilarityConfig,
    find_optimal_size_boundary,
    set_id,
    generate_signatures,
)
from fleetwatt.operators.skew import salted_join
from fleetwatt.session import materialize, scratch

# Shingle frequencies are estimated in 2 to this power counters, chosen by the top bits of the hash.
_COUNTER_BITS = 22


def _counter_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _COUNTER_BITS)).view(np.int64)


def _estimate_shingle_frequencies(
    docs: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Per counter, the binary logarithm of the number of sets that share its shingles: a fixed 4 MB.

    Every document is counted, but a shingle that occurs once in a few neighbouring chunks adds nothing.
    That keeps the mass of unique shingles out of the shuffle and out of the counters.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in batched(iter_text_chunks(batches), 6):
            sets = {
                set_id(own): own
                for chunk in chunks
                for own in similarity.sets(chunk["text"])
            }
            shingles = np.concatenate(list(sets.values()))
            shingles.sort()
            repeated, repeats = np.unique(
                shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
            )
            yield pa.record_batch(
                {"counter": _counter_indices(repeated), "sets": repeats + 1}
            )

    counts = docs.select(sanitize_text()).mapInArrow(count, "counter long, sets long")
    totals = (
        counts.groupBy("counter")
        .agg(log2(F.sum("sets")).cast("tinyint").alias("level"))
        .toArrow()
    )
    levels = np.zeros(1 << _COUNTER_BITS, np.uint8)
    levels[totals["counter"].to_numpy()] = totals["level"].to_numpy()
    return levels


def _compute_set_metadata(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Per row: ``document``, ``set_id`` and ``size``; and once per set and chunk, ``prefix`` and ``scan_cost``."""
    commonness = docs.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(docs, similarity)
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = list(similarity.sets(chunk["text"]))
            ids, prefixes, costs = (
                list(map(set_id, sets)),
                [None] * len(sets),
                np.zeros(len(sets)),
            )
            for row in {key: row for row, key in enumerate(ids) if key}.values():
                size = len(sets[row])
                levels = commonness.value[_counter_indices(sets[row])]
                rarest = np.argsort(levels, kind="stable")[
                    : similarity.prefix_length(size, similarity.witnesses(size))
                ]
                prefixes[row] = sets[row][rarest].tobytes()
                costs[row] = (
                    len(rarest)
                    + np.exp2(levels[rarest], dtype=float).sum() / BLOCK_SETS
                )
            yield pa.record_batch(
                {
                    "document": chunk["document"],
                    "set_id": pa.array(ids, pa.binary()),
                    "size": list(map(len, sets)),
                    "prefix": pa.array(prefixes, pa.binary()),
                    "scan_cost": costs,
                }
            )

    schema = f"document {DOCUMENT_KEY_TYPE}, set_id binary, size long, prefix binary, scan_cost double"
    return docs.select(document_key(), sanitize_text()).mapInArrow(describe, schema)


def _entries(
    described: DataFrame, similarity: SimilarityConfig, boundary: int | None
) -> DataFrame:
    """One row per set and signature."""
    prefixed = described.where("scan_cost > 0")
    if boundary is None:
        histogram = prefixed.groupBy("size").agg(F.count("*"), F.sum("scan_cost"))
        boundary = find_optimal_size_boundary(similarity, histogram.collect())

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed = (
            (row["set_id"], *kind)
            for batch in batches
            for row in batch.to_pylist()
            for kind in generate_signatures(
                similarity,
                boundary,
                row["size"],
                np.frombuffer(row["prefix"], np.uint64),
            )
        )
        for rows in batched(signed, 1024):
            ids, is_subset, values, needed, leading = zip(*rows, strict=True)
            lists = to_list_array(
                np.concatenate(values).view(np.int64),
                lengths_to_offsets(list(map(len, values))),
            )
            yield pa.record_batch(
                {
                    "set_id": ids,
                    "is_subset": is_subset,
                    "needed": needed,
                    "leading": leading,
                    "signatures": lists,
                }
            )

    schema = "set_id binary, is_subset boolean, needed long, leading long, signatures array<long>"
    signed = prefixed.select("set_id", "size", "prefix").mapInArrow(sign, schema)
    return signed.select(
        "*", posexplode("signatures").alias("place", "signature")
    ).select(
        "set_id",
        "is_subset",
        "needed",
        (col("place") < col("leading")).alias("leads"),
        "signature",
    )


def _find_candidates(
    entries: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The sets that share enough signatures to have a partner, with the leading ``signatures`` they share.

    Each is given a ``home``: a tag of the least set in any of its lists. Near copies mostly get the same.
    """
    tag = xxhash64("set_id")
    lists = entries.groupBy("signature").agg(
        F.min(tag).alias("home"), F.max(tag).alias("last")
    )
    shared = keep(lists.where("home != last").drop("last"))
    likely = keep(
        filter_possible_matches(
            entries, shared, "signature", bloom_filter_size(shared.count())
        )
    )
    found = salted_join(likely, shared, ["signature"], "inner")
    return (
        found.groupBy("set_id", "is_subset", "needed")
        .agg(
            F.size(collect_set("signature")).alias("shared"),
            collect_set(when(col("leads"), col("signature"))).alias("signatures"),
            F.min(when(col("leads"), col("home"))).alias("home"),
        )
        .where("shared >= needed AND home IS NOT NULL")
        .groupBy("set_id")
        .agg(
            flatten(collect_list("signatures")).alias("signatures"),
            F.min("home").alias("home"),
        )
    )


class JaccardJoin:
    """The join of a table of ``doc_id`` and ``text`` with itself. Creating it runs the candidate search.

    Words are runs without ASCII white space, with A-Z folded. A text with fewer words than a shingle
    is one shingle. A null text or one without words has an empty set and is linked with nothing.
    Rows with equal non-empty sets are linked, repeated rows too. Null ids sort last, and rows that
    share an id are told apart by their texts. Texts are compared whole however long, and other columns
    are ignored. ``boundary`` overrides the choice by cost.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        boundary: int | None = None,
    ):
        self._docs, self._similarity = docs, similarity
        limit_arrow_batches(docs.sparkSession)
        with scratch(docs.sparkSession) as keep:
            described = keep(_compute_set_metadata(docs, similarity))
            self._documents = materialize(
                described.select("document", "set_id", "size")
            )
            self._classes = materialize(
                described.where("size > 0")
                .groupBy("set_id", "size")
                .agg(F.min("document").alias("node"), F.count("*").alias("copies"))
            )
            contenders = _find_candidates(
                _entries(described, similarity, boundary), keep
            )
            contenders = keep(contenders.join(self._classes, "set_id").drop("set_id"))
            self._capacity = compute_block_capacity(contenders)
            self._placed = place(contenders, self._capacity)

    def pairs(self) -> DataFrame:
        """Every link between different sets: the least ``doc_id`` and ``other_id`` of the two, and ``jaccard``."""
        links = self._compare(
            self._placed,
            build_index_probes(self._placed, self._similarity),
            linked_pairs,
            "jaccard double",
        )
        return links.selectExpr(
            "least(node, partner).doc_id AS doc_id",
            "greatest(node, partner).doc_id AS other_id",
            "jaccard",
        )

    def groups(self) -> DataFrame:
        """Per row: ``doc_id``, ``n_shingles``, ``component_id`` (the least id that links lead to) and ``n_links``.

        To count links, all blocks of a group of distinct near copies must meet each other. That work
        is spread over tasks, but grows with the square of the group; :meth:`components` avoids it.
        """
        links = self._spanning_links(
            self._placed, build_index_probes(self._placed, self._similarity)
        )
        return self._grouped(links).selectExpr(
            "document.doc_id",
            "size AS n_shingles",
            "leader.doc_id AS component_id",
            "n_links",
        )

    def components(self) -> DataFrame:
        """Per row: ``doc_id``, ``n_shingles`` and ``component_id``, without comparing sets known to be connected."""
        grouped = self._grouped(self._connecting_links())
        return grouped.selectExpr(
            "document.doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
        )

    def deduplicated(self) -> DataFrame:
        """The rows, with all their columns, that are linked with nothing or have their component's least id."""
        linked = (
            self._grouped(self._connecting_links())
            .where("n_links > 0")
            .groupBy("document", "leader")
            .count()
        )
        surplus = materialize(linked.where("document != leader OR count > 1"))
        # Where a group's first row is itself repeated, its rows are all taken out and one is put back.
        repeated = surplus.where("document = leader").select(
            "document", "document.doc_id"
        )
        keyed = self._docs.select(cast_id(), document_key(), struct("*").alias("row"))
        one_each = (
            filter_possible_matches(keyed, repeated, "doc_id")
            .join(repeated, "document", "left_semi")
            .groupBy("document")
            .agg(min_by("row", to_json("row")).alias("row"))
        )
        return exclude_documents(self._docs, surplus).union(one_each.select("row.*"))

    def _connecting_links(self) -> DataFrame:
        """Crowded homes are first connected by one visit per set. A large group found so then meets only outsiders."""
        placed = self._placed
        if filter_multi_block_groups(placed).isEmpty():
            return self._spanning_links(
                placed, build_index_probes(placed, self._similarity)
            )
        first = self._spanning_links(
            filter_multi_block_groups(placed),
            build_tree_probes(filter_multi_block_groups(placed)),
        )
        placed = reassign_large_groups(
            placed, connected_components(first, "node", "partner"), self._capacity
        )
        return first.union(
            self._spanning_links(placed, build_index_probes(placed, self._similarity))
        )

    def _spanning_links(self, placed: DataFrame, visits: DataFrame) -> DataFrame:
        return materialize(
            self._compare(placed, visits, spanning_links, "linked_documents long")
        )

    def _grouped(self, links: DataFrame) -> DataFrame:
        classes = (
            self._classes.join(
                connected_components(links, "node", "partner"), "node", "left"
            )
            .join(
                links.groupBy("node").agg(F.sum("linked_documents").alias("others")),
                "node",
                "left",
            )
            .selectExpr(
                "set_id",
                "coalesce(root, node) AS leader",
                "copies - 1 + coalesce(others, 0) AS n_links",
            )
        )
        rows = salted_join(self._documents, classes, ["set_id"], "left")
        return rows.selectExpr(
            "document",
            "size",
            "coalesce(leader, document) AS leader",
            "coalesce(n_links, 0) AS n_links",
        )

    def _compare(
        self, placed: DataFrame, visits: DataFrame, links_of: Callable, measure: str
    ) -> DataFrame:
        similarity = self._similarity
        columns = StructType.fromDDL(
            f"node {DOCUMENT_KEY_TYPE}, partner {DOCUMENT_KEY_TYPE}, {measure}"
        )
        schema = to_arrow_schema(columns)

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batched(links_of(similarity, batches), 4096):
                yield pa.RecordBatch.from_pylist(list(rows), schema)

        keyed = self._docs.select(
            cast_id(), document_key().alias("node"), sanitize_text()
        )
        texts = filter_possible_matches(
            keyed, placed.select("node.doc_id"), "doc_id"
        ).dropDuplicates(["node"])
        members = meetings(placed, visits, self._capacity).join(
            texts.drop("doc_id"), "node"
        )
        in_turn = members.repartition("block", "shift").sortWithinPartitions(
            "block", "shift", "is_visitor", "node"
        )
        return in_turn.mapInArrow(compare, columns)
