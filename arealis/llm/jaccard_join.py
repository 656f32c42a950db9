"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning (Rong et al. 2017).

The shingle fingerprint space is range-partitioned into fragments, which splits each document's set into segments. The
overlap of two sets is computed per fragment and summed per pair. Candidate pairs that cannot reach the threshold are
pruned by prefix filtering on rare shingles (Xiao et al. 2008) and by per-segment bitmap filtering (Sandes et al. 2020).
When prefix shingles are hot keys, sets are joined on segment signatures instead. No filter introduces false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from arealis.llm.documents import (
    DOC_KEY_COLUMNS,
    Columns,
    annotate_documents,
    join_by_key,
    select_keyed_text,
    non_conflicting_columns,
)
from arealis.llm.kernels.arrays import (
    Spans,
    group_sums,
    build_list_array,
    mix64,
    owners,
    run_bounds,
    window_fingerprints,
)
from arealis.llm.kernels.text import TextBatch
from arealis.llm.repeats import DuplicateEntries, find_duplicate_entries
from arealis.llm.segment_signatures import select_rare_signatures
from arealis.llm.staging import stage, stage_with_metrics
from arealis.operators.components import connected_components
from arealis.operators.joins import MAX_BLOCK_ROWS, join_null_safe, split_hot_keys

# Hot-key threshold: an all-pairs comparison is cheap when at most this many sets share a prefix shingle.
CROWD = 32
# One side of each shingle join key is small, so splitting the other side into small blocks replicates few rows.
SHINGLE_BLOCK_ROWS = 2 * CROWD
SEGMENT_BLOCK_ROWS = 1000

_DIGEST_COLUMNS = ["n_shingles", "digest", "check"]
_BITMAP_WORDS = 2


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus indexed for the self-join. Two documents match when their sets are at least ``percent`` similar.

    A document's set contains the 64-bit fingerprints of its distinct shingles of space-separated words, after ASCII
    lowercasing. A text shorter than the shingle width yields one shingle. A null text or one without words has an empty
    set and never matches. Documents with identical sets form an equivalence class, which is joined as a single node.
    """

    members: DataFrame
    classes: DataFrame
    segments: DataFrame
    prefixes: DataFrame
    percent: int
    n_fragments: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        shingle_words: int = 5,
        percent: int = 75,
        n_fragments: int = 8,
        waves: int = 2,
    ) -> JaccardJoin:
        """Shingle and index the documents. Shuffles run in ``waves`` passes: more use less disk but need more scans."""
        if shingle_words < 1 or not 0 < percent <= 100 or n_fragments % waves:
            raise ValueError(
                "shingles need a word, percent must be in (0, 100], and waves must divide n_fragments"
            )
        texts = select_keyed_text(docs)
        digests = annotate_documents(
            texts,
            partial(_compute_set_digests, width=shingle_words),
            "n_shingles long, digest long, check long",
        )
        members, metrics = stage_with_metrics(
            digests.drop("text"), n_shingles=F.sum("n_shingles")
        )
        classes = (
            members.where("n_shingles > 0")
            .groupBy(*_DIGEST_COLUMNS)
            .agg(F.min(struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first"))
        )
        classes = stage(classes.withColumn("node", monotonically_increasing_id()))

        # Shingles that occur only once never contribute to an overlap, and a set with too many of them cannot match.
        shared_segments = find_duplicate_entries(
            texts.drop("doc_id"),
            partial(_build_shingle_entries, width=shingle_words),
            [],
            partial(_split_into_segments, n_fragments=n_fragments),
            "fragment int, n_shared int, shingles array<long>, counts array<long>, bitmap array<long>",
            n_entries=metrics["n_shingles"] or 0,
            waves=waves,
        )
        representatives = classes.selectExpr(
            "first.doc", "first.variant", "node", "n_shingles as size"
        )
        shared_counts = shared_segments.groupBy(*DOC_KEY_COLUMNS).agg(
            F.sum("n_shared").alias("total")
        )
        candidates = representatives.join(shared_counts, DOC_KEY_COLUMNS).where(
            f"100 * total >= {percent} * size"
        )
        segments = shared_segments.join(candidates, DOC_KEY_COLUMNS).dropDuplicates(
            [*DOC_KEY_COLUMNS, "fragment"]
        )
        segments = stage(
            segments.select(
                "node", "size", "fragment", "n_shared", "shingles", "counts", "bitmap"
            )
        )
        return cls(
            members,
            classes,
            segments,
            stage(_select_prefix_shingles(segments, percent)),
            percent,
            n_fragments,
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``class_id`` and ``component_id`` for each input row.

        ``class_id`` is the smallest id with an identical set, and ``component_id`` is the smallest id in the connected
        component. Either may be the document's own id.
        """
        return self._grouped().selectExpr(
            "doc_id",
            "n_shingles",
            "first.doc_id as class_id",
            "leader.doc_id as component_id",
        )

    def links(self) -> DataFrame:
        """Return each matching pair of classes once: ``class_id``, ``other_class_id``, ``overlap`` and ``similarity``.

        The output is quadratic in the size of a near-duplicate cluster. :meth:`components` does not need every pair.
        """
        edges = self._verify(
            self._pairs(
                self.prefixes.selectExpr("*", "node as component", "true as astray")
            )
        )
        for endpoint in ("node", "other"):
            edges = edges.join(
                self.classes.selectExpr(
                    f"node as {endpoint}", f"first as {endpoint}_first"
                ),
                endpoint,
            )
        return edges.selectExpr(
            "least(node_first, other_first).doc_id as class_id",
            "greatest(node_first, other_first).doc_id as other_class_id",
            "overlap",
            "overlap / (sizes - overlap) as similarity",
        )

    def leaders(self) -> DataFrame:
        """Return the key of the first document in each connected component."""
        return (
            self._grouped()
            .where("doc = leader.doc and variant = leader.variant")
            .select(*DOC_KEY_COLUMNS)
        )

    def _grouped(self) -> DataFrame:
        labelled = self.classes.join(self._labels(), "node", "left")
        labelled = stage(
            labelled.withColumn("component", coalesce("component", "node"))
        )
        leaders = labelled.groupBy("component").agg(F.min("first").alias("leader"))
        grouped = self.members.join(
            join_null_safe(labelled, leaders, ["component"]), _DIGEST_COLUMNS, "left"
        )
        own_key = struct(*DOC_KEY_COLUMNS, "doc_id")
        return grouped.withColumns(
            {name: coalesce(name, own_key) for name in ("first", "leader")}
        )

    def _labels(self) -> DataFrame:
        """Label each matched class with its component, skipping comparisons between already connected classes.

        Each class is first compared with one hub per prefix shingle, which connects a near-duplicate cluster in linear
        time. The hub is the set with the largest fraction of its shingles remaining. It may be an outlier, such as a
        longer page that quotes the duplicates, so hot shingles get a second hub, chosen pseudo-randomly and therefore
        likely to belong to the cluster.
        """
        posting = struct("node", "size", "rest")
        hubs = self.prefixes.groupBy("shingle").agg(
            max_by(posting, struct(col("rest") / col("size"), "node")).alias("best"),
            min_by(posting, xxhash64("node")).alias("drawn"),
            F.min("size").alias("smallest"),
            count("*").alias("n_holders"),
        )
        postings = join_null_safe(
            self.prefixes, hubs.where("n_holders > 1"), ["shingle"]
        )
        # Positional filter: a posting too late in its set to match the shingle's smallest set cannot match any other.
        postings = stage(
            postings.where(self._similar(col("rest"), col("size") + col("smallest")))
        )
        hub = expr(f"explode(if(n_holders > {CROWD}, array(best, drawn), array(best)))")
        hub_pairs = (
            postings.alias("a")
            .withColumn("b", hub)
            .where("a.node != b.node")
            .where(self._within_reach())
        )
        edges = stage(self._verify(_distinct_pairs(hub_pairs)).select("node", "other"))
        labels = connected_components(edges)
        cross_edges = self._bridges(postings.select(self.prefixes.columns), labels)
        cross_edges, metrics = stage_with_metrics(
            cross_edges.select("node", "other"), n=count("*")
        )
        return (
            connected_components(edges.union(cross_edges)) if metrics["n"] else labels
        )

    def _bridges(self, postings: DataFrame, labels: DataFrame) -> DataFrame:
        """Find all edges between different components.

        Each such edge has an endpoint outside its shingle's most frequent component, so only those endpoints (flagged
        ``astray``) are compared with the other sets that contain the shingle.
        """
        postings = stage(
            postings.join(labels, "node", "left").withColumn(
                "component", coalesce("component", "node")
            )
        )
        stats = postings.groupBy("shingle", "component").count().groupBy("shingle")
        stats = stats.agg(
            max_by("component", struct("count", "component")).alias("main"),
            count("*").alias("n"),
        )
        unresolved = join_null_safe(postings, stats.where("n > 1"), ["shingle"])
        return self._verify(
            self._pairs(
                unresolved.selectExpr(*postings.columns, "component != main as astray")
            )
        )

    def _with_bitmaps(self, postings: DataFrame) -> DataFrame:
        """Add each set's shared shingle count and a ``bitmap`` in which each shared shingle toggles one bit."""
        slots = product(range(self.n_fragments), range(_BITMAP_WORDS))
        bitmap = array(
            *(
                expr(f"bit_xor(if(fragment = {fragment}, bitmap[{word}], 0))")
                for fragment, word in slots
            )
        )
        set_bitmaps = self.segments.groupBy("node").agg(
            F.sum("n_shared").alias("n_shared"), bitmap.alias("bitmap")
        )
        return stage(postings.join(set_bitmaps, "node"))

    def _pairs(self, postings: DataFrame) -> DataFrame:
        """Generate cross-component candidate pairs from shingles for which at least one side is flagged ``astray``.

        A shingle is used as a join key only if it produces at most ``CROWD`` comparisons per posting.
        """
        # In a matching pair, the smaller set has the shingle early enough to match a set of its own size. Pages that
        # are mostly the same template but too different to match have it later, so they are never compared.
        postings = self._with_bitmaps(
            postings.withColumn("early", self._similar(col("rest"), 2 * col("size")))
        )
        pair_count_sql = "count_if(astray) * count_if(early) + count_if(astray and early) * count_if(not early)"
        is_hot = expr(f"{pair_count_sql} > {CROWD} * count(*) as is_crowded")
        hot_shingles = (
            postings.groupBy("shingle")
            .agg(F.min("node").alias("other"), is_hot)
            .where("is_crowded")
        )
        hot_shingles, metrics = stage_with_metrics(
            hot_shingles.select("shingle", "other"), n=count("*")
        )
        pairs = self._meet_on_shingles(
            postings.join(hot_shingles, "shingle", "left_anti")
        )
        if metrics["n"]:
            pairs = pairs.union(
                self._meet_on_segments(postings.join(hot_shingles, "shingle"))
            )
        return pairs.distinct()

    def _meet_on_shingles(self, postings: DataFrame) -> DataFrame:
        left = postings.where("astray").withColumn(
            "right_is_early", explode(lit([True, False]))
        )
        right = postings.withColumn("right_is_early", col("early"))
        condition = expr("a.node < b.node or not b.astray") & self._within_reach()
        keys = ["shingle", "right_is_early"]
        return self._meet(
            left.where("right_is_early or early"),
            right,
            keys,
            condition,
            SHINGLE_BLOCK_ROWS,
        )

    def _meet_on_segments(self, postings: DataFrame) -> DataFrame:
        """Group sets connected by hot shingles into families, and join each family's members on segment signatures.

        If a matching pair's rarest common shingle is hot, its entire overlap lies in the two sets' suffixes, which
        start at their first hot shingle. A set's slack is its suffix length minus the overlap required to match a set
        of the same size. The suffixes of a matching pair differ in at most as many shingles as the sum of their slacks.
        """
        families = connected_components(
            postings.select("node", "other").distinct()
        ).toDF("node", "family")
        members = postings.groupBy(
            "node", "size", "n_shared", "bitmap", "component"
        ).agg(F.max("rest").alias("rest"))
        slack = expr(f"rest - {2 * self.percent} * size div {100 + self.percent}")
        members = stage(members.withColumn("slack", slack).join(families, "node"))
        sets = _rank_shingles_by_frequency(
            self.segments.join(members.select("node", "rest"), "node"), "rest"
        )
        signatures = select_rare_signatures(
            members,
            sets.selectExpr("node", "slice(ranked, -int(rest), int(rest)) as shingles"),
        )
        left = signatures.where("astray").withColumn("left_band", col("band"))
        right = signatures.where("band <= partner or not astray").withColumn(
            "left_band", col("partner")
        )
        condition = expr("a.band != b.band or a.node < b.node or not b.astray")
        return self._meet(
            left, right, ["signature", "left_band"], condition, SEGMENT_BLOCK_ROWS
        )

    def _meet(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: list[str],
        condition: Column,
        block_rows: int,
    ) -> DataFrame:
        """Join on ``keys``, keeping cross-component pairs that satisfy ``condition`` and pass the bitmap filter."""
        n_words = self.n_fragments * _BITMAP_WORDS
        left, right, keys = split_hot_keys(
            left, right, keys, "node", pair_cost=(MAX_BLOCK_ROWS / block_rows) ** 2
        )
        hamming_sql = " + ".join(
            f"bit_count(a.bitmap[{word}] ^ b.bitmap[{word}])" for word in range(n_words)
        )
        bitmap_filter = self._similar(
            expr(f"(a.n_shared + b.n_shared - ({hamming_sql})) div 2"),
            expr("a.size + b.size"),
        )
        joined = (
            left.alias("a")
            .join(right.alias("b"), keys)
            .where(expr("a.component != b.component") & condition & bitmap_filter)
        )
        endpoints = [
            "least(a.node, b.node) as node",
            "greatest(a.node, b.node) as other",
        ]
        return joined.selectExpr(*endpoints, "a.size + b.size as sizes")

    def _within_reach(self) -> Column:
        """Positional filter: check whether ``a`` and ``b`` could match if this were their rarest common shingle."""
        return self._similar(least("a.rest", "b.rest"), col("a.size") + col("b.size"))

    def _similar(self, overlap: Column, sizes: Column) -> Column:
        return 100 * overlap >= self.percent * (sizes - overlap)

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and keep the pairs that reach the similarity threshold.

        A hub is always in the ``other`` column. The ``node`` segments are joined first, so that adaptive query
        execution sees the true size of a hub's skewed partition and splits it.
        """
        node_segments = self.segments.select("node", "fragment", "shingles")
        other_segments = self.segments.selectExpr(
            "node as other", "fragment", "shingles as other_shingles"
        )
        segment_pairs = pairs.join(node_segments, "node").join(
            other_segments, ["other", "fragment"]
        )
        overlap = F.sum(size(array_intersect("shingles", "other_shingles"))).alias(
            "overlap"
        )
        pair_overlaps = segment_pairs.groupBy("node", "other", "sizes").agg(overlap)
        return pair_overlaps.where(self._similar(col("overlap"), col("sizes")))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each :class:`JaccardJoin` component.

    Ties between rows with the same id and text go to the row whose remaining columns, cast to a string in order, sort
    first. Documents without words are never near duplicates, so all of them are kept.
    """
    leader_docs = join_by_key(
        docs, JaccardJoin.of(docs, shingle_words, percent).leaders().distinct(), "inner"
    )
    tiebreaker = struct(
        *non_conflicting_columns(docs, ["doc_id", "text"], "docs.")
    ).cast("string")
    rows = leader_docs.select(
        "found.*", struct("docs.*").alias("row"), tiebreaker.alias("others")
    )
    return (
        rows.groupBy(DOC_KEY_COLUMNS)
        .agg(min_by("row", "others").alias("row"))
        .select("row.*")
    )


def _select_prefix_shingles(segments: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: its rarest shared shingles, at least one of which any similar set must contain.

    ``rest`` is the number of the set's shingles from this one onward, in ascending frequency order.
    """
    sets = _rank_shingles_by_frequency(segments, "size")
    prefix = f"slice(ranked, 1, greatest(size(ranked) - ({percent} * size + 99) div 100 + 1, 0))"
    exploded = sets.selectExpr(
        "node",
        "size",
        "size(ranked) as n_shared",
        f"posexplode({prefix}) as (place, shingle)",
    )
    return exploded.selectExpr(
        "shingle", "node", "size", "bigint(n_shared - place) as rest"
    )


def _rank_shingles_by_frequency(segments: DataFrame, passthrough_col: str) -> DataFrame:
    """Collect each set's shared shingles into a ``ranked`` array, sorted by ascending frequency."""
    ranked = sort_array(flatten(collect_list(arrays_zip("counts", "shingles"))))[
        "shingles"
    ]
    return segments.groupBy("node", passthrough_col).agg(ranked.alias("ranked"))


def _distinct_pairs(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "a.node", "b.node as other", "a.size + b.size as sizes"
    ).distinct()


def _build_shingle_sets(texts: TextBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text, and the text index of each shingle."""
    fingerprints, words = texts.word_fingerprints()
    windows = Spans.windows(words.bounds, width)
    shingles = window_fingerprints(fingerprints, windows.start, windows.end)
    text_idx = windows.owner
    for start, end in pairwise(windows.bounds.tolist()):
        shingles[start:end].sort()
    distinct_idx = run_bounds(shingles, text_idx)[:-1]
    return shingles[distinct_idx], text_idx[distinct_idx]


def _build_shingle_entries(texts: TextBatch, width: int) -> tuple[np.ndarray, Columns]:
    shingles, text_idx = _build_shingle_sets(texts, width)
    return text_idx, {"key": shingles}


def _compute_set_digests(texts: TextBatch, width: int) -> Columns:
    """Compute the size and a 128-bit digest of each shingle set."""
    shingles, text_idx = _build_shingle_sets(texts, width)
    bounds = np.searchsorted(text_idx, np.arange(texts.n_texts + 1))
    hashes = mix64(shingles)
    digest, checksum = (
        group_sums(values, bounds).view(np.int64) for values in (hashes, mix64(hashes))
    )
    return {"n_shingles": np.diff(bounds), "digest": digest, "check": checksum}


def _split_into_segments(repeats: DuplicateEntries, n_fragments: int) -> Columns:
    """Split each document's shared shingles into segments at the fragment boundaries."""
    doc_idx = owners(repeats.bounds)
    keys = repeats.entries["key"]
    order = np.lexsort([keys, doc_idx])
    order = order[run_bounds(keys[order], doc_idx)[:-1]]
    shingles = keys[order]
    fragment = (shingles >> 48) * n_fragments >> 16
    bounds = run_bounds(doc_idx[order], fragment)
    bit_masks = (
        (shingles >> 6) % _BITMAP_WORDS == np.arange(_BITMAP_WORDS)[:, None]
    ).astype(np.uint64) << (shingles & 63)
    bitmaps = (
        np.bitwise_xor.reduceat(bit_masks, bounds[:-1], axis=1).T.ravel().view(np.int64)
    )
    return repeats.keys(order[bounds[:-1]]) | {
        "fragment": fragment[bounds[:-1]],
        "n_shared": np.diff(bounds),
        "shingles": build_list_array(shingles.view(np.int64), bounds),
        "counts": build_list_array(repeats.entries["count"][order], bounds),
        "bitmap": build_list_array(bitmaps, _BITMAP_WORDS * np.arange(len(bounds))),
    }
