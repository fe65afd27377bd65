"""Positional inverted index and phrase search over a corpus.

The index is partitioned by document: each file holds the posting lists of its own documents, sorted
by term. Building it therefore needs no shuffle, and the postings of a very common word are spread
across all files. A search starts from the posting list of each phrase's rarest word and intersects
it with the next rarest, so long lists are probed only for the few remaining candidates.
"""

from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.measures import zero_if_null
from wattledger.functions.text import ascii_lower
from wattledger.llm.documents import ROW_KEY, extract_matches
from wattledger.llm.joins import prepare_join_side
from wattledger.operators.joins import lookup_join, checkpoint_and_check_broadcast
from wattledger.scratch import materialize, materialize_as_parquet

# ASCII letters and digits, plus all non-ASCII characters.
INDEXED_WORD_PATTERN = rf"[{ascii_letters}{digits}\x{{80}}-\x{{10FFFF}}]+"

# End-of-document sentinel, whose position gives the document length. Real words are never empty.
_END = ""
_CANDIDATE_KEY = ["phrase", *ROW_KEY, "anchor"]


def extract_terms(text: Column) -> Column:
    """Return a text's terms in order: the 64-bit hashes of its ASCII-lowercased words."""
    return F.transform(extract_matches(text, INDEXED_WORD_PATTERN), _hash_word)


@dataclass(frozen=True)
class PhraseIndex:
    """Materialized ``postings``: ``term``, document row key and zero-based ``position``."""

    postings: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, vocabulary: DataFrame | None = None
    ) -> "PhraseIndex":
        """Index the ``text`` column of ``documents``, which must have a row key.

        If the queries are known in advance, pass their distinct terms (column ``term``) as
        ``vocabulary`` to store only those posting lists.
        """
        words = F.concat(
            extract_matches("text", INDEXED_WORD_PATTERN), F.array(F.lit(_END))
        )
        postings = documents.select(
            *ROW_KEY, F.posexplode(words).alias("position", "word")
        ).select(_hash_word(F.col("word")).alias("term"), *ROW_KEY, "position")
        if vocabulary is not None:
            sentinel = documents.sparkSession.range(1, numPartitions=1).select(
                _hash_word(F.lit(_END))
            )
            postings = _filter_by_terms(
                postings, vocabulary.select("term").union(sentinel)
            )
        return cls(
            materialize_as_parquet(postings.sortWithinPartitions("term"), "postings")
        )

    def lengths(self) -> DataFrame:
        """Return each document's word count (``n_words``) by row key."""
        sentinels = self.postings.where(F.col("term") == _hash_word(F.lit(_END)))
        return sentinels.groupBy(*ROW_KEY).agg(
            F.max("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find occurrences of ``phrases`` (a unique ``phrase`` key and its ``terms``).

        A match has all of a phrase's words in order, with at most ``slop`` other words among them.
        For each occurrence of the phrase's rarest word, return the shortest match anchored there:
        ``phrase``, the row key, the word positions ``start`` and ``end`` (exclusive), and
        ``n_inserted``, which is 0 for an exact match.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        plans, can_broadcast = checkpoint_and_check_broadcast(
            self._rarest_first(phrases)
        )

        def with_plan(candidates: DataFrame) -> DataFrame:
            return lookup_join(
                candidates, plans, "phrase", "inner", can_broadcast, salt="id_hash"
            )

        rarest_terms = plans.select("phrase", F.col("plan")[0]["term"].alias("term"))
        anchors = lookup_join(
            self.postings, rarest_terms, "term", "inner", can_broadcast, salt="id_hash"
        )
        anchors = anchors.select("phrase", *ROW_KEY, F.col("position").alias("anchor"))

        # A single-word phrase has no second term, so it is intersected with its own posting list.
        second_rarest = F.slice("plan", F.least(F.size("plan"), F.lit(2)), 1)
        second_postings = _filter_by_terms(
            self.postings, plans.select(second_rarest[0]["term"]).distinct()
        )
        pruned_anchors = _intersect_postings(
            with_plan(anchors), second_rarest, second_postings, slop
        )
        pruned_anchors = materialize(pruned_anchors.select(*_CANDIDATE_KEY).distinct())

        candidate_docs = prepare_join_side(pruned_anchors.select("id_hash").distinct())
        candidate_postings = self.postings.join(candidate_docs, "id_hash", "left_semi")
        term_hits = (
            _intersect_postings(
                with_plan(pruned_anchors), F.col("plan"), candidate_postings, slop
            )
            .groupBy(*_CANDIDATE_KEY)
            .agg(
                F.sort_array(
                    F.collect_set(F.struct("side", "distance", "drift"))
                ).alias("found")
            )
        )
        return _find_min_slop_matches(with_plan(term_hits), slop)

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Build a ``plan`` (terms and offsets, rarest first) per phrase whose terms all occur."""
        phrase_terms = phrases.select(
            "phrase", F.posexplode("terms").alias("offset", "term")
        )
        query_postings = _filter_by_terms(
            self.postings, phrase_terms.select("term").distinct()
        )
        frequencies, can_broadcast = checkpoint_and_check_broadcast(
            query_postings.groupBy("term").count()
        )
        plan_entry = F.struct(
            zero_if_null("count").alias("frequency"), "offset", "term"
        )
        return (
            lookup_join(
                phrase_terms, frequencies, "term", small=can_broadcast, salt="phrase"
            )
            .groupBy("phrase")
            .agg(F.sort_array(F.collect_list(plan_entry)).alias("plan"))
            .where(F.col("plan")[0]["frequency"] > 0)
        )


def _hash_word(word: Column) -> Column:
    # ``lower`` is much faster, but would also lowercase non-ASCII letters.
    is_ascii = F.length(word) == F.octet_length(word)
    return F.xxhash64(F.when(is_ascii, F.lower(word)).otherwise(ascii_lower(word)))


def _filter_by_terms(postings: DataFrame, terms: DataFrame) -> DataFrame:
    terms, can_broadcast = checkpoint_and_check_broadcast(terms.toDF("term"))
    return lookup_join(
        postings, terms, "term", "left_semi", can_broadcast, salt="id_hash"
    )


def _intersect_postings(
    candidates: DataFrame, plan_entries: Column, postings: DataFrame, slop: int
) -> DataFrame:
    """Probe the postings for each candidate's ``plan_entries`` at their expected positions.

    A term ``distance`` positions to one ``side`` (-1, 0 or 1) of the phrase's rarest term is probed
    at the same distance from the ``anchor`` in the document, plus an outward ``drift`` of up to
    ``slop`` positions. The join key includes the document, so no term is a hot key.
    """
    relative_offset = F.col("offset") - F.col("anchor_offset")
    probes = (
        candidates.select(
            *_CANDIDATE_KEY,
            F.col("plan")[0]["offset"].alias("anchor_offset"),
            F.inline(plan_entries),
        )
        .withColumns(
            {
                "side": F.signum(relative_offset).cast("int"),
                "distance": F.abs(relative_offset),
            }
        )
        .withColumn("drift", F.explode(F.sequence(F.lit(0), F.abs("side") * slop)))
        .withColumn(
            "position",
            F.col("anchor") + relative_offset + F.col("side") * F.col("drift"),
        )
    )
    # Force a sort-merge join: Spark's size estimate ignores the fan-out and might broadcast probes.
    return probes.hint("merge").join(
        postings, ["term", *ROW_KEY, "position"], "left_semi"
    )


def _find_min_slop_matches(candidates: DataFrame, slop: int) -> DataFrame:
    def extend_match(side: int) -> Column:
        """Extend outwards from the anchor, greedily matching each term at its nearest position."""

        def advance(state: Column, hit: Column) -> Column:
            is_next = (hit["side"] == side) & (hit["distance"] == state["distance"] + 1)
            next_state = F.struct(
                hit["distance"].alias("distance"), hit["drift"].alias("drift")
            )
            return F.when(
                is_next & (hit["drift"] >= state["drift"]), next_state
            ).otherwise(state)

        initial_state = F.struct(F.lit(0).alias("distance"), F.lit(0).alias("drift"))
        return F.aggregate("found", initial_state, advance)

    left = F.col("left")
    right = F.col("right")
    anchor = F.col("anchor")
    n_inserted = left["drift"] + right["drift"]
    return (
        candidates.withColumns({"left": extend_match(-1), "right": extend_match(1)})
        .where(
            (left["distance"] + 1 + right["distance"] == F.size("plan"))
            & (n_inserted <= slop)
        )
        .select(
            "phrase",
            *ROW_KEY,
            (anchor - left["distance"] - left["drift"]).alias("start"),
            (anchor + 1 + right["distance"] + right["drift"]).alias("end"),
            n_inserted.alias("n_inserted"),
        )
    )
