"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

With shingles sorted by ascending document frequency, two sets with an overlap of `o` share at least
`k` of their first `size - o + k` shingles (Wang, Li and Feng, 2012). A larger `k` means more postings
to join but fewer candidates to verify, so `k` is chosen per document to minimize the estimated cost.

Hashes are only used for candidate generation, where a collision can only add false positives.
Candidate pairs are verified against the actual words.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wearline.frames import aggregate, extend, extend_without_inlining, project
from wearline.llm.batches import find_run_offsets
from wearline.llm.blocks import (
    BLOCK_BYTES,
    CorpusLookup,
    LookupRequests,
    run_corpus_lookup,
)
from wearline.llm.columns import DOC_ID, TEXT, stash_columns, restore_columns
from wearline.llm.components import smallest_reachable
from wearline.llm.joins import ROWS_PER_SALT, attach, filter_documents
from wearline.llm.scratch import materialize_to_parquet
from wearline.llm.words import split_words
from wearline.session import checkpointed

POSTINGS_PER_SLICE = 1000

# Verifying a candidate costs about as much as joining one posting per shingle in the document.
_VERIFY_COST = 1.0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIGNATURE_BITS = 512
_PREFIX_COLUMNS = (
    "words fingerprint prefix n_unique matches commonness signature".split()
)
_IS_CANDIDATE = "fingerprint IS NOT NULL"


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size, Jaccard threshold and upper bound on the required prefix overlap."""

    shingle_words: int = 5
    threshold: float = 0.8
    most_matches: int = 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.most_matches < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                f"Counts must be positive and the threshold within (0, 1]: {self}"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


class SimilarPairs(NamedTuple):
    """Full similarity join result, with exact duplicates collapsed into one representative."""

    links: DataFrame
    """All similar pairs of representatives: ids `a <= b`, `n_shared`, `n_union` and `jaccard`."""
    members: DataFrame
    """Input rows without `text`, plus `n_shingles`, `representative_id` and `n_links`."""


def find_similar_pairs(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    block_bytes: int = BLOCK_BYTES,
) -> SimilarPairs:
    """Find all similar pairs of distinct texts and assign each row its representative.

    Rows with the same words, ignoring ASCII case, are exact duplicates and are represented by their
    smallest id. `n_links` counts the other rows that a row matches, including its exact duplicates.
    `n` near duplicates produce `n * (n - 1) / 2` pairs. Prefer `find_similar_groups` when only the
    groups are needed, as it connects them without enumerating every pair.

    A text without words matches nothing and represents itself. A row with a null id matches nothing
    and has no representative. Distinct texts that share an id are compared as usual.
    """
    profiles = _build_profiles(docs, settings, block_bytes)
    distinct_texts = _deduplicate_profiles(profiles)
    singleton_stars = extend(distinct_texts, star="struct(commonness, text_id)")
    verified_pairs = materialize_to_parquet(
        _verify_candidate_pairs(
            _build_cross_star_pairs(singleton_stars, settings), distinct_texts, settings
        ),
        "links",
    )
    links = project(
        verified_pairs, "least(a, b) AS a", "greatest(a, b) AS b", "n_shared", "n_union"
    )
    links = extend(links, jaccard="n_shared / n_union")
    return SimilarPairs(
        links, _assign_representatives(profiles, distinct_texts, verified_pairs)
    )


def find_similar_groups(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster similar documents, adding `n_shingles` and `component_id` and dropping `text`.

    Each document is treated as a set of ASCII-lowercased shingles; a text shorter than the shingle
    size is a single shingle. Documents are linked if their Jaccard similarity meets the threshold,
    and `component_id` is the smallest `doc_id` in the document's connected component.

    Texts without words have no links. Rows with a null id have no links and a null `component_id`.
    Rows with the same id belong to the same component.
    """
    profiles = _build_profiles(docs, settings, block_bytes)
    links = _find_spanning_links(profiles, settings)
    roots = project(smallest_reachable(links), "root", doc_id="node")
    labelled = attach(profiles, roots, "doc_id")
    labelled = extend(labelled, component_id="coalesce(root, doc_id)")
    return restore_columns(labelled, "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the documents with the smallest id in each `find_similar_groups` group, unchanged.

    Rows with a null id are kept. Rows with the same id and text are deduplicated.
    """

    def flag_representatives(df: DataFrame) -> DataFrame:
        return extend(find_similar_groups(df, settings), kept="doc_id <=> component_id")

    return filter_documents(docs, flag_representatives)


def choose_prefix_overlap(
    frequencies: np.ndarray, shortest: int, most_matches: int
) -> int:
    """Choose the cheapest required prefix overlap, given a document's frequencies sorted ascending.

    Requiring `k` matches extends the minimum prefix length `shortest` by `k - 1`. Every posting of
    that prefix must be joined, and at most one in `k` yields a candidate that must be verified.
    """
    n_postings = np.cumsum(frequencies - 1, dtype=float)[shortest - 1 :][:most_matches]
    n_candidates = n_postings / np.arange(1, len(n_postings) + 1)
    return (
        int(np.argmin(n_postings + n_candidates * len(frequencies) * _VERIFY_COST)) + 1
    )


class _PrefixLookup(CorpusLookup):
    """Computes shingle document frequencies and builds prefixes for documents that may match."""

    request_types = {"key": pa.int32(), "documents": pa.int32()}
    aggregates = {"documents": "sum"}
    answer_type = pa.int32()
    result_schema = (
        "doc_id bigint, n_shingles bigint, words string, fingerprint binary, prefix array<bigint>, "
        "n_unique bigint, matches int, commonness double, signature array<bigint>"
    )

    def __init__(self, settings: SimilaritySettings) -> None:
        self._similarity = settings

    def requests(self, block: pa.RecordBatch) -> LookupRequests:
        shingle_size = self._similarity.shingle_words
        words = split_words(pc.ascii_lower(block["text"]))
        n_words = np.diff(words.bounds)
        doc_idx, starts = words.windows(
            np.maximum(n_words - shingle_size + 1, n_words > 0)
        )
        last_word_idx = words.bounds[doc_idx + 1] - 1
        word_hashes = words.digests[:, 0].copy()
        hashes = np.zeros(len(starts), np.uint64)
        for word_idx in (starts + offset for offset in range(shingle_size)):
            hashes = hashes * _HASH_MULTIPLIER + word_hashes[
                np.minimum(word_idx, last_word_idx)
            ] * (word_idx <= last_word_idx)

        encoded = pa.array(hashes).dictionary_encode()
        distinct_hashes = encoded.dictionary.to_numpy()
        packed_pairs = np.sort(doc_idx << 32 | encoded.indices.to_numpy())
        packed_pairs = packed_pairs[find_run_offsets(packed_pairs)[:-1]]
        doc_idx = packed_pairs >> 32
        shingle_idx = packed_pairs & 0xFFFFFFFF
        # The high 32 bits of a hash select the bucket, so only the low 32 bits need to be sent.
        columns = {
            "key": distinct_hashes.astype(np.int32),
            "documents": np.bincount(shingle_idx),
        }
        return LookupRequests(
            columns,
            distinct_hashes >> 32,
            (doc_idx, shingle_idx, distinct_hashes.view(np.int64)),
        )

    def answers(self, totals: pa.Table) -> pa.Array:
        clamped = pc.min_element_wise(totals["documents"], np.iinfo(np.int32).max)
        return clamped.cast(pa.int32()).combine_chunks()

    def results(self, block: pa.RecordBatch, context: tuple, answers: pa.Array) -> dict:
        doc_idx, shingle_idx, hashes = context
        ratio = self._similarity.ratio
        frequencies = answers.to_numpy()
        offsets = np.searchsorted(doc_idx, np.arange(len(block) + 1))
        sizes = np.diff(offsets)
        min_prefix_len = (
            sizes * (ratio.denominator - ratio.numerator) // ratio.denominator + 1
        )
        n_unique = np.bincount(
            doc_idx[frequencies[shingle_idx] == 1], minlength=len(block)
        )
        has_id = block["doc_id"].is_valid().to_numpy(zero_copy_only=False)

        # Most documents are pruned here because none of their prefix shingles occur elsewhere.
        profiles = [(None,) * len(_PREFIX_COLUMNS)] * len(block)
        for row in np.flatnonzero((n_unique < min_prefix_len) & (sizes > 0) & has_id):
            doc_shingles = shingle_idx[offsets[row] : offsets[row + 1]]
            doc_shingles = doc_shingles[
                np.lexsort([hashes[doc_shingles], frequencies[doc_shingles]])
            ]
            matches = choose_prefix_overlap(
                frequencies[doc_shingles],
                min_prefix_len[row],
                self._similarity.most_matches,
            )
            prefix = hashes[
                doc_shingles[n_unique[row] : min_prefix_len[row] + matches - 1]
            ]
            mean_log_frequency = np.log(frequencies[doc_shingles]).mean()
            normalized_text = b" ".join(
                block["text"][row].as_buffer().to_pybytes().lower().split()
            )
            fingerprint = hashlib.sha256(normalized_text).digest()
            features = (
                n_unique[row],
                matches,
                mean_log_frequency,
                _compute_bitmap_signature(hashes[doc_shingles]),
            )
            profiles[row] = (normalized_text, fingerprint, prefix, *features)
        prefix_columns = dict(zip(_PREFIX_COLUMNS, zip(*profiles)))
        return {"doc_id": block["doc_id"], "n_shingles": sizes, **prefix_columns}


def _compute_bitmap_signature(hashes: np.ndarray) -> np.ndarray:
    """Build an XOR bitmap whose Hamming distances lower-bound the sets' symmetric differences."""
    flips = np.bincount(hashes % _SIGNATURE_BITS, minlength=_SIGNATURE_BITS)
    return np.packbits(flips & 1).view(np.int64)


def _build_profiles(
    docs: DataFrame, settings: SimilaritySettings, block_bytes: int
) -> DataFrame:
    """Compute the shingle count of every row and the prefix of each row that may have a match."""
    df = stash_columns(docs, "text", doc_id=DOC_ID, text=TEXT)
    return materialize_to_parquet(
        run_corpus_lookup(df, _PrefixLookup(settings), ["doc_id", "text"], block_bytes),
        "prefixes",
    )


def _deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate candidate profiles by fingerprint, keeping the smallest id as `b`."""
    agg_exprs = {name: f"first({name})" for name in ("n_shingles", *_PREFIX_COLUMNS)}
    del agg_exprs["fingerprint"]
    distinct_texts = aggregate(
        profiles.filter(_IS_CANDIDATE),
        ["fingerprint"],
        b="min(doc_id)",
        group_size="count(*)",
        **agg_exprs,
    )
    return materialize_to_parquet(
        extend(distinct_texts, text_id="monotonically_increasing_id()"),
        "distinct-texts",
    )


def _assign_representatives(
    profiles: DataFrame, distinct_texts: DataFrame, links: DataFrame
) -> DataFrame:
    """Add each row's representative and link count: its duplicates plus all rows of linked texts."""
    endpoints_expr = """inline(array(struct(text_id, other_rows AS rows),
                                struct(other.text_id AS text_id, own_rows AS rows)))"""
    neighbor_counts = aggregate(
        links.selectExpr(endpoints_expr), ["text_id"], rows="sum(rows)"
    )
    representatives = project(
        distinct_texts.join(neighbor_counts, "text_id", "left"),
        "fingerprint",
        "group_size",
        representative_id="b",
        n_links="group_size - 1 + coalesce(rows, 0)",
    )
    candidates = attach(
        profiles.filter(_IS_CANDIDATE),
        checkpointed(representatives),
        "fingerprint",
        "doc_id",
    )
    singletons = extend(
        profiles.filter(f"NOT ({_IS_CANDIDATE})"),
        representative_id="doc_id",
        n_links="0L",
    )
    members = singletons.unionByName(candidates.drop("group_size"))
    return restore_columns(members, "n_shingles", "representative_id", "n_links")


def _find_spanning_links(
    profiles: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return a subset of links, as ids `a` and `b`, that preserves the connected components.

    This avoids enumerating all pairs within a group. Exact duplicates link to one representative.
    Each distinct text is then compared with the hubs of its posting lists, which groups most near
    duplicates into star clusters. Finally, pairs from different stars are searched exhaustively.
    """
    distinct_texts = _deduplicate_profiles(profiles)
    duplicate_groups = distinct_texts.filter("group_size > 1").select(
        "fingerprint", "b", "group_size"
    )
    duplicate_links = project(profiles.filter(_IS_CANDIDATE), "fingerprint", a="doc_id")
    duplicate_links = attach(duplicate_links, duplicate_groups, "fingerprint", "a")

    hub_links = checkpointed(
        _verify_candidate_pairs(
            _build_hub_pairs(distinct_texts), distinct_texts, settings
        )
    )
    stars = aggregate(hub_links, ["text_id"], star="max(other)")
    clustered_texts = attach(distinct_texts, checkpointed(stars), "text_id")
    cross_star_links = _verify_candidate_pairs(
        _build_cross_star_pairs(clustered_texts, settings), distinct_texts, settings
    )
    return duplicate_links.select("a", "b").union(
        hub_links.union(cross_star_links).select("a", "b")
    )


def _build_postings(texts: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode prefixes into one row per `shingle`. Texts rank by mean log shingle frequency."""
    return project(
        texts.selectExpr("*", "posexplode(prefix) AS (offset, shingle)"),
        "shingle",
        *extra_columns,
        own="""named_struct('text', struct(commonness, text_id), 'size', n_shingles,
                            'position', n_unique + offset, 'matches', matches)""",
    )


def _build_hub_pairs(texts: DataFrame) -> DataFrame:
    """Pair each posting with its list's hub, the text with the highest mean log shingle frequency."""
    postings = _build_postings(texts)
    hubs = aggregate(postings, ["shingle"], other="max(own)", group_size="count(*)")
    pairs = attach(
        postings, checkpointed(hubs.filter("group_size > 1")), "shingle", "own.text"
    )
    return pairs.filter("own.text <> other.text")


def _required_overlap(left_size: str, right_size: str, ratio: Fraction) -> str:
    divisor = ratio.numerator + ratio.denominator
    return f"(({left_size} + {right_size}) * {ratio.numerator} + {divisor - 1}) div {divisor}"


def _build_cross_star_pairs(
    texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Generate candidate pairs of postings from different star clusters, once per shared shingle.

    The probe side excludes each posting list's highest-ranked star, so a star adds no join cost in
    its own lists. Long lists are split into slices, which are probed in separate tasks. Variants of
    a text share prefixes even when they fall just below the threshold; a bitmap filter inside the
    join (Sandes et al., 2017) prunes those pairs before they are materialized.
    """
    postings = _build_postings(
        texts, "signature", "coalesce(star, struct(commonness, text_id)) AS star"
    )
    shingle_stats = aggregate(
        postings,
        ["shingle"],
        leader="max(star)",
        mixed="min(star.text_id) <> max(star.text_id)",
        least_size="min(own.size)",
        group_size="count(*)",
    )
    shingle_stats = checkpointed(
        shingle_stats.filter(f"mixed OR group_size > {ROWS_PER_SALT}")
    )
    min_overlap = _required_overlap("own.size", "least_size", settings.ratio)
    postings = extend(
        attach(postings, shingle_stats, "shingle", "own.text"),
        slices=f"group_size div {POSTINGS_PER_SLICE} + 1",
    ).filter(f"mixed AND own.position < own.size - {min_overlap} + own.matches")
    probe_postings = project(
        postings.filter("star <> leader"),
        "shingle",
        "own",
        "star",
        "signature",
        slice="explode(sequence(0, slices - 1))",
    )
    index_postings = project(
        postings,
        "shingle",
        other="own",
        other_star="star",
        other_signature="signature",
        slice="pmod(hash(own.text), slices)",
    )
    hamming_distance = " + ".join(
        f"bit_count(signature[{i}] ^ other_signature[{i}])"
        for i in range(_SIGNATURE_BITS // 64)
    )
    overlap = _required_overlap("own.size", "other.size", settings.ratio)
    return probe_postings.join(index_postings, ["shingle", "slice"]).filter(
        f"star < other_star AND {hamming_distance} <= own.size + other.size - 2 * ({overlap})"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Filter posting pairs by size and prefix overlap, then verify their exact shingle overlap."""
    ratio = settings.ratio
    shingle_size = settings.shingle_words
    pairs = extend(
        pairs,
        overlap=_required_overlap("own.size", "other.size", ratio),
        matches="least(own.matches, other.matches)",
    ).filter(
        """overlap <= least(own.size, other.size)
           AND own.position < own.size - overlap + matches
           AND other.position < other.size - overlap + matches"""
    )
    pairs = project(
        pairs, "overlap", "matches", text_id="own.text.text_id", other="other.text"
    )
    candidates = aggregate(pairs, pairs.columns, found="count(*)").filter(
        "found >= matches"
    )

    text_columns = {"words": "words", "size": "n_shingles", "rows": "group_size"}
    left = project(
        texts, "text_id", a="b", **{f"own_{k}": v for k, v in text_columns.items()}
    )
    right = project(
        texts,
        "b",
        other_id="text_id",
        **{f"other_{k}": v for k, v in text_columns.items()},
    )
    joined = candidates.join(left, "text_id").join(
        right, expr("other.text_id = other_id")
    )
    joined = extend_without_inlining(
        joined, ours="split(own_words, ' ')", theirs="split(other_words, ' ')"
    )
    left_shingles, right_shingles = (
        f"""transform(sequence(1, greatest(size({words_col}) - {shingle_size - 1}, 1)),
                      start -> concat_ws(' ', slice({words_col}, start, {shingle_size})))"""
        for words_col in ("ours", "theirs")
    )
    joined = extend_without_inlining(
        joined,
        n_shared=f"bigint(size(array_intersect({left_shingles}, {right_shingles})))",
    )
    return project(
        joined.filter("n_shared >= overlap"),
        *"text_id other a b own_rows other_rows n_shared".split(),
        n_union="own_size + other_size - n_shared",
    )
