"""Small test corpora and single-machine reference implementations of the operators.

All texts in this module are synthetic.
"""

from __future__ import annotations

import base64
import random
import re
from functools import cache
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import tiktoken
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from wearline.llm.queries import TRAINING_VOCABULARY, get_tokenizer_path

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two  words ",
    "it's they'Re we'll 'tis o'r''s don't've 'l 'v",
    "no break wide　 \u0085next\x1c\x00line ",
    "naïve ÉCOLE straße 東京タワー ๑๒๓ ½ 👩‍👩‍👧 é \U00010d4a's \U000323b0's",
    "a<|endoftext|>b  <|endoftext|><|endoftext|> <|endo<|endoftext|>'s <|endoftext|",
    "   trailing and leading\n\n\n  ",
]

_TEXT_FRAGMENTS = [
    *"  \n\t'''stmdrevla1.<|>-é東 　😀½\x1c",
    "<|endoftext|>",
    " the",
    "ing",
    "'ll",
]
edge_case_text_strategy = st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=40).map(
    "".join
) | st.text(max_size=20)

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *"block key row row_key part salt words prefix rank rate copy kept group_size owner".split(),
    *"position place digest payload root decoded N_Words n_tokens".split(),
    "odd. name",
)


def make_documents_df(spark, rows, num_partitions: int = 3):
    """Build a DataFrame from `(doc_id, text)` rows, optionally followed by `lang` and `source`."""
    names = ("doc_id", "text", "lang", "source")
    schema = pa.schema(
        [("doc_id", pa.int64()), *((name, pa.string()) for name in names[1:])]
    )
    records = [{"lang": "en", "source": "web"} | dict(zip(names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def assert_columns_preserved(row, *overwritten: str) -> None:
    """Assert that column names are unique and extra columns are unchanged, except `overwritten`."""
    names = [name.lower() for name in row.__fields__]
    assert len(names) == len(set(names))
    assert all(
        row[name] == "mine"
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in overwritten
    )


def to_sorted_tuples(rows) -> list:
    return sorted(map(tuple, rows), key=repr)


def generate_prose(
    seed: int, n_words: int, common=("the", "of", "and", "to", "a", "in", "is", "it")
) -> str:
    """Generate synthetic sentences, drawing about a third of the words from `common`."""
    rng = random.Random(seed)
    syllables = "ba den fi gor hul ki lam mo nes pra qui ros tel ur vin wa".split()
    tokens = []
    for i in range(n_words):
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        weights = [1 / rank for rank in range(1, len(common) + 1)]
        word = rng.choices(common, weights)[0] if rng.random() < 0.33 else rare_word
        tokens.append({0: word.capitalize(), 11: f"{word}."}.get(i % 12, word))
    return " ".join(tokens)


def replace_words(text: str, *positions: int, mark: object = "x") -> str:
    """Replace the word at each given position with `mark` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def find_component_roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_similar_groups(rows, width: int, threshold_pct: int) -> list[tuple]:
    shingled_docs = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    docs_with_id = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(docs_with_id, 2)
        if (overlap := len(x & y))
        and 100 * overlap >= threshold_pct * (len(x) + len(y) - overlap)
    ]
    roots = find_component_roots([doc_id for doc_id, _ in docs_with_id], edges)
    return [
        (doc_id, len(shingle_set), roots.get(doc_id))
        for doc_id, shingle_set in shingled_docs
    ]


def brute_force_similar_pairs(
    rows, width: int, threshold_pct: int
) -> tuple[list, list]:
    """Return similar pairs of distinct texts, and each row's representative id and link count."""
    ids_by_text = {}
    for doc_id, text in rows:
        if doc_id is not None and words(text):
            ids_by_text.setdefault(" ".join(words(ascii_lower(text))), []).append(
                doc_id
            )
    shingle_sets = {text: shingles(text, width) for text in ids_by_text}
    links = []
    link_counts = {text: len(doc_ids) - 1 for text, doc_ids in ids_by_text.items()}
    for x, y in combinations(ids_by_text, 2):
        overlap = len(shingle_sets[x] & shingle_sets[y])
        union = len(shingle_sets[x] | shingle_sets[y])
        if 100 * overlap >= threshold_pct * union:
            links.append(
                (
                    *sorted([min(ids_by_text[x]), min(ids_by_text[y])]),
                    overlap,
                    union,
                    overlap / union,
                )
            )
            link_counts[x] += len(ids_by_text[y])
            link_counts[y] += len(ids_by_text[x])

    def make_member_row(doc_id, text) -> tuple:
        if doc_id is None or not text:
            return doc_id, len(shingles(text, width)), doc_id, 0
        return (
            doc_id,
            len(shingle_sets[text]),
            min(ids_by_text[text]),
            link_counts[text],
        )

    return links, [
        make_member_row(doc_id, " ".join(words(ascii_lower(text))))
        for doc_id, text in rows
    ]


@cache
def library_encoding() -> tiktoken.Encoding:
    lines = Path(get_tokenizer_path(TRAINING_VOCABULARY)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
