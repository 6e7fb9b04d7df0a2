"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from wearline.frames import aggregate, extend, project
from wearline.llm.columns import stash_columns, restore_columns
from wearline.session import checkpointed

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 100_000
SALTED_KEYS = 10_000

_ROW_KEY = "concat_ws(':', doc_id, xxhash64(text))"


def _fits_broadcast(df: DataFrame) -> bool:
    n_rows, size_bytes = aggregate(
        df, [], rows="count(*)", size="sum(octet_length(to_json(struct(*))))"
    ).first()
    return n_rows <= BROADCAST_ROWS and (size_bytes or 0) <= BROADCAST_BYTES


def attach(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str | None = None
) -> DataFrame:
    """Left-join `rows` to `lookup`, a materialized table with one row per `key`. Null keys match.

    The lookup table is broadcast if its measured size is small enough. Otherwise the most skewed
    keys, according to its `group_size` column, are salted using the SQL expression `spread_by`.
    Omit `spread_by` only when keys rarely repeat in `rows`.
    """

    def null_safe_left_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        key_aliases = {name: f"other_{name}" for name in keys}
        condition = expr(
            " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
        )
        return left.join(right.withColumnsRenamed(key_aliases), condition, "left").drop(
            *key_aliases.values()
        )

    if _fits_broadcast(lookup):
        return null_safe_left_join(rows, broadcast(lookup), key)
    if spread_by is None:
        return null_safe_left_join(rows, lookup, key)

    # Any key outside the top SALTED_KEYS accounts for less than 1 / SALTED_KEYS of the rows.
    skewed_keys = lookup.filter(f"group_size > {ROWS_PER_SALT}").orderBy(
        desc("group_size"), key
    )
    salt_counts = project(
        skewed_keys.limit(SALTED_KEYS), key, salts=f"group_size div {ROWS_PER_SALT} + 1"
    )
    rows, lookup = (
        null_safe_left_join(side, broadcast(salt_counts), key)
        for side in (rows, lookup)
    )
    rows = extend(rows, salt=f"pmod(xxhash64({spread_by}), coalesce(salts, 1))")
    lookup = extend(lookup, salt="explode(sequence(0, coalesce(salts, 1) - 1))")
    return null_safe_left_join(
        rows.drop("salts"), lookup.drop("salts"), key, "salt"
    ).drop("salt")


def filter_documents(
    docs: DataFrame, flag_rows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the documents that `flag_rows` marks as `kept`, unchanged.

    Rows are keyed by id and text together, so ids may be null or duplicated. At most one row is
    kept per key.
    """
    flags = flag_rows(project(docs, "doc_id", "text", row_key=_ROW_KEY))
    flags_by_key = aggregate(
        flags, ["row_key"], stays="bool_or(kept)", group_size="count(*)"
    )
    rejected_or_duplicate_keys = checkpointed(
        flags_by_key.filter("NOT stays OR group_size > 1")
    )
    keyed_docs = stash_columns(docs, row_key=_ROW_KEY, part="spark_partition_id()")
    flagged_docs = attach(
        keyed_docs, rejected_or_duplicate_keys, "row_key", spread_by="part"
    )
    retained_docs = flagged_docs.filter("stays IS NULL")
    if not rejected_or_duplicate_keys.filter("stays").isEmpty():
        retained_docs = retained_docs.unionByName(
            flagged_docs.filter("stays").dropDuplicates(["row_key"])
        )
    return restore_columns(retained_docs)
