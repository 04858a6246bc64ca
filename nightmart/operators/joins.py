"""Skew-aware joins that stay balanced when one key accounts for a large share of either side.

Rows with a skewed key are salted, and matching rows on the other side are replicated for every salt. Milder
skew is left to adaptive execution. No join here forces a broadcast; Spark decides that by size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nightmart.operators.salting import (
    NO_KEYS,
    detect_skewed_keys,
    is_integer,
    key_hash,
    with_salt,
)
from nightmart.operators.sizing import is_broadcast, is_small
from nightmart.operators.wide_joins import wide_left_join

# Join keys: column names shared by both sides, or a mapping from left to right column names.
JoinKeys = Sequence[str] | Mapping[str, str]


@dataclass(frozen=True)
class JoinSkew:
    """Skewed key hashes per side, from :func:`detect_skewed_keys`. Only inner joins can salt right-side skew."""

    left: frozenset[int] = NO_KEYS
    right: frozenset[int] = NO_KEYS


NO_SKEW = JoinSkew()


def lookup_join(
    df: DataFrame,
    *lookups: tuple[DataFrame, Mapping[str, str]],
    distinct: bool = False,
    crowded: frozenset[int] | None = None,
) -> DataFrame:
    """Left-join ``df`` to its parent table, that table to its own parent, and so on through ``lookups``.

    Every row is preserved. Duplicate parent keys cause fan-out, but ``distinct`` deduplicates identical parent rows.
    ``crowded`` holds the hashes of the skewed join keys in ``df``; by default they are detected by sampling.

    The lookups are joined in reverse order, so the largest table is shuffled once and unmatched rows
    never cause skew on a null key.
    """
    child_dfs = [df, *(parent_df for parent_df, _ in lookups)]
    joined_df, has_fanout = child_dfs.pop(), False
    for child_df, (parent_df, on) in zip(reversed(child_dfs), reversed(lookups)):
        is_skew_known = child_df is df and crowded is not None
        skew = JoinSkew(
            left=(
                crowded if is_skew_known else _detect_left_skew(child_df, joined_df, on)
            ),
            right=detect_skewed_keys(
                joined_df if has_fanout else parent_df, list(on.values())
            ),
        )
        joined_df = _left_join(
            child_df, joined_df.distinct() if distinct else joined_df, on, skew
        )
        has_fanout = has_fanout or bool(skew.right)
    return joined_df


def wide_lookup_join(
    df: DataFrame, parent_df: DataFrame, on: Mapping[str, str], proxy_df: DataFrame
) -> DataFrame:
    """Like :func:`lookup_join`, for wide, materialized rows with integer keys. Compresses the shuffle where possible.

    ``proxy_df`` approximates the key distribution of ``df`` and is cheap to count and sample.
    """
    skewed_keys = detect_skewed_keys(proxy_df, list(on))
    if (
        is_small(df)
        or is_broadcast(parent_df)
        or detect_skewed_keys(parent_df, list(on.values()))
    ):
        return lookup_join(df, (parent_df, on), crowded=skewed_keys)
    return wide_left_join(
        df, parent_df, on, proxy_df.count() + parent_df.count(), skewed_keys
    )


def anti_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    null_safe: bool = False,
    *,
    crowds: JoinSkew | None = None,
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``, keeping duplicates. By default nulls never match."""
    return skew_aware_join(
        left,
        _select_join_keys(right, on),
        on,
        "left_anti",
        null_safe=null_safe,
        crowds=crowds,
    )


def semi_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows of ``left`` with at least one match in ``right``, keeping duplicates."""
    return skew_aware_join(left, _select_join_keys(right, on), on, "left_semi")


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    *,
    null_safe: bool = False,
    crowds: JoinSkew | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting skewed keys to distribute them across tasks.

    By default skewed keys are detected by sampling ``left``. Pass ``crowds`` if they are already known, can be
    detected from a cheaper table, or may occur on the right side.
    """
    key_map = _normalize_join_keys(on)
    _validate_key_types(left, right, key_map)
    crowds = crowds or JoinSkew(_detect_left_skew(left, right, key_map))
    if crowds.right and how != "inner":
        raise ValueError(f"a {how} join cannot spread the rows of its right side")

    right_aliases = {
        name: f"{name}_right" for name in key_map.values() if name in left.columns
    }
    right = right.withColumnsRenamed(right_aliases)
    left_keys = list(key_map)
    right_keys = [right_aliases.get(name, name) for name in key_map.values()]
    conditions = [
        col(a).eqNullSafe(col(b)) if null_safe else col(a) == col(b)
        for a, b in zip(left_keys, right_keys)
    ]
    if crowds == NO_SKEW:
        # Adaptive execution cannot split a shuffle that the join shares with an aggregation on the same
        # key. Also comparing the key hash does not affect the result, but gives the join its own shuffles.
        conditions.append(key_hash(left, left_keys) == key_hash(right, right_keys))
    else:
        right_only_skew = crowds.right - crowds.left
        left = with_salt(
            left, "left_salt", left_keys, spread=crowds.left, repeated=right_only_skew
        )
        right = with_salt(
            right,
            "right_salt",
            right_keys,
            spread=right_only_skew,
            repeated=crowds.left,
        )
        conditions.append(col("left_salt") == col("right_salt"))
    return left.join(right, conditions, how).drop(
        "left_salt", "right_salt", *right_aliases.values()
    )


def _left_join(
    left: DataFrame, right: DataFrame, on: Mapping[str, str], crowds: JoinSkew
) -> DataFrame:
    if crowds == NO_SKEW:
        return left.join(right, [col(a) == col(b) for a, b in on.items()], "left")
    if not crowds.right:
        return skew_aware_join(left, right, on, "left", crowds=crowds)
    unmatched_df = anti_join(left, right, on, crowds=JoinSkew(crowds.left))
    return skew_aware_join(left, right, on, crowds=crowds).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _detect_left_skew(
    left: DataFrame, right: DataFrame, on: Mapping[str, str]
) -> frozenset[int]:
    return (
        NO_KEYS
        if is_small(left) or is_broadcast(right)
        else detect_skewed_keys(left, list(on))
    )


def _validate_key_types(
    left: DataFrame, right: DataFrame, key_map: Mapping[str, str]
) -> None:
    """Reject join keys that need an implicit cast other than integer widening, since their hashes would differ."""
    for a, b in key_map.items():
        if left.schema[a].dataType != right.schema[b].dataType and not (
            is_integer(left, a) and is_integer(right, b)
        ):
            raise TypeError(
                f"cannot join {left.schema[a].simpleString()} to {right.schema[b].simpleString()}"
            )


def _select_join_keys(df: DataFrame, on: JoinKeys) -> DataFrame:
    """Select the join keys of ``df``. Unless they will be broadcast, deduplicate to shrink hot keys before shuffling."""
    keys_df = df.select(*_normalize_join_keys(on).values())
    return keys_df if is_broadcast(keys_df) else keys_df.distinct()


def _normalize_join_keys(on: JoinKeys) -> Mapping[str, str]:
    return on if isinstance(on, Mapping) else {name: name for name in on}
