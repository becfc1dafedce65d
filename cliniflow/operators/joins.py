"""Join helpers that keep NULL keys from piling into one shuffle partition.

Rows whose join key is NULL can never match, yet a hash shuffle sends all of them to the same
partition. For outer joins they still have to be kept, so they are split off before the join and
added back afterwards with the other side's columns NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pad(df: DataFrame, other_cols: list[tuple[str, str]]) -> DataFrame:
    return df.select("*", *[F.lit(None).cast(t).alias(c) for c, t in other_cols])


def _unmatchable(df: DataFrame, key: str, side: str, never_match=()) -> Column:
    """Join key where NULL (and ``never_match``) keys become distinct text that matches nothing.

    Such rows then spread over all partitions by a hash of their content instead of piling into
    the single partition a NULL key hashes to, and the data needs only one pass. The replacement
    starts with a NUL character, which exported identifiers never contain.
    """
    k = F.col(key)
    keyed = k.isNotNull()
    if never_match:
        keyed = keyed & ~k.isin(*never_match)
    return F.when(keyed, k).otherwise(_salt(df, side))


def _salt(df: DataFrame, tag: str) -> Column:
    """NUL, a tag and a hash of the row's content: text no real key equals."""
    return F.concat(F.lit("\u0000" + tag),
                    F.xxhash64(*[F.col(c) for c in df.columns]).cast("string"))


def _is_text(df: DataFrame, key: str) -> bool:
    return df.schema[key].dataType.simpleString() == "string"


def full_outer_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Full outer equi-join on ``left_key = right_key``; NULL keys never match.

    Column names of the two sides must be distinct. Every matching pair gives a row; unmatched rows
    of either side appear once with NULLs for the other side.
    """
    left_types = [(f.name, f.dataType.simpleString()) for f in left.schema.fields]
    right_types = [(f.name, f.dataType.simpleString()) for f in right.schema.fields]
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"full_outer_join: both sides carry columns {sorted(clash)}")
    columns = [c for c, _ in left_types] + [c for c, _ in right_types]
    if _is_text(left, left_key) and _is_text(right, right_key):
        lj = left.withColumn("_jl", _unmatchable(left, left_key, "L"))
        rj = right.withColumn("_jr", _unmatchable(right, right_key, "R"))
        return lj.join(rj, lj["_jl"] == rj["_jr"], "full_outer").select(*columns)
    lk, rk = F.col(left_key), F.col(right_key)
    lnn, rnn = left.where(lk.isNotNull()), right.where(rk.isNotNull())
    joined = lnn.join(rnn, lnn[left_key] == rnn[right_key], "full_outer")
    left_nulls = _pad(left.where(lk.isNull()), right_types)
    right_nulls = right.where(rk.isNull()).select(
        *[F.lit(None).cast(t).alias(c) for c, t in left_types], "*")
    return reduce(DataFrame.unionByName,
                  [joined.select(*columns), left_nulls.select(*columns),
                   right_nulls.select(*columns)])


#: Tasks over which rows with a NULL key are spread when NULL is to match NULL.
NULL_SPREAD = 16


def join_null_matching(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys`` where NULL equals NULL, for comparing records by all their fields.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``; key columns are kept once, from
    ``left``. A plain NULL-safe join sends all rows with the same NULL keys to one task. Here those of
    ``left`` are dealt over several tasks, and the matching rows of ``right`` are repeated in each, so
    ``right`` should be the side with fewer of them.
    """
    def some_null(df: DataFrame) -> Column:
        return reduce(lambda a, b: a | b, [df[k].isNull() for k in keys])

    spread = F.pmod(F.xxhash64(*left.columns, F.monotonically_increasing_id()), F.lit(NULL_SPREAD))
    x = left.withColumn("_deal", F.when(some_null(left), spread).otherwise(0))
    copies = F.when(some_null(right), F.sequence(F.lit(0), F.lit(NULL_SPREAD - 1))).otherwise(F.array(F.lit(0)))
    y = right.withColumn("_copy", F.explode(copies)).withColumnsRenamed({k: f"_r_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys],
                  F.col("_deal") == F.col("_copy"))
    return x.join(y, same, how).drop("_deal", "_copy", *[f"_r_{k}" for k in keys])


def anti_join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose ``keys`` equal no row of ``right`` (NULL equal to NULL)."""
    return join_null_matching(left, right.select(keys).distinct(), keys, "left_anti")


def left_join_routing_nulls(left: DataFrame, right: DataFrame, left_keys: list[str],
                            right_keys: list[str]) -> DataFrame:
    """Left outer join ``left_keys = right_keys`` where left rows with a NULL key cannot gather in
    one partition.

    Such rows cannot match. When a key is text, a row with any NULL key gets a salted text key
    that matches nothing, so the data is joined in one pass; otherwise those rows are split off
    and added back with the right side's columns NULL. Column names of the two sides must differ.
    """
    right_types = [(f.name, f.dataType.simpleString()) for f in right.schema.fields]
    cols = left.columns + [c for c, _ in right_types]
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in left_keys])
    text = [i for i, k in enumerate(left_keys) if _is_text(left, k)]
    if text:
        i = text[0]
        salted = F.when(any_null, _salt(left, "K")).otherwise(F.col(left_keys[i]))
        lj = left.withColumn("_jk", salted)
        cond = reduce(lambda a, b: a & b, [
            (lj["_jk"] if j == i else lj[lk]) == right[rk]
            for j, (lk, rk) in enumerate(zip(left_keys, right_keys))])
        return lj.join(right, cond, "left").select(*cols)
    keyed_left = left.where(~any_null)
    cond = reduce(lambda a, b: a & b,
                  [keyed_left[lk] == right[rk] for lk, rk in zip(left_keys, right_keys)])
    keyed = keyed_left.join(right, cond, "left")
    unkeyed = _pad(left.where(any_null), right_types)
    return keyed.select(*cols).unionByName(unkeyed.select(*cols))


def full_outer_join_small_side(big: DataFrame, small: DataFrame, big_key: str,
                               small_key: str, never_match=()) -> DataFrame:
    """Full outer join for a skewed ``big`` side and a ``small`` side with few rows per key.

    Computed as ``big`` left-joined to ``small`` plus the ``small`` rows whose key occurs in no
    ``big`` row. A left join lets adaptive execution split a hot key's partition of ``big`` (or
    broadcast ``small`` when it is under the size threshold), which a full outer join cannot do;
    the unmatched ``small`` rows are found against the distinct keys of ``big``, a pass that reads
    only the columns the key depends on. NULL keys and the values in ``never_match`` (such as a
    not-found sentinel) match nothing. Keys must be text.
    """
    big_types = [(f.name, f.dataType.simpleString()) for f in big.schema.fields]
    small_types = [(f.name, f.dataType.simpleString()) for f in small.schema.fields]
    cols = [c for c, _ in big_types] + [c for c, _ in small_types]
    bj = big.withColumn("_jb", _unmatchable(big, big_key, "B", never_match))
    sk = F.col(small_key)
    small_keyed = sk.isNotNull() & ~sk.isin(*never_match) if never_match else sk.isNotNull()
    s = small.where(small_keyed)
    matched = bj.join(s, bj["_jb"] == s[small_key], "left").select(*cols)
    bk = F.col(big_key)
    big_keyed = bk.isNotNull() & ~bk.isin(*never_match) if never_match else bk.isNotNull()
    keys = big.where(big_keyed).select(bk.alias("_k")).distinct()
    lonely = s.join(keys, s[small_key] == keys["_k"], "left_anti")
    small_only = lonely.unionByName(small.where(sk.isNull() | ~small_keyed)).select(
        *[F.lit(None).cast(t).alias(c) for c, t in big_types], "*")
    return matched.unionByName(small_only.select(*cols))
