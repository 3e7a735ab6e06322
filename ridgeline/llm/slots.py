"""A filter of fixed size that tells, before any shuffle, which rows a join may need.

Each key sets one bit. A row whose bit is unset has no partner; one whose bit is
set may have one, so the join itself still decides. More keys than bits only let
more rows through.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter, 8 MB.
SLOTS = 1 << 26


def slot_bits(keys: DataFrame, key: str) -> np.ndarray:
    """The filter of all values of the long column ``key``; it never outgrows ``SLOTS`` bits."""
    found = (
        keys.groupBy(F.shiftright(F.col(key).bitwiseAND(SLOTS - 1), 6).alias("place"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(`{key}` & 63 AS INT))")).alias("bits"))
        .where("place is not null")
        .toArrow()
    )
    bits = np.zeros(SLOTS // 64, np.uint64)
    bits[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def in_slots(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``keys`` have their bit set."""
    slot = keys & np.uint64(SLOTS - 1)
    return (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def only_listed(df: DataFrame, id_col: str, listed: DataFrame, listed_col: str = "doc_id") -> DataFrame:
    """``df`` without most rows whose id isn't in ``listed``; null ids stay."""
    shared = df.sparkSession.sparkContext.broadcast(slot_bits(listed, listed_col))

    @F.pandas_udf("boolean")
    def may_be_listed(ids: pd.Series) -> pd.Series:
        known = in_slots(shared.value, ids.fillna(0).to_numpy(np.int64).view(np.uint64))
        return pd.Series(known | ids.isna().to_numpy(), ids.index)

    return df.where(may_be_listed(F.col(id_col)))
