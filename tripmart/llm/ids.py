"""Document ids on their way through pandas, where one NULL would turn all of them into floats."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stands for NULL; it is the smallest long, so it sorts like NULL too.
NO_ID = -(2**63)


def known_id(name: str = "doc_id") -> Column:
    """The id as a long that is never NULL."""
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID)).alias(name)


def id_column(ids: np.ndarray | pd.Series | list[int]) -> pd.arrays.IntegerArray:
    """Ids of ``known_id`` as a column to give back to Spark."""
    values = np.array(ids, np.int64)
    return pd.arrays.IntegerArray(values, values == NO_ID)
