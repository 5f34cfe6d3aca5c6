"""What tells rows apart when their columns are too wide to group by."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_identity(columns: Sequence[str]) -> list[Column]:
    """Two hashes, 128 bits in all, that rows share if they are equal in every column, NULLs included.

    Hashes pass over NULLs, so which columns are NULL is hashed too.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [
        F.xxhash64(nulls, *columns).alias("identity_1"),
        F.xxhash64(F.lit("second"), *reversed(columns), nulls).alias("identity_2"),
    ]
