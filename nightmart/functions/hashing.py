"""File content fingerprinting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, md5, xxhash64


def content_fingerprint(line: Column) -> Column:
    """Aggregate lines into a fingerprint that is order-independent but sensitive to duplicates.

    The digest covers the sums of two independent 64-bit hashes, which tasks compute without shuffling the lines.
    """
    hash_sums = [
        F.sum(xxhash64(lit(seed), line).cast("decimal(20,0)")) for seed in (1, 2)
    ]
    return md5(concat_ws(":", count(line), *hash_sums))
