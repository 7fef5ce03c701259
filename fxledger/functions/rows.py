"""Row identity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxledger.config import STATEMENT_COLUMNS


def row_digest(columns=STATEMENT_COLUMNS) -> Column:
    """32-byte SHA-256 digest of all ``columns`` (NULL distinct from any text, text
    compared exactly).  Jobs that only need to know which rows are equal shuffle
    this digest instead of the rows, whose details run to kilobytes."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256))
