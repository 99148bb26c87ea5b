"""Change-detection hashes for slowly changing dimensions.

Each profile is the lower-case hex SHA-256 of its parts joined by ``||``.
They differ in what counts as a change:

* casefold: lower-cased parts, a null part written ``NA``; ignores letter
  case but sees padding and accent composition;
* trimmed: edge spaces removed and lower-cased on the normalised parts, the
  raw parts as they are, null parts skipped without a separator;
* exact: parts cast to text, a null part written ``NA``; sees case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"
NULL_TOKEN = "NA"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sha256(parts: Sequence[Column]) -> Column:
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)


def row_hash_casefold(cols: Sequence[Column | str]) -> Column:
    """Case-insensitive hash: full Unicode lower case of each part, null as ``NA``."""
    return _sha256([F.coalesce(F.lower(_col(c).cast("string")), F.lit(NULL_TOKEN)) for c in cols])


def row_hash_trimmed(normalized: Sequence[Column | str], raw: Sequence[Column | str] = ()) -> Column:
    """Hash of trimmed, lower-cased ``normalized`` parts followed by ``raw`` parts.

    Only space characters are trimmed. Null parts are skipped entirely.
    """
    parts = [F.lower(F.trim(_col(c).cast("string"))) for c in normalized]
    parts += [_col(c).cast("string") for c in raw]
    return _sha256(parts)


def row_hash_exact(cols: Sequence[Column | str]) -> Column:
    """Case-sensitive hash of each part as text, null as ``NA``."""
    return _sha256([F.coalesce(_col(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols])
