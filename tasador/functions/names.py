"""Place and type names as people write them, brought to one form."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def folded_name(name: str | Column) -> Column:
    """The name without padding, in lower case and with composed accents; NULL if nothing is left."""

    @F.arrow_udf("string")
    def folded(names: pa.Array) -> pa.Array:
        coded = names.dictionary_encode()  # few names, many listings
        known = [unicodedata.normalize("NFC", x).lower().strip() or None for x in coded.dictionary.to_pylist()]
        return pa.array(known, pa.string()).take(coded.indices)

    return folded(F.col(name) if isinstance(name, str) else name)
