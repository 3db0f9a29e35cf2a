"""Object id expressions.

Spectra ids arrive as text, often in the wrapped bytes form ``b'<digits>'``;
the coordinate catalog holds the bare digits.  Image ids are 64-bit integers
that every published table carries as decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a raw spectrum id: the letter b and the apostrophe.
SPECTRUM_ID_WRAPPER_CHARS = "b'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_spectrum_id(raw) -> Column:
    """Remove every leading and trailing 'b' and apostrophe; white space and inner text stay."""
    return F.btrim(_col(raw), F.lit(SPECTRUM_ID_WRAPPER_CHARS))


def image_id_text(raw) -> Column:
    """Decimal text of an integer image id; reading it back gives the same 64-bit value."""
    return _col(raw).cast("long").cast("string")


def parse_image_id(text) -> Column:
    """Integer value of image id text, or null when the text is not a 64-bit integer."""
    return _col(text).try_cast("long")
