"""Words of many texts as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words on end, and the number of words of each text.

    Words are runs of characters other than ASCII white space.  With ``lower``, A-Z count as a-z.
    A NULL text has no words.
    """
    texts = pc.fill_null(texts, "")
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts))
    counts = pc.list_value_length(words).to_numpy().astype(np.int64)
    flat = words.flatten()
    blank = pc.equal(flat, "").to_numpy(zero_copy_only=False)
    if blank.any():
        counts -= np.bincount(np.repeat(np.arange(len(counts)), counts), weights=blank, minlength=len(counts)).astype(np.int64)
        flat = flat.filter(pa.array(~blank))
    coded = flat.dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return hashes[coded.indices.to_numpy()] if len(flat) else np.zeros(0, np.uint64), counts


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all of them."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(29))
