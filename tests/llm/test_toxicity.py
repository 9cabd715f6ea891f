"""Features of toxic texts. All texts are made up for the tests."""

import numpy as np
import pyarrow as pa

from paysight.llm import toxicity
from paysight.llm.words import LETTERS_AND_DIGITS, word_codes


def test_disguised_insults_count_beside_plain_ones():
    features = toxicity.toxicity_features(np.sort(word_codes("idiot fool", LETTERS_AND_DIGITS)))
    texts = ["you 1d10t", "you idiot! 1d10t", "you idiot", "a kind word", None, ""]
    found = features(pa.array(texts, pa.large_string()))
    assert found[:, 4].tolist() == [1, 1, 0, 0, 0, 0]
    assert found[:, 0].tolist() == [0, 1, 1, 0, 0, 0]
