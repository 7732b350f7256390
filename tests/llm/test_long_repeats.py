"""Repeated strings longer than two of the ranked prefixes.  All bytes are made up."""

from __future__ import annotations

import random

from stockflow.llm.repeated_bytes import window_ranks


def test_every_byte_of_a_long_window_counts():
    raw = random.Random(1).randbytes(700)
    for length in (200, 300, 700):
        rank = window_ranks(raw[:length], [0], length, 128)[1]
        for place in range(length):
            other = raw[:place] + bytes([raw[place] ^ 1]) + raw[place + 1:length]
            assert window_ranks(other, [0], length, 128)[1] != rank
