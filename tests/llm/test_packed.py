"""Round-trip tests for packed integer arrays."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywind.llm.packed import pack_numbers, pack_steps, unpack_numbers, unpack_steps


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_arbitrary_uint64_arrays_round_trip(numbers):
    values = np.array(numbers, np.uint64)
    assert unpack_numbers(pack_numbers(values)).tolist() == numbers
    if numbers:
        assert unpack_steps(pack_steps(values)).tolist() == numbers
