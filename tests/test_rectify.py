import numpy as np
import pytest

from helprank.model.network import relu_in_place


@pytest.mark.parametrize("rows", [0, 7, 512, 1300])
def test_relu_in_place_supports_any_memory_layout(rows):
    for make_view in (lambda array: array, np.transpose, lambda array: array[::2, ::3]):
        values = make_view(np.resize([-1.5, 0.0, 2.5, np.nan, -np.inf], (16, rows)))
        expected = np.maximum(values, 0)
        assert relu_in_place(values) is values
        np.testing.assert_array_equal(values, expected)
